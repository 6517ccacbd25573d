"""Synthetic text generators and reference implementations for the corpus tests."""

import random
import re
from fractions import Fraction
from itertools import combinations

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martkit.operators.frames import literal_rows

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
SYLLABLES = {
    "en": "th er on an re he in ed nd ha at ing".split(),
    "fr": "eau ou é è oi ai ment que ç ier eux elle".split(),
    "ru": "ст но то на ен ов ни ра во ко щи жы".split(),
}
# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "id row key keys count leader component kept bands edit seeds score text_hash lot rank slice "
    "size lane position epoch block layout page host path rule _route"
).split() + ["odd.name"]


def words(seed, num_words: int, lang: str = "en") -> list[str]:
    rng = random.Random(f"{seed}/{lang}")
    return [
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(2, 4)))
        for _ in range(num_words)
    ]


def generate_text(seed, num_words: int, lang: str = "en") -> str:
    return " ".join(words(seed, num_words, lang))


def replace_random_words(text: str, seed, num_replacements: int) -> str:
    """Return `text` with `num_replacements` randomly chosen words replaced by new ones."""
    tokens = text.split(" ")
    for index in random.Random(seed).sample(range(len(tokens)), num_replacements):
        tokens[index] = f"new{seed}x{index}"
    return " ".join(tokens)


def documents(spark: SparkSession, rows) -> DataFrame:
    """Build a documents DataFrame from texts or (doc_id, text[, lang[, source]]) tuples."""
    rows = [row if isinstance(row, tuple) else (i, row) for i, row in enumerate(rows)]
    rows = [(*row, *("en", "web")[len(row) - 2 :], len(row[1] or "")) for row in rows]
    return literal_rows(spark, rows, DOCUMENT_SCHEMA)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*",
        *[F.lit("mine").alias(c) for c in CONFLICTING_COLUMNS if c not in df.columns],
    )


def split(text: str | None, lowercase: bool = True) -> list[str]:
    tokens = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    return (
        [token.encode().lower().decode() for token in tokens] if lowercase else tokens
    )


def shingles(text: str | None, size: int) -> set[tuple]:
    tokens = split(text)
    return {
        tuple(tokens[i : i + size])
        for i in range(max(len(tokens) - size + 1, bool(tokens)))
    }


def brute_force_components(texts: dict, shingle_size: int, threshold: str) -> dict:
    """Map each key to the smallest key in its component, using all-pairs Jaccard similarity."""
    sets = {key: shingles(text, shingle_size) for key, text in texts.items()}
    labels = {key: key for key in texts}
    for a, b in combinations([key for key in texts if sets[key]], 2):
        if Fraction(len(sets[a] & sets[b]), len(sets[a] | sets[b])) >= Fraction(
            threshold
        ):
            low, high = sorted((labels[a], labels[b]))
            labels = {
                key: low if label == high else label for key, label in labels.items()
            }
    return labels


def run_reference_sql(query: str, docs: DataFrame, **udfs) -> pa.Table:
    with duckdb.connect() as conn:
        conn.register("documents", docs.toArrow())
        for name, udf in udfs.items():
            conn.create_function(name, udf, ["VARCHAR"], "BIGINT")
        return conn.sql(query).to_arrow_table()
