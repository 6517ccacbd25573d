"""Deduplicate passages across documents using paragraph-level MinHash banding.

Paragraphs are banded for high recall, collisions are verified by exact Jaccard similarity, and
each connected component is retained only in its first document.

A passage embedded in a longer line or split across short lines shares no full paragraph with its
source, so every sliding window of the minimum passage length is also treated as a paragraph. Each
window has a single band with one min-hash. Adjacent windows usually share it, so a text yields
about one key per sixteen words. Colliding windows are then checked for equality using a 64-bit
hash of all their words. This detects every verbatim duplicate of that length.
"""

import re
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martkit.llm.batches import make_batch_udf
from martkit.llm.documents import ROW_COLUMN, doc_id, select_id_and_text, pack_rows
from martkit.llm.linking import filter_shared_keys, find_similarity_components
from martkit.llm.minhash import MinHash
from martkit.llm.ragged import Ragged, window_coverage_mask, runs
from martkit.llm.sparse import sparse_join
from martkit.llm.words import Words
from martkit.sources.scratch import Store, materialize, workspace

MIN_WORDS = 50
PARAGRAPH_MINHASH = MinHash(
    shingle_words=5, threshold=0.8, band_rows=4, miss_probability=1e-4
)

WORD_PATTERN = re.compile(r"([^\x20\x09-\x0D]+)")
EDIT_SCHEMA = (
    "text string, n_removed_words bigint, removed array<struct<start int, end int>>"
)


def repeated_passages(
    docs: DataFrame, min_words: int = MIN_WORDS, scheme: MinHash = PARAGRAPH_MINHASH
) -> DataFrame:
    """Remove passages of at least `min_words` words that also occur under a lower `doc_id`.

    A duplicate passage is a line that is similar to another under `scheme`, or any repeated word
    sequence, ignoring whitespace and ASCII case.

    Returns one row per input row: `doc_id`, `has_repeats` (whether it shares a passage, even as
    the first occurrence), `first_doc_id` (the minimum id containing any of its shared passages),
    `n_removed_words`, `removed` (zero-based, end-exclusive code point spans in the original text)
    and the remaining `text`.

    Null, blank and short texts and rows with a null id are returned unchanged. Texts are searched
    in full regardless of length. Rows that share an id are treated as one document, and duplicates
    within a document are retained. Other columns are ignored, and empty input produces an empty
    result.
    """
    return _compute_edits(select_id_and_text(docs), min_words, scheme).select(
        "doc_id",
        F.col("first_doc_id").isNotNull().alias("has_repeats"),
        "first_doc_id",
        "edit.n_removed_words",
        "edit.removed",
        F.coalesce("edit.text", f"{ROW_COLUMN}.text").alias("text"),
    )


def drop_repeated_passages(
    docs: DataFrame, min_words: int = MIN_WORDS, scheme: MinHash = PARAGRAPH_MINHASH
) -> DataFrame:
    """Deduplicate `text` as in `repeated_passages`, preserving all input columns.

    Updates `n_chars`, if present, for modified texts. Drops documents whose words are all removed.
    """
    edited_text = F.col("edit.text")
    row = F.col(ROW_COLUMN).withField(
        "text", F.coalesce(edited_text, f"{ROW_COLUMN}.text")
    )
    if "n_chars" in docs.columns:
        row = row.withField(
            "n_chars", F.coalesce(F.length(edited_text), f"{ROW_COLUMN}.n_chars")
        )
    remaining = _compute_edits(docs, min_words, scheme).where(
        ~edited_text.eqNullSafe("")
    )
    return remaining.select(row.alias(ROW_COLUMN)).select(f"{ROW_COLUMN}.*")


def _compute_edits(docs: DataFrame, min_words: int, scheme: MinHash) -> DataFrame:
    """Return each packed row with `first_doc_id` and `edit`. `edit.text` is null if unchanged."""
    texts = select_id_and_text(docs).dropna()
    with workspace(docs.sparkSession) as store:
        paragraphs = _similar_paragraphs(texts, min_words, scheme, store)
        windows = _find_duplicate_windows(texts, min_words, store)
        duplicates = materialize(paragraphs.join(windows, "doc_id", "full"))
    edit_udf = make_batch_udf(
        partial(_remove_passages, min_words), EDIT_SCHEMA
    ).asNondeterministic()
    needs_edit = (F.array_size("paragraphs") > 0) | (F.array_size("windows") > 0)
    text = F.when(needs_edit, F.col(f"{ROW_COLUMN}.text").cast("string"))
    return sparse_join(
        pack_rows(docs, doc_id()), duplicates, ["doc_id"], "left"
    ).select(
        "doc_id",
        ROW_COLUMN,
        F.least("first_of_paragraphs", "first_of_windows").alias("first_doc_id"),
        edit_udf(text, "paragraphs", "windows").alias("edit"),
    )


def _similar_paragraphs(
    texts: DataFrame, min_words: int, scheme: MinHash, store_result: Store
) -> DataFrame:
    paragraphs_udf = make_batch_udf(
        partial(_extract_paragraphs, min_words),
        "array<struct<key bigint, text string>>",
    ).asNondeterministic()
    with workspace(texts.sparkSession) as store:
        paragraphs = texts.select("doc_id", F.inline(paragraphs_udf("text")))
        paragraphs = store(paragraphs.withColumn("id", F.monotonically_increasing_id()))
        components = find_similarity_components(paragraphs.select("id", "text"), scheme)
        labelled = paragraphs.drop("text").join(components, "id")
        return store_result(
            _collect_keys_per_document(
                filter_shared_keys(labelled, "component", "doc_id"), "paragraphs"
            )
        )


def _find_duplicate_windows(
    texts: DataFrame, size: int, store_result: Store
) -> DataFrame:
    bands_udf = make_batch_udf(partial(_window_bands, size), "array<bigint>")
    windows_udf = make_batch_udf(partial(_colliding_windows, size), "array<bigint>")
    with workspace(texts.sparkSession) as store:

        def find_shared_keys(df: DataFrame) -> DataFrame:
            keys = store(df).select("doc_id", F.explode("keys").alias("key"))
            return filter_shared_keys(keys, "key", "doc_id")

        collisions = find_shared_keys(
            texts.select("doc_id", bands_udf("text").alias("keys"))
        )
        candidates = store(
            collisions.groupBy("doc_id").agg(F.collect_set("key").alias("bands"))
        )
        candidates = sparse_join(texts, candidates, ["doc_id"], "inner")
        duplicates = find_shared_keys(
            candidates.select("doc_id", windows_udf("text", "bands").alias("keys"))
        )
        return store_result(_collect_keys_per_document(duplicates, "windows"))


def _collect_keys_per_document(shared_keys: DataFrame, output_col: str) -> DataFrame:
    """Collect the passage keys to remove from each document. Its length bounds the array size."""
    duplicate_key = F.when(F.col("leader") < F.col("doc_id"), F.col("key"))
    return shared_keys.groupBy("doc_id").agg(
        F.collect_set(duplicate_key).alias(output_col),
        F.min("leader").alias(f"first_of_{output_col}"),
    )


def _line_key(line: bytes) -> int:
    return xxhash.xxh3_64_intdigest(line) - 2**63


def _extract_paragraphs(min_words: int, texts: pa.Array) -> list[list[tuple]]:
    def has_min_words(line: bytes) -> bool:
        return len(line.split(None, min_words)) >= min_words

    return [
        [(_line_key(line), line) for line in text.split(b"\n") if has_min_words(line)]
        for text in texts.cast(pa.binary()).to_pylist()
    ]


def _min_hashes(word_hashes: Ragged, size: int) -> Ragged:
    """Return each window's min-hash. Long shingles avoid collisions on common phrases."""
    shingle_size = max(1, 2 * size // 5)
    return word_hashes.window_hashes(shingle_size).window_minima(
        size - shingle_size + 1
    )


def _window_bands(size: int, texts: pa.Array) -> Ragged:
    return _min_hashes(Words.folded(texts).hashes(), size).distinct()


def _colliding_windows(size: int, texts: pa.Array, bands: pa.Array) -> Ragged:
    word_hashes = Words.folded(texts).hashes()
    collision_mask = pc.is_in(
        pa.array(_min_hashes(word_hashes, size).values), bands.flatten()
    )
    return (
        word_hashes.window_hashes(size)
        .where(collision_mask.to_numpy(zero_copy_only=False))
        .distinct()
    )


def _remove_passages(
    size: int, texts: pa.Array, paragraphs: pa.Array, windows: pa.Array
) -> list[tuple]:
    """Locate the given paragraphs and windows in each text by hash and remove them."""
    window_hashes = Words.folded(texts).hashes().window_hashes(size)
    paragraphs, windows = Ragged.from_arrow(paragraphs), Ragged.from_arrow(windows)

    def edit_text(row: int, text: str) -> tuple:
        lines = text.encode().split(b"\n")
        duplicate_keys = set(paragraphs[row].tolist())
        removal_mask = np.repeat(
            [_line_key(line) in duplicate_keys for line in lines],
            [len(line.split()) for line in lines],
        )
        starts = np.flatnonzero(np.isin(window_hashes[row], windows[row]))
        return _remove_words(
            text, removal_mask | window_coverage_mask(starts, size, len(removal_mask))
        )

    return [
        edit_text(row, text) if text else (None, 0, [])
        for row, text in enumerate(texts.to_pylist())
    ]


def _remove_words(text: str, removal_mask: np.ndarray) -> tuple:
    """Remove masked words. Each interior gap keeps the adjacent whitespace with more newlines."""
    tokens = WORD_PATTERN.split(text)
    end_offsets = np.cumsum(np.fromiter(map(len, tokens), np.int64, len(tokens)))
    spans = []
    for start, end in runs(removal_mask):
        left, right = 2 * start, 2 * end
        spans.append((int(end_offsets[left]), int(end_offsets[right - 1])))
        is_interior = start > 0 and end < len(removal_mask)
        separator = max(
            tokens[left], tokens[right], key=lambda whitespace: whitespace.count("\n")
        )
        tokens[left : right + 1] = [separator if is_interior else ""] + [""] * (
            right - left
        )
    return "".join(tokens), int(removal_mask.sum()), spans
