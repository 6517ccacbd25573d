"""Corpus jobs. Most read `documents`, `pages` or `benchmark` as Parquet from `source_dir`."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martkit.llm.archive_files import list_archives
from martkit.llm.class_model import fit_class_model, score_documents
from martkit.llm.conversion import convert_arcs
from martkit.llm.decontamination import detect_contamination
from martkit.llm.documents import held_out, read_table
from martkit.llm.fertility import evaluate_quality
from martkit.llm.language import fit_language_identifier, identify_languages
from martkit.llm.minhash import MinHash
from martkit.llm.mixing import mix_sources, tempered_weights
from martkit.llm.near_duplicates import near_duplicate_groups
from martkit.llm.passages import repeated_passages
from martkit.llm.style_tree import extract_main_text
from martkit.llm.urls import fit_url_model, judge_urls
from martkit.llm.vocabularies import default_vocabularies
from martkit.sources.scratch import new_scratch_location

LANGUAGE_FOLDS = 5
PERPLEXITY_FOLDS = 10
NEAR_DUPLICATE_MINHASH = MinHash(shingle_words=3, threshold=0.85, band_rows=7)


def filter_urls(spark: SparkSession, source_dir: str) -> DataFrame:
    """Classify each page's URL as allowed or blocked, training on `url_labels` (`url`, `blocked`)."""
    model = fit_url_model(read_table(spark, source_dir, "url_labels"))
    return judge_urls(read_table(spark, source_dir, "pages"), model)


def convert_archives(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Recursively convert the ARC files under `source_dir` to WARC and list the output files."""
    output_dir = output_dir or new_scratch_location(spark, "warc").path
    return convert_arcs(list_archives(spark, source_dir), output_dir)


def fertility_quality(
    spark: SparkSession, source_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Evaluate each document's quality by length, repetition and fertility under public tokenizers."""
    docs = read_table(spark, source_dir, "documents")
    return evaluate_quality(docs, default_vocabularies(spark, tokenizer_dir))


def passage_dedup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each document's text after removing passages that occur in an earlier document."""
    return repeated_passages(read_table(spark, source_dir, "documents"))


def source_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return a document read order that upweights small sources."""
    docs = read_table(spark, source_dir, "documents").select("doc_id", "source")
    return mix_sources(docs, tempered_weights(docs))


def class_perplexity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Score each document with a class-based bigram model trained on 90% of the documents."""
    docs = read_table(spark, source_dir, "documents")
    is_held_out = held_out(PERPLEXITY_FOLDS)
    model = fit_class_model(docs.where(~is_held_out))
    return score_documents(docs, model).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.tokens).cast("bigint").alias("train_tokens"),
        "base_score",
        "score",
        "perplexity",
    )


def near_dedup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Group documents that share 85% of their three-word shingles, and keep one per group."""
    return near_duplicate_groups(
        read_table(spark, source_dir, "documents"), NEAR_DUPLICATE_MINHASH
    )


def language_id(spark: SparkSession, source_dir: str) -> DataFrame:
    """Predict each document's language from its text, training on 80% of the documents."""
    docs = read_table(spark, source_dir, "documents")
    is_held_out = held_out(LANGUAGE_FOLDS)
    predictions = identify_languages(
        docs, fit_language_identifier(docs.where(~is_held_out))
    )
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )


def benchmark_leaks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Flag whether each document contains at least half of a benchmark item, in any order."""
    docs, benchmark = (
        read_table(spark, source_dir, name) for name in ("documents", "benchmark")
    )
    return detect_contamination(docs, benchmark)


def main_text(spark: SparkSession, source_dir: str) -> DataFrame:
    """Extract each page's main text, removing site boilerplate."""
    return extract_main_text(read_table(spark, source_dir, "pages"))
