"""Build a training stream from raw documents: `python corpus_pipeline.py SOURCE_DIR OUTPUT_DIR`.

Each stage takes a session, the previous stage's output and the source directory. All stages except
the last preserve their input columns, regardless of name, and all accept empty input. Stages can
run independently, so each one configures small text batches.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from martkit.llm.batches import configure_text_batches
from martkit.llm.decontamination import drop_contaminated
from martkit.llm.documents import read_table
from martkit.llm.language import drop_unidentified, fit_language_identifier
from martkit.llm.mixing import mix_sources, tempered_weights
from martkit.llm.near_duplicates import drop_near_duplicates
from martkit.llm.passages import drop_repeated_passages
from martkit.session import get_session
from martkit.sources.scratch import materialize, workspace


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a language identifier on the labelled documents and drop those it cannot identify.

    Rows whose text is null or has no letters are dropped. A null `lang` does not exclude a row and
    is not imputed.
    """
    configure_text_batches(spark)
    return drop_unidentified(docs, fit_language_identifier(docs))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents sharing 80% of their five-word shingles, keeping the lowest `doc_id`.

    One row is kept per duplicate id. Rows with a null id or no words are always kept.
    """
    configure_text_batches(spark)
    return drop_near_duplicates(docs)


def remove_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove repeated passages of 50 or more words from all but the first document they appear in.

    Documents left empty are dropped. Rows without an id or text pass through unchanged.
    """
    configure_text_batches(spark)
    return drop_repeated_passages(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows containing at least half of a benchmark item. Null and empty texts are kept."""
    configure_text_batches(spark)
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each row one or more positions in the training stream, upsampling small sources.

    A null source is treated as its own source. Schedule columns overwrite input columns of the
    same name.
    """
    configure_text_batches(spark)
    return mix_sources(docs, tempered_weights(docs))


STAGES = [
    ("language_id", identify_language),
    ("near_dedup", remove_near_duplicates),
    ("substring_dedup", remove_repeated_passages),
    ("decontamination", remove_benchmark_leaks),
    ("source_mixing", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each result as Parquet in shared storage."""
    docs = read_table(spark, sf_dir, "documents")
    *upstream_stages, (_, final_stage) = STAGES
    with workspace(spark) as checkpoint:
        for _, stage in upstream_stages:
            docs = checkpoint(stage(spark, docs, sf_dir))
        return materialize(final_stage(spark, docs, sf_dir))


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn raw documents into a training stream."
    )
    parser.add_argument(
        "source_dir", help="holds documents.parquet and benchmark.parquet"
    )
    parser.add_argument(
        "output_dir", help="a new folder for the stream, in order of position"
    )
    args = parser.parse_args()
    run(get_session(), args.source_dir).orderBy("position").write.parquet(
        args.output_dir
    )


if __name__ == "__main__":
    main()
