"""Infer candidate constraints from the data: value formats and foreign keys."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martkit.operators.ordering import top_per_group
from martkit.quality.columns import Cells
from martkit.sources.exports import Tables
from martkit.sources.scratch import materialize

# Applied in order: each digit -> '9', word -> 'a', alphanumeric token -> 'x', run of words -> 'a'.
FORMAT_REPLACEMENTS = (
    (r"[0-9]", "9"),
    (r"[\p{L}\p{M}]+", "a"),
    (r"(?<![a9])(?:a9|9++a)[a9]*+", "x"),
    (r"a(?: ++a)++", "a"),
)


def value_formats(tables: Tables, top_n: int = 5) -> DataFrame:
    """Return each string column's top formats, such as '9999-99-99 99:99:99', with row counts.

    A final row with a null format aggregates the remaining formats, so the row counts sum to the
    column's non-null count. `format_count` is the number of formats a row represents.
    """
    cells = Cells.of_text(tables)
    format_mask = F.col("value")
    for pattern, replacement in FORMAT_REPLACEMENTS:
        format_mask = F.regexp_replace(format_mask, pattern, replacement)
    formats = cells.values.groupBy("column_id", format_mask.alias("format")).agg(
        F.count("*").alias("row_count")
    )
    formats = materialize(formats.withColumn("format_count", F.lit(1).cast("bigint")))
    top_formats = top_per_group(
        formats, ["column_id"], [F.desc("row_count"), "format"], top_n
    )
    count_cols = ("row_count", "format_count")
    other_formats = (
        formats.unionByName(
            top_formats.drop("rank").withColumns({c: -F.col(c) for c in count_cols})
        )
        .groupBy("column_id")
        .agg(
            F.lit(top_n + 1).alias("rank"),
            *[F.sum(name).alias(name) for name in count_cols],
        )
        .where("row_count > 0")
    )
    summary = top_formats.unionByName(other_formats, allowMissingColumns=True)
    return cells.named(
        summary.select("column_id", "rank", "format", *count_cols), how="inner"
    )


def infer_foreign_keys(tables: Tables, threshold: float = 0.8) -> DataFrame:
    """Find string columns whose distinct values mostly occur in another table's near-unique column.

    Candidates are scored by containment times parent uniqueness. Only the best parent is kept for
    each child, and if two columns contain each other, only the higher-scoring direction is kept.

    To avoid pairwise column joins, each value is mapped to the set of columns containing it,
    identical sets are counted, and overlaps are derived from those few sets. See Kruse et al.,
    "Scaling Out the Discovery of Inclusion Dependencies" (BTW 2015).
    """
    cells = Cells.of_text(tables)
    # A column's largest overlap is with itself, and equals its distinct count.
    distinct_counts = {
        f"{side}_values": F.max("shared_values").over(Window.partitionBy(side))
        for side in ("child", "parent")
    }
    overlaps = (
        cells.values.distinct()
        .groupBy("value")
        .agg(
            F.sort_array(F.collect_list("column_id")).alias("holders")
        )  # Bounded by column count
        .groupBy("holders")
        .count()
        .withColumn("child", F.explode("holders"))
        .withColumn("parent", F.explode("holders"))
        .groupBy("child", "parent")
        .agg(F.sum("count").alias("shared_values"))
        .withColumns(distinct_counts)
    )
    children = cells.catalog.select("column_id", "table_name", "column_name")
    parents = children.join(cells.per_column(F.count("*")), "column_id")
    score_desc = (F.col("containment") * F.col("parent_uniqueness")).desc()
    child, parent = (
        F.array(f"{side}_table", f"{side}_column") for side in ("child", "parent")
    )
    rank_by_child, rank_by_pair = (
        F.row_number().over(
            Window.partitionBy(partition_key).orderBy(score_desc, parent)
        )
        for partition_key in (child, F.sort_array(F.array(child, parent)))
    )
    return (
        overlaps.join(children.toDF("child", "child_table", "child_column"), "child")
        .join(
            parents.toDF("parent", "parent_table", "parent_column", "parent_rows"),
            "parent",
        )
        .select(
            "child_table",
            "child_column",
            "parent_table",
            "parent_column",
            "shared_values",
            (F.col("shared_values") / F.col("child_values")).alias("containment"),
            (F.col("parent_values") / F.col("parent_rows")).alias("parent_uniqueness"),
        )
        .where("child_table <> parent_table")
        .where(F.least("containment", "parent_uniqueness") >= threshold)
        .withColumn("wins", (rank_by_child == 1) & (rank_by_pair == 1))
        .where("wins")
        .drop("wins")
    )
