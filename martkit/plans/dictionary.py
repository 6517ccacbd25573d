"""Generate the data dictionary from the persisted tables."""

from itertools import groupby
from operator import attrgetter

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from martkit.models.audit import CHANGE_TRACKING_COLUMNS, drop_audit_columns
from martkit.models.catalog import LAYERS, MODELS
from martkit.operators.frames import literal_rows, union_all
from martkit.quality.rules import SOURCE_RULES
from martkit.sources.descriptions import COMMENT, TABLE_COMMENT
from martkit.sources.tables import Warehouse

DICTIONARY_SCHEMA = (
    "layer string, table_name string, column_name string, position bigint, data_type string,"
    " table_description string, column_description string, tests string, built_from string,"
    " row_count bigint"
)


def write_dictionary(warehouse: Warehouse) -> DataFrame:
    """Write the dictionary to `reports/dictionary`; return one row per table and business column."""
    tables = {
        name: drop_audit_columns(warehouse.table(layer, name).read()).drop(
            *CHANGE_TRACKING_COLUMNS
        )
        for name, layer in LAYERS.items()
    }
    table_names_df = union_all(
        df.select(F.lit(name).alias("name")) for name, df in tables.items()
    )
    row_counts = dict(table_names_df.groupBy("name").count().collect())
    entries = [
        (
            LAYERS[name],
            name,
            field.name,
            position,
            field.dataType.simpleString(),
            df.schema[0].metadata.get(TABLE_COMMENT),
            field.metadata.get(COMMENT),
            _join_names(
                r.test
                for r in SOURCE_RULES
                if (r.table, r.column) == (name, field.name)
            ),
            _join_names(MODELS[name].inputs if name in MODELS else ()),
            row_counts.get(name, 0),
        )
        for name, df in tables.items()
        for position, field in enumerate(df.schema, 1)
    ]
    dictionary_df = literal_rows(warehouse.spark, entries, DICTIONARY_SCHEMA)
    report_log = warehouse.reports("dictionary")
    report = report_log.append({"tables": len(tables), "columns": len(entries)})
    markdown_path = report_log.folder / f"{report['sequence']:010d}.md"
    markdown_path.create_text(_as_markdown(dictionary_df.collect()))
    return dictionary_df


def _join_names(names) -> str | None:
    return ",".join(sorted(set(names))) or None


def _as_markdown(entries: list[Row]) -> str:
    lines = ["# Data dictionary"]
    for name, group in groupby(entries, attrgetter("table_name")):
        columns = list(group)
        table = columns[0]
        lineage = (
            f" Built from {table.built_from.replace(',', ', ')}."
            if table.built_from
            else ""
        )
        lines += [
            f"\n## {table.layer}.{name}\n",
            f"{table.table_description} {table.row_count:,} rows.{lineage}\n",
            "| column | type | meaning | tests |",
            "| :-- | :-- | :-- | :-- |",
            *[
                f"| {c.column_name} | {c.data_type} | {c.column_description} | {c.tests or ''} |"
                for c in columns
            ],
        ]
    return "\n".join(lines) + "\n"
