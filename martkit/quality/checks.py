"""Check data quality rules and referential integrity. All rules share one scan per table."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martkit.operators.frames import literal_rows, union_all
from martkit.operators.joins import join
from martkit.quality.rules import NOT_NULL, Relationship, Rule
from martkit.sources.exports import Tables, is_read_error
from martkit.sources.scratch import materialize
from martkit.sources.tables import Warehouse

log = logging.getLogger(__name__)


def _tested_tables(rules: Sequence[Rule]) -> list[str]:
    return sorted({rule.table for rule in rules})


def _offending_values(tables: Tables, rules: Sequence[Rule]) -> DataFrame:
    """Return the failing values and their `row_count` per `rule`, an index into `rules`."""

    def select_candidate_violations(table: str) -> DataFrame:
        rule_structs = [
            F.struct(
                F.when(rule.suspects(), rule_id).alias("rule"),
                F.col(rule.column).cast("string").alias("value"),
            )
            for rule_id, rule in enumerate(rules)
            if rule.table == table
        ]
        return (
            tables[table]
            .select(F.inline(F.array(*rule_structs)))
            .where("rule IS NOT NULL")
        )

    row_level_ids = [rule_id for rule_id, rule in enumerate(rules) if rule.is_row_level]
    return (
        union_all(map(select_candidate_violations, _tested_tables(rules)))
        .groupBy("rule", "value")
        .agg(F.count("*").alias("row_count"))
        .where(F.col("rule").isin(row_level_ids) | (F.col("row_count") > 1))
    )


def _rules_to_df(spark: SparkSession, rules: Sequence[Rule]) -> DataFrame:
    return literal_rows(
        spark,
        [
            (rule_id, rule.table, rule.column, rule.test)
            for rule_id, rule in enumerate(rules)
        ],
        "rule int, table_name string, column_name string, test string",
    )


def _join_rule_metadata(
    results: DataFrame, rules: Sequence[Rule], how: str
) -> DataFrame:
    return (
        _rules_to_df(results.sparkSession, rules)
        .join(results, "rule", how)
        .drop("rule")
    )


def failing_values(tables: Tables, rules: Sequence[Rule]) -> DataFrame:
    """Return duplicate and disallowed values, with the rule they fail and their `row_count`."""
    rules = [rule for rule in rules if rule.test != NOT_NULL]
    return _join_rule_metadata(_offending_values(tables, rules), rules, "inner")


def evaluate_rules(tables: Tables, rules: Sequence[Rule]) -> DataFrame:
    """Return one row per rule. `failures` counts rows for nulls, distinct values otherwise."""
    weight = F.when(F.col("value").isNull(), F.col("row_count")).otherwise(1)
    counts = (
        _offending_values(tables, rules)
        .groupBy("rule")
        .agg(F.sum(weight).alias("failures"))
    )
    results = _join_rule_metadata(counts, rules, "left").fillna({"failures": 0})
    return results.withColumn("passed", F.col("failures") == 0)


def run_tests(
    tables: Tables, rules: Sequence[Rule], warehouse: Warehouse, name: str
) -> DataFrame:
    """Write the rule results to a table, and the passed and total counts to a JSON report.

    An unreadable table fails its own rules with null `failures`; other tables are unaffected.
    """
    results_table = warehouse.table("quality", name)
    read_errors = {}

    def evaluate_table(table: str) -> DataFrame:
        table_rules = [rule for rule in rules if rule.table == table]
        try:
            return materialize(evaluate_rules(tables, table_rules))
        except Exception as error:
            if not is_read_error(error):
                raise
            read_errors[table] = str(error)
            failure_cols = {
                "failures": F.lit(None).cast("bigint"),
                "passed": F.lit(False),
            }
            return (
                _rules_to_df(warehouse.spark, table_rules)
                .drop("rule")
                .withColumns(failure_cols)
            )

    try:
        results = results_table.replace(evaluate_rules(tables, rules))
    except Exception as error:
        if not is_read_error(error):
            raise
        log.warning(
            "the tests can't run together, so each table is tried alone: %s", error
        )
        results = results_table.replace(
            union_all(map(evaluate_table, _tested_tables(rules)))
        )
    counts = results.agg(
        F.count_if("passed").alias("passed"), F.count("*").alias("total")
    )
    warehouse.reports(name).append(
        {**counts.first().asDict(), "unreadable": read_errors}
    )
    return results


def with_failed_rules(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Add `failed_rules`, the comma-separated rules that each row fails; empty if it passes."""
    flagged, failure_labels = df, []
    for rule in rules:
        if not rule.is_row_level:
            duplicate_flags = df.groupBy(rule.column).agg(
                (F.count("*") > 1).alias(rule.name)
            )
            flagged = join(
                flagged, duplicate_flags.where(F.col(rule.name)), rule.column, "left"
            )
        is_violation = rule.suspects() if rule.is_row_level else F.col(rule.name)
        failure_labels.append(F.when(is_violation, rule.name))
    return flagged.select(
        *df.columns, F.concat_ws(",", *failure_labels).alias("failed_rules")
    )


def orphans(tables: Tables, relationships: Sequence[Relationship]) -> DataFrame:
    """Return foreign key values with no parent. Both sides are deduplicated before the join."""

    def find_orphans(fk: Relationship) -> DataFrame:
        child_keys = (
            tables[fk.child]
            .where(F.col(fk.column).isNotNull())
            .groupBy(fk.column)
            .count()
        )
        parent_keys = tables[fk.parent].select(fk.column).distinct()
        return child_keys.join(parent_keys, fk.column, "left_anti").select(
            F.lit(fk.child).alias("child_table"),
            F.lit(fk.column).alias("column_name"),
            F.lit(fk.parent).alias("parent_table"),
            F.col(fk.column).cast("string").alias("orphan_value"),
            F.col("count").alias("row_count"),
        )

    return union_all(map(find_orphans, relationships))
