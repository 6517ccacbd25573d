"""Rebuild the silver and gold tables from their persisted upstream tables."""

import logging
from collections.abc import Collection, Mapping
from functools import partial

from pyspark.sql import DataFrame

from martkit.models.catalog import (
    INTERMEDIATE,
    MARTS,
    MODELS,
    STAGING,
    prepare_for_storage,
    get_model_table,
)
from martkit.plans.publishing import republish
from martkit.plans.sharing import shared_inputs
from martkit.session import run_concurrently
from martkit.sources.descriptions import with_descriptions
from martkit.sources.exports import Tables
from martkit.sources.schemas import RAW_TABLES
from martkit.sources.tables import Warehouse

log = logging.getLogger(__name__)


class BuildError(RuntimeError):
    """Raised when models fail, after unaffected ones are built. `outcomes` holds every status."""

    def __init__(self, outcomes: Mapping[str, dict]):
        self.outcomes = outcomes
        messages = [
            f"{name} {o['status']}"
            for name, o in outcomes.items()
            if o["status"] != "built"
        ]
        super().__init__(", ".join(messages))


def store_sources(sources: Tables, warehouse: Warehouse) -> Tables:
    """Overwrite the bronze layer with the nine source tables and return the persisted tables."""

    def write_bronze_table(name: str) -> DataFrame:
        return warehouse.table("bronze", name).replace(
            with_descriptions(name, sources[name])
        )

    bronze_dfs = run_concurrently(warehouse.spark, write_bronze_table, RAW_TABLES)
    republish(warehouse, RAW_TABLES)
    return dict(zip(RAW_TABLES, bronze_dfs, strict=True))


def _resolve_selection(
    warehouse: Warehouse, select: Collection[str] | None
) -> set[str]:
    """Return the selected models plus any upstream models whose tables do not exist yet."""
    if not select:
        return set(MODELS)
    if unknown := set(select) - {*MODELS, "silver", "gold"}:
        raise ValueError(f"neither a model nor a layer: {sorted(unknown)}")
    selected = {
        name
        for name, model in MODELS.items()
        if name in select or model.layer in select
    }
    for name in reversed(MODELS):
        if name in selected:
            upstream = [dep for dep in MODELS[name].inputs if dep in MODELS]
            selected.update(
                dep for dep in upstream if not get_model_table(warehouse, dep).exists()
            )
    return selected


def build_models(
    sources: Tables,
    warehouse: Warehouse,
    select: Collection[str] | None = None,
    literal_status: bool = False,
) -> list[str]:
    """Rebuild the selected models or layers (all by default) and return the model names.

    If a model fails, its previous table is kept and its downstream models are skipped. The
    remaining models are still built, the outcomes are reported, and `BuildError` is raised.
    """
    selected = _resolve_selection(warehouse, select)
    outcomes: dict[str, dict] = {}

    def read_input(name: str) -> DataFrame:
        return (
            get_model_table(warehouse, name).read() if name in MODELS else sources[name]
        )

    def is_blocked(name: str) -> bool:
        return any(
            outcomes[dep]["status"] != "built"
            for dep in MODELS[name].inputs
            if dep in outcomes
        )

    def build_model(shared_tables: Tables, name: str) -> dict:
        model = MODELS[name]
        if is_blocked(name):
            return {"status": "skipped"}
        try:
            inputs = [
                shared_tables[dep] if dep in shared_tables else read_input(dep)
                for dep in model.inputs
            ]
            df = model.build(inputs, literal_status)
            get_model_table(warehouse, name).replace(prepare_for_storage(name, df))
        except Exception as error:
            log.exception("model %s failed", name)
            return {"status": "failed", "message": str(error)}
        return {"status": "built"}

    for stage in (STAGING, INTERMEDIATE, MARTS):
        names = [name for name in stage if name in selected]
        with shared_inputs(
            warehouse, [name for name in names if not is_blocked(name)]
        ) as shared_tables:
            results = run_concurrently(
                warehouse.spark, partial(build_model, shared_tables), names
            )
        outcomes.update(zip(names, results, strict=True))
    republish(warehouse, outcomes)
    warehouse.reports("builds").append({"models": outcomes})
    if any(outcome["status"] != "built" for outcome in outcomes.values()):
        raise BuildError(outcomes)
    return list(outcomes)
