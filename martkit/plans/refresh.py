"""Daily refresh pipeline, from delivered files to the gold tables."""

import time
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martkit.functions.basics import is_true
from martkit.functions.times import parse_date
from martkit.ingest.acceptance import accept_delivery
from martkit.ingest.bronze import store_latest_loads
from martkit.ingest.raw_zone import RawZone
from martkit.plans.build import build_models
from martkit.plans.publishing import republish
from martkit.quality import checks
from martkit.quality.rules import SOURCE_RULES
from martkit.sources.tables import Warehouse

STAGES = ("check_delivery", "land", "register_bronze", "test_sources", "silver", "gold")


def refresh(
    files: DataFrame, warehouse: Warehouse, load_date: date | None = None
) -> None:
    """Rebuild the warehouse from each table's last load, or its last on or before `load_date`.

    Missing tables and failed tests are recorded and don't stop the run; an error does. Every
    stage can be repeated and takes effect table by table, so a stopped run is simply started
    again. The stages' statuses are reported under `reports/refreshes` either way. Only new or
    changed files are audited, landed and parsed.
    """
    stage_results = {name: {"status": "skipped"} for name in STAGES}

    @contextmanager
    def track_stage(name: str) -> Iterator[None]:
        start_time = time.monotonic()
        try:
            yield
        except BaseException as error:
            stage_results[name] = {"status": "failed", "message": str(error)}
            raise
        stage_results[name] = {
            "status": "ok",
            "seconds": round(time.monotonic() - start_time, 3),
        }

    if load_date:
        files = files.where(~is_true(parse_date("load_date") > F.lit(load_date)))
    zone = RawZone.of(warehouse)
    try:
        with track_stage("check_delivery"):
            accept_delivery(files, warehouse)
        with track_stage("land"):
            if not zone.land(files).where("status = 'failed'").isEmpty():
                raise OSError(
                    f"some tables didn't land; see the manifests in {zone.location.path}"
                )
        with track_stage("register_bronze"):
            sources = store_latest_loads(warehouse, load_date)
            republish(warehouse, sources)
            for name, df in sources.items():
                df.createOrReplaceTempView(f"bronze_latest_{name}")
        with track_stage("test_sources"):
            checks.run_tests(sources, SOURCE_RULES, warehouse, "source_tests")
        for layer in ("silver", "gold"):
            with track_stage(layer):
                build_models(sources, warehouse, [layer])
    finally:
        succeeded = all(result["status"] == "ok" for result in stage_results.values())
        warehouse.reports("refreshes").append(
            {"load_date": load_date, "succeeded": succeeded, "stages": stage_results}
        )
