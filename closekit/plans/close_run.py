"""The whole month-end close in order, stopping before publishing when the gate fails."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from closekit import config
from closekit.plans.commentary import build_payload, computed_verdicts, write_payload
from closekit.plans.model import CloseModel, WarehouseModel
from closekit.plans.quality import run_checks
from closekit.plans.reporting import write_variance_analysis
from closekit.plans.warehouse import build_warehouse, close_log
from closekit.plans.workspace import job_folder
from closekit.sources.tables import CloseSources


def run_close(spark: SparkSession, root: str, out_root: str, expected_rows: int | None = None,
              close_period: str = config.DEFAULT_CLOSE_PERIOD,
              budget_year: int = config.DEFAULT_BUDGET_YEAR) -> DataFrame:
    """Warehouse build, quality gate, analysis, payload and commentary verdicts under out_root.

    The gate reads the warehouse as written and raises QualityGateFailed after reporting all six checks.  Then no
    analysis, payload or verdict is written, and readers of the warehouse still see the one before.
    Without expected_rows the gate checks the written fact against the ledger's
    lines after copy removal, counted apart from the fact.
    """
    warehouse_root = os.path.join(out_root, "warehouse")
    build = build_warehouse(CloseModel.at(spark, root), warehouse_root, close_period)
    print(close_log(build))

    if expected_rows is None:
        expected_rows = build.dedup_audit["rows_after"]
    sources = CloseSources(spark, root)
    run_checks(build.month_totals, sources.volume_price(), expected_rows, budget_year)
    build.publish()

    model = WarehouseModel(sources, warehouse_root)

    write_variance_analysis(model, os.path.join(out_root, "analysis"))
    payload_path = os.path.join(out_root, "variance_payload")
    write_payload(build_payload(model), payload_path)
    published = spark.read.schema(build_payload(model).schema).json(payload_path)

    verdict_path = os.path.join(out_root, "commentary_verdicts")
    computed_verdicts(model, published).write.mode("overwrite").parquet(verdict_path)
    return spark.read.parquet(verdict_path)


def month_end_close_run(spark: SparkSession, root: str, expected_rows: int | None = None,
                        close_period: str = config.DEFAULT_CLOSE_PERIOD,
                        budget_year: int = config.DEFAULT_BUDGET_YEAR, out_root: str | None = None) -> DataFrame:
    """Run the close end to end; expected_rows defaults to the ledger lines left after copy removal."""
    out_root = out_root or job_folder(spark, "close")
    return run_close(spark, root, out_root, expected_rows, close_period, budget_year)
