"""Jobs on the close folder as received: extracts, workbooks and commentary files in, a checked close out."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from closekit import config
from closekit.operators import guardrail
from closekit.plans.commentary import published_allowed_sets, report_verdicts
from closekit.plans.model import CloseModel
from closekit.plans.quality import run_checks
from closekit.plans.warehouse import build_warehouse, close_log, read_warehouse
from closekit.plans.workspace import job_folder
from closekit.sources.close_files import SHEETS, FileSources, commentary_files, files_in, ledger_extracts, read_close_files
from closekit.sources.tables import CloseSources
from closekit.sources.workbook import sheet_rows


def ledger_csv_extract_load(spark: SparkSession, root: str) -> DataFrame:
    """The raw ledger lines of all CSV extracts, as text, with the file each came from."""
    return ledger_extracts(read_close_files(spark, root))


def workbook_sheet_load(spark: SparkSession, root: str) -> DataFrame:
    """The rows of the chart, store, budget and driver sheets of all workbooks, as header-to-text maps."""
    return sheet_rows(files_in(read_close_files(spark, root), "workbooks", ".xlsx"), SHEETS)


def commentary_file_check(spark: SparkSession, root: str, tolerance=config.FIGURE_TOLERANCE,
                          enforce: bool = False) -> DataFrame:
    """A verdict for every commentary file against the published payload of the period in its name.

    Failures are reported; with enforce=True they also raise CommentaryRejected.
    """
    docs = commentary_files(read_close_files(spark, root)).withColumnRenamed("path", "doc_id")
    verdicts = guardrail.document_verdicts(docs, published_allowed_sets(CloseSources(spark, root)), tolerance)
    return report_verdicts(verdicts, enforce).select(
        F.col("doc_id").alias("path"), "period", "numbers_found", "suspects", "passed")


def close_from_files(spark: SparkSession, root: str, close_period: str = config.DEFAULT_CLOSE_PERIOD,
                     budget_year: int = config.DEFAULT_BUDGET_YEAR, warehouse_root: str | None = None) -> DataFrame:
    """Build the close warehouse from the files alone, run the six checks, and publish it when all pass.

    A failure of the build or of a check leaves an earlier warehouse under warehouse_root as it was.
    """
    warehouse_root = warehouse_root or job_folder(spark, "warehouse")
    sources = FileSources(spark, root)
    build = build_warehouse(CloseModel(sources), warehouse_root, close_period)
    print(close_log(build))
    run_checks(build.month_totals, sources.volume_price(), build.dedup_audit["rows_after"], budget_year)
    build.publish()
    return read_warehouse(spark, warehouse_root, "fact_pnl")
