"""The close warehouse: build, validate, publish, re-close months, and the star model over it.

The fact is written once, by period, into a new version that readers don't see yet.  Validations, dimensions and
monthly totals are made from what was written, and the version is published when all validations pass.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from closekit import config, schemas
from closekit.functions.cleaning import parse_posting_date, to_period
from closekit.operators import dimensions, ledger, mapping, pivots, star
from closekit.operators.budget import budget_fact_rows
from closekit.operators.slices import slice_fact
from closekit.operators.totals import changed_periods, count_rows, month_totals
from closekit.plans.model import CloseModel
from closekit.plans.versions import NewVersion, read_published
from closekit.plans.workspace import job_folder, stage_table

WAREHOUSE_SCHEMAS = {
    "fact_pnl": schemas.FACT_PNL,
    "month_totals": schemas.MONTH_TOTALS,
    "dim_account": schemas.DIM_ACCOUNT,
    "dim_costcenter": schemas.DIM_COSTCENTER,
    "dim_date": schemas.DIM_DATE,
}


class CloseBuildFailed(RuntimeError):
    """A validation of the warehouse build failed; readers still see the warehouse as it was."""


@dataclass
class WarehouseBuild:
    """A validated version of the warehouse, to be published, and the figures of its close log."""

    version: NewVersion
    fact_pnl: DataFrame
    month_totals: DataFrame
    dedup_audit: dict
    unmapped: dict
    profile: dict

    def publish(self) -> None:
        """Let readers of the warehouse see this build in place of the one before."""
        self.version.publish()


def read_warehouse(spark: SparkSession, root: str, table: str) -> DataFrame:
    """One table of the published warehouse with its declared schema (period filters prune folders)."""
    return read_published(spark, root, table, WAREHOUSE_SCHEMAS[table])


def _write_dimensions(model: CloseModel, version: NewVersion) -> None:
    """Write the dimensions for all accounts and periods that the version's totals name."""
    totals = version.read("month_totals", schemas.MONTH_TOTALS)
    version.write("dim_account", dimensions.dim_account(model.lookup, dimensions.missing_accounts(totals, model.lookup)))
    version.write("dim_costcenter", model.dim_costcenter)
    version.write("dim_date", dimensions.dim_date(totals))


def _write_fact(model: CloseModel, fact: DataFrame, version: NewVersion, periods: list[str] | None = None) -> tuple[DataFrame, DataFrame]:
    """Write fact rows and their totals by period; both are returned as written."""
    try:
        written = version.write_periods("fact_pnl", fact, periods)
    except Exception as exc:
        # The strict cleaning raised inside the plan; say what failed for the close log.
        failures = ledger.parse_failures(model.dedup)
        examples = failures.limit(20).collect()
        if examples:
            detail = ", ".join(f"{r.line_id}:{r.field}={r.raw_value!r}" for r in examples)
            kinds = ", ".join(f"unreadable {field}" for field in sorted({r.field for r in examples}))
            raise CloseBuildFailed(f"{failures.count()} unreadable ledger values ({kinds}), among them: {detail}") from exc
        raise
    return written, version.write_periods("month_totals", month_totals(written), periods)


def build_warehouse(model: CloseModel, warehouse_root: str,
                    close_period: str | None = config.DEFAULT_CLOSE_PERIOD) -> WarehouseBuild:
    """Write and validate a new version of the warehouse without publishing it.

    Fails when two chart rows conflict, a non-blank amount or a date does not parse, or the latest Actual period is
    not the close period (None accepts any).
    """
    found = mapping.chart_conflicts(model.sources.coa_accounts())
    conflicts = found.limit(20).collect()
    if conflicts:
        raise CloseBuildFailed(f"conflicting chart of accounts rows for {found.count()} accounts, among them: "
                               + ", ".join(r.account for r in conflicts))
    version = NewVersion(model.spark, warehouse_root)
    fact, totals = _write_fact(model, model.fact, version)
    actual = totals.where(F.col("scenario") == config.ACTUAL)
    unmapped_key = F.col("pnl_group") == config.UNMAPPED
    stats = actual.agg(
        count_rows(actual).alias("actual_rows"),
        F.count_distinct("period").cast("bigint").alias("periods"),
        F.count_distinct("account").cast("bigint").alias("accounts"),
        F.count_distinct("cost_center").cast("bigint").alias("cost_centers"),
        F.max("period").alias("latest_period"),
        count_rows(actual, unmapped_key).alias("unmapped_rows"),
        F.sort_array(F.collect_set(F.when(unmapped_key, F.col("account")))).alias("unmapped_accounts"),
    ).first().asDict()
    profile = {k: stats[k] for k in ("actual_rows", "periods", "accounts", "cost_centers", "latest_period")}
    if close_period is not None and profile["latest_period"] != close_period:
        raise CloseBuildFailed(f"latest Actual period is {profile['latest_period']}, expected {close_period}")
    _write_dimensions(model, version)
    return WarehouseBuild(
        version=version, fact_pnl=fact, month_totals=totals,
        # Counted from the ledger, not from the fact, so that a line lost on the way shows.
        dedup_audit=ledger.dedup_audit(model.raw_ledger).first().asDict(),
        unmapped={"rows": stats["unmapped_rows"], "accounts": stats["unmapped_accounts"]},
        profile=profile,
    )


def close_log(build: WarehouseBuild) -> str:
    """The close log lines: copy removal, unmapped accounts and the Actual load profile."""
    a, u, p = build.dedup_audit, build.unmapped, build.profile
    return "\n".join([
        f"ledger lines {a['rows_before']} -> {a['rows_after']} ({a['removed']} re-sent copies removed)",
        f"unmapped Actual rows {u['rows']} on accounts {u['accounts']}",
        f"Actual rows {p['actual_rows']}, periods {p['periods']}, accounts {p['accounts']}, "
        f"cost centres {p['cost_centers']}, latest period {p['latest_period']}",
    ])


def close_warehouse_build(spark: SparkSession, root: str, close_period: str = config.DEFAULT_CLOSE_PERIOD,
                          warehouse_root: str | None = None) -> DataFrame:
    """Build, validate and publish the warehouse; returns fact_pnl as written."""
    warehouse_root = warehouse_root or job_folder(spark, "warehouse")
    build = build_warehouse(CloseModel.at(spark, root), warehouse_root, close_period)
    build.publish()
    print(close_log(build))
    return read_warehouse(spark, warehouse_root, "fact_pnl")


def months_fact(model: CloseModel, periods: list[str]) -> DataFrame:
    """fact_pnl rows of some periods, both scenarios, by the same rules as the full build.

    Copies are equal in posting_date, so filtering on the posting period before
    copy removal keeps the same lines while shuffling only those periods' rows.
    """
    # A line whose date cannot be read may belong to any period: it is kept here and fails the strict cleaning.
    in_periods = to_period(parse_posting_date("posting_date")).isin(periods)
    raw = model.raw_ledger.where(F.coalesce(in_periods, F.lit(True)))
    clean = ledger.clean_ledger(ledger.dedup_ledger(raw, ledger.FACT_COLUMNS), strict=True)
    actual = mapping.actual_fact_rows(clean, model.lookup)
    budget = budget_fact_rows(model.sources.budget_wide(), model.lookup).where(F.col("period").isin(periods))
    return mapping.union_scenarios(actual, budget)


def reclose_months(model: CloseModel, periods: list[str], warehouse_root: str) -> None:
    """Replace some periods in the warehouse, both scenarios together, and publish.

    Other periods keep their stored rows.  The dimensions gain rows for new accounts and periods.  A period without
    rows ends up empty, and a line that cannot be read leaves the warehouse as it was.
    """
    version = NewVersion(model.spark, warehouse_root, keep=True)
    _write_fact(model, months_fact(model, periods), version, periods)
    _write_dimensions(model, version)
    version.publish()


def reclose_period(spark: SparkSession, root: str, period: str = config.DEFAULT_CLOSE_PERIOD,
                   warehouse_root: str | None = None) -> DataFrame:
    """Re-close one month into a warehouse and return that period's stored fact rows.

    Without a warehouse_root a fresh warehouse is first built in the shared folder.
    """
    model = CloseModel.at(spark, root)
    if warehouse_root is None:
        warehouse_root = job_folder(spark, "reclose")
        build_warehouse(model, warehouse_root).publish()
    reclose_months(model, [period], warehouse_root)
    return slice_fact(read_warehouse(spark, warehouse_root, "fact_pnl"), period=period)


def catch_up(model: CloseModel, warehouse_root: str) -> DataFrame:
    """Re-close exactly the months whose fact rows have changed since the warehouse was published.

    The months are found by comparing the stored totals with those of today's inputs.  Returns, for each of them, the
    Actual rows, revenue and EBIT before and after; without changes nothing is written and no row comes back.
    """
    before = read_warehouse(model.spark, warehouse_root, "month_totals")
    after = stage_table(month_totals(model.fact), "totals")
    periods = [r.period for r in changed_periods(before, after).collect()]
    if periods:
        reclose_months(model, periods, warehouse_root)

    def figures(totals: DataFrame, when: str) -> DataFrame:
        own = totals.where(F.col("period").isin(periods))
        rows = own.groupBy("period").agg(count_rows(own, F.col("scenario") == config.ACTUAL).alias(f"rows_{when}"))
        return rows.join(pivots.headline_sums(pivots.scenario_pivot(own)), "period").select(
            "period", f"rows_{when}", F.col("revenue_actual").alias(f"revenue_{when}"), F.col("ebit_actual").alias(f"ebit_{when}"))

    both = figures(before, "before").join(figures(after, "after"), "period", "full")
    names = [f"{figure}_{when}" for figure in ("rows", "revenue", "ebit") for when in ("before", "after")]
    return both.select("period", *[F.coalesce(n, F.lit(0).cast(both.schema[n].dataType)).alias(n) for n in names])


def catch_up_close(spark: SparkSession, root: str, last_close: str = "2026-10-10T00:00:00Z",
                   warehouse_root: str | None = None) -> DataFrame:
    """Bring a warehouse up to date after late postings; returns the months that changed, before and after.

    Without a warehouse_root the warehouse as of the last close is first built from the lines extracted by then.
    """
    if warehouse_root is None:
        warehouse_root = job_folder(spark, "catch-up")
        build_warehouse(CloseModel.at(spark, root, as_of=last_close), warehouse_root, close_period=None).publish()
    return catch_up(CloseModel.at(spark, root), warehouse_root)


def dim_account_build(spark: SparkSession, root: str) -> DataFrame:
    """Chart accounts plus one UNMAPPED member per missing account, with report orders."""
    return CloseModel.at(spark, root, staged=True).dim_account


def dim_costcenter_build(spark: SparkSession, root: str) -> DataFrame:
    """Store master as cost centres plus head office and unassigned members."""
    return CloseModel.at(spark, root).dim_costcenter


def dim_date_build(spark: SparkSession, root: str) -> DataFrame:
    """Calendar attributes of every period in the fact."""
    return CloseModel.at(spark, root).dim_date


def star_fact_view(spark: SparkSession, root: str) -> DataFrame:
    """Every fact row resolved through account, cost-centre and calendar dimensions."""
    model = CloseModel.at(spark, root)
    return star.star_fact_view(model.fact, model.lookup, model.dim_costcenter)


def star_key_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Fact rows and distinct keys that resolve in no dimension, per dimension."""
    model = CloseModel.at(spark, root, staged=True)
    return star.star_key_coverage(model.totals, model.dim_account, model.dim_costcenter, model.dim_date)
