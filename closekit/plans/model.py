"""The close as one lazily composed set of DataFrames over a folder of input tables.

Each attribute is built once per model, so jobs that need several outputs share
one plan for the ledger, the fact and the cross-tabs.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from closekit import config
from closekit.functions.cleaning import normalize_account
from closekit.operators import bridge, budget, dimensions, ledger, mapping, pivots, stores
from closekit.operators.slices import slice_fact
from closekit.operators.totals import month_totals
from closekit.plans.workspace import stage_table
from closekit.sources.tables import CloseSources


class CloseModel:
    """Inputs, warehouse tables and reports of a close, as lazy DataFrames."""

    def __init__(self, sources: CloseSources, staged: bool = False, as_of: str | None = None):
        self.sources = sources
        self.staged = staged
        self.as_of = as_of

    @classmethod
    def at(cls, spark: SparkSession, root: str, staged: bool = False, as_of: str | None = None) -> CloseModel:
        """A model over the tables under root.

        staged=True writes the fact's monthly totals once to the shared checkpoint folder, for jobs with several
        reports: they all come from that one pass over the ledger.  as_of leaves out lines extracted later.
        """
        return cls(CloseSources(spark, root), staged, as_of)

    @property
    def spark(self) -> SparkSession:
        return self.sources.spark

    # Ledger -----------------------------------------------------------------
    @cached_property
    def raw_ledger(self) -> DataFrame:
        lines = self.sources.gl_lines()
        return lines if self.as_of is None else lines.where(F.col("extracted_at") <= F.lit(self.as_of).cast("timestamp"))

    @cached_property
    def dedup(self) -> DataFrame:
        return ledger.dedup_ledger(self.raw_ledger)

    @cached_property
    def clean(self) -> DataFrame:
        return ledger.clean_ledger(self.dedup, strict=True)

    @cached_property
    def fact_lines(self) -> DataFrame:
        """The cleaned lines without the text that the fact doesn't need."""
        return ledger.clean_ledger(ledger.dedup_ledger(self.raw_ledger, ledger.FACT_COLUMNS), strict=True)

    # Chart and fact ---------------------------------------------------------
    @cached_property
    def lookup(self) -> DataFrame:
        return mapping.chart_lookup(self.sources.coa_accounts())

    @cached_property
    def actual(self) -> DataFrame:
        return mapping.actual_fact_rows(self.fact_lines, self.lookup)

    @cached_property
    def budget(self) -> DataFrame:
        return budget.budget_fact_rows(self.sources.budget_wide(), self.lookup)

    @cached_property
    def fact(self) -> DataFrame:
        return mapping.union_scenarios(self.actual, self.budget)

    @cached_property
    def totals(self) -> DataFrame:
        """Monthly totals of the fact, which reports sum up further."""
        totals = month_totals(self.fact)
        return stage_table(totals, "totals") if self.staged else totals

    def fact_of_groups(self, groups: tuple[str, ...]) -> DataFrame:
        """fact_pnl rows of the given mapped P&L groups, filtered before copy removal.

        A line's group depends only on its account name, which is part of the copy
        key, so keeping the raw lines whose normalised account maps to one of the
        groups (a semi-join with the chart) before the copy-removal
        shuffle gives the same rows while moving only those lines.  For groups
        reached only through the chart (not UNMAPPED) this equals filtering the
        fact after the build.
        """
        if config.UNMAPPED in groups:
            return self.fact.where(F.col("pnl_group").isin(list(groups)))
        accounts = self.lookup.where(F.col("pnl_group").isin(list(groups))).select("account")
        raw = self.raw_ledger.withColumn("account", normalize_account("account_name"))
        raw = raw.join(accounts, "account", "left_semi").drop("account")
        clean = ledger.clean_ledger(ledger.dedup_ledger(raw, ledger.FACT_COLUMNS), strict=True)
        actual = mapping.actual_fact_rows(clean, self.lookup)
        budget_rows = self.budget.where(F.col("pnl_group").isin(list(groups)))
        return mapping.union_scenarios(actual, budget_rows)

    # Dimensions -------------------------------------------------------------
    @cached_property
    def dim_costcenter(self) -> DataFrame:
        return dimensions.dim_costcenter(self.sources.store_master())

    @cached_property
    def missing_accounts(self) -> DataFrame:
        return dimensions.missing_accounts(self.totals if self.staged else self.fact, self.lookup)

    @cached_property
    def dim_account(self) -> DataFrame:
        return dimensions.dim_account(self.lookup, self.missing_accounts)

    @cached_property
    def dim_date(self) -> DataFrame:
        return dimensions.dim_date(self.totals if self.staged else self.fact)

    # Reports ----------------------------------------------------------------
    @cached_property
    def pivot(self) -> DataFrame:
        return pivots.scenario_pivot(self.totals if self.staged else self.fact)

    @cached_property
    def headline(self) -> DataFrame:
        return pivots.headline_sums(self.pivot)

    @cached_property
    def store_variance(self) -> DataFrame:
        return stores.store_revenue_variance(self.revenue_fact, self.dim_costcenter)

    @cached_property
    def revenue_fact(self) -> DataFrame:
        """Revenue of the fact: from the totals if they are kept, else its rows, filtered before copy removal."""
        if self.staged:
            return slice_fact(self.totals, groups=[config.REVENUE])
        return self.fact_of_groups((config.REVENUE,))

    @cached_property
    def bridge_effects(self) -> DataFrame:
        aligned = bridge.align_drivers(self.sources.volume_price(), self.sources.budget_drivers())
        return bridge.bridge_effects(aligned)


class WarehouseModel(CloseModel):
    """A close whose fact, totals and dimensions are read from a written warehouse instead of rebuilt."""

    def __init__(self, sources: CloseSources, warehouse_root: str):
        super().__init__(sources, staged=True)
        self.warehouse_root = warehouse_root

    def _table(self, name: str) -> DataFrame:
        from closekit.plans.warehouse import read_warehouse
        return read_warehouse(self.spark, self.warehouse_root, name)

    @cached_property
    def fact(self) -> DataFrame:
        return self._table("fact_pnl")

    @cached_property
    def totals(self) -> DataFrame:
        return self._table("month_totals")

    @cached_property
    def dim_account(self) -> DataFrame:
        return self._table("dim_account")

    @cached_property
    def dim_costcenter(self) -> DataFrame:
        return self._table("dim_costcenter")

    @cached_property
    def dim_date(self) -> DataFrame:
        return self._table("dim_date")
