"""The star model: every fact row resolved through its dimensions, and slices of it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from closekit import config
from closekit.functions.calendar import group_order, period_year, quarter_label
from closekit.functions.reporting import weighted_amount
from closekit.operators.lookup import lookup_join
from closekit.operators.totals import count_rows
from closekit.schemas import MONEY


def star_fact_view(fact: DataFrame, lookup: DataFrame, dim_costcenter: DataFrame) -> DataFrame:
    """Each fact row with store, region, format, hierarchy and calendar attributes; none is dropped.

    The account dimension is the chart plus one UNMAPPED member per fact account
    the chart lacks, and the calendar dimension holds every fact period, so their
    attributes are derived per row instead of joining the fact back to dimensions
    computed from the fact itself: a chart match gives the chart's sub_group and
    group order, an unmatched non-null account its own name and UNMAPPED's order,
    and a period its calendar fields.  Only the chart and the cost-centre
    dimension are joined.
    """
    chart = ["account", F.col("sub_group").alias("_sub"), F.col("pnl_group").alias("_chart_group"),
             F.lit(True).alias("_in_chart")]
    with_acct = lookup_join(fact, lookup, "account", "left", columns=chart)
    with_cc = lookup_join(with_acct, dim_costcenter, "cost_center", "left",
                          columns=["cost_center", "store_name", "region", "format"])
    known = F.col("_in_chart").isNotNull()
    has_account = F.col("account").isNotNull()
    return with_cc.select(
        "period",
        F.when(F.col("period").isNotNull(), period_year("period")).alias("year"),
        F.when(F.col("period").isNotNull(), quarter_label("period")).alias("quarter"),
        "cost_center", "store_name", "region", "format", "account", "pnl_group",
        F.when(known, F.col("_sub")).when(has_account, F.col("account")).alias("sub_group"),
        F.when(known, group_order("_chart_group")).when(has_account, F.lit(config.GROUP_ORDER[config.UNMAPPED]))
        .cast("int").alias("group_order"),
        "scenario", "amount",
    )


def ebit_by_region_quarter(star: DataFrame) -> DataFrame:
    """Actual EBIT per (year, quarter, region); region is null for cost centres without a dimension row."""
    actual = star.where(F.col("scenario") == config.ACTUAL)
    return actual.groupBy("year", "quarter", "region").agg(
        F.coalesce(F.sum(weighted_amount("amount", "pnl_group")), F.lit(0)).cast(MONEY).alias("ebit_actual"))


def region_pnl_by_quarter(star: DataFrame) -> DataFrame:
    """Actual, budget and variance per (year, quarter, region, pnl_group)."""
    total = lambda s: F.coalesce(F.sum(F.when(F.col("scenario") == s, F.col("amount"))), F.lit(0)).cast(MONEY)
    return (star.groupBy("year", "quarter", "region", "pnl_group")
            .agg(total(config.ACTUAL).alias("actual"), total(config.BUDGET).alias("budget"))
            .withColumn("variance", (F.col("actual") - F.col("budget")).cast(MONEY)))


# Levels of the dashboard's hierarchies, coarsest first, with the columns that name a row at each.
TIME_LEVELS = {"year": ["year"], "quarter": ["year", "quarter"], "period": ["year", "quarter", "period"]}
PLACE_LEVELS = {"company": [], "region": ["region"], "cost_center": ["region", "cost_center"]}
LINE_LEVELS = {"pnl_group": ["pnl_group"], "sub_group": ["pnl_group", "sub_group"],
               "account": ["pnl_group", "sub_group", "account"]}


def drilldown_cube(star: DataFrame) -> DataFrame:
    """Actual, budget and variance at every combination of time, place and line level, in one aggregation.

    Columns below a row's level are null.  A null above it is a value of its own, such as the region of a cost centre
    without a dimension row: the level columns tell the two apart.
    """
    hierarchies = {"time_level": TIME_LEVELS, "place_level": PLACE_LEVELS, "line_level": LINE_LEVELS}
    sets = [t + p + a for t in TIME_LEVELS.values() for p in PLACE_LEVELS.values() for a in LINE_LEVELS.values()]
    keys = [c for levels in hierarchies.values() for c in list(levels.values())[-1]]

    def level(levels: dict[str, list[str]]) -> Column:
        # The finest column that the row is grouped by names its level.
        name = F.lit(next(iter(levels)))
        for finer, columns in levels.items():
            name = F.when(F.grouping(columns[-1]) == 0, F.lit(finer)).otherwise(name) if columns else name
        return name

    total = lambda s: F.coalesce(F.sum(F.when(F.col("scenario") == s, F.col("amount"))), F.lit(0)).cast(MONEY)
    return (star.groupingSets(sets, *keys)
            .agg(*[level(levels).alias(name) for name, levels in hierarchies.items()],
                 total(config.ACTUAL).alias("actual"), total(config.BUDGET).alias("budget"))
            .select(*hierarchies, *keys, "actual", "budget", (F.col("actual") - F.col("budget")).cast(MONEY).alias("variance")))


def star_key_coverage(fact: DataFrame, dim_account: DataFrame, dim_costcenter: DataFrame,
                      dim_date: DataFrame) -> DataFrame:
    """Per dimension: fact rows whose key is null or unknown to it, and the distinct unknown keys.

    The fact is first reduced to one row per key combination with its row
    count, so each lookup touches a key-sized table, not the fact.
    """
    keys = fact.groupBy("account", "cost_center", "period").agg(count_rows(fact).alias("_rows"))

    def unresolved(key: str, dim: DataFrame, name: str) -> DataFrame:
        per_key = keys.groupBy(key).agg(F.sum("_rows").alias("_rows"))
        dim_keys = dim.select(key).where(F.col(key).isNotNull()).distinct().withColumn("_found", F.lit(True))
        flagged = per_key.join(dim_keys, key, "left").where(F.col("_found").isNull())
        return flagged.agg(
            F.coalesce(F.sum("_rows"), F.lit(0)).cast("bigint").alias("fact_rows"),
            F.count(key).cast("bigint").alias("keys"),
        ).select(F.lit(name).alias("dimension"), "fact_rows", "keys")

    return (unresolved("account", dim_account, "account")
            .unionByName(unresolved("cost_center", dim_costcenter, "cost_center"))
            .unionByName(unresolved("period", dim_date, "period")))
