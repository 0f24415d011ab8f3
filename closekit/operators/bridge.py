"""Price/volume revenue bridge from point-of-sale actuals and budget drivers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closekit.schemas import AMOUNT, MONEY

BRIDGE_KEYS = ["store", "period", "category"]


def align_drivers(actual: DataFrame, budget: DataFrame) -> DataFrame:
    """Full outer match on store, period and category; missing measures become 0."""
    joined = actual.join(budget, BRIDGE_KEYS, "full")
    return joined.select(
        *BRIDGE_KEYS,
        F.coalesce("units", F.lit(0)).cast("bigint").alias("units"),
        F.coalesce("revenue", F.lit(0)).cast("bigint").alias("revenue"),
        F.coalesce("avg_price", F.lit(0)).cast("bigint").alias("avg_price"),
        F.coalesce("budget_units", F.lit(0)).cast("bigint").alias("budget_units"),
        F.coalesce("budget_price", F.lit(0)).cast(AMOUNT).alias("budget_price"),
        F.coalesce("budget_revenue", F.lit(0)).cast(AMOUNT).alias("budget_revenue"),
    )


def bridge_effects(aligned: DataFrame) -> DataFrame:
    """volume = (units - budget units) * budget price; price = (price - budget price) * units. No mix term."""
    units = F.col("units").cast("decimal(20,0)")
    budget_units = F.col("budget_units").cast("decimal(20,0)")
    price = F.col("avg_price").cast("decimal(20,0)")
    return aligned.withColumns({
        "volume_effect": ((units - budget_units) * F.col("budget_price")).cast(MONEY),
        "price_effect": ((price - F.col("budget_price")) * units).cast(MONEY),
    })


def _totals() -> list[F.Column]:
    return [
        F.sum("budget_revenue").cast(MONEY).alias("budget_revenue"),
        F.sum("volume_effect").cast(MONEY).alias("volume_effect"),
        F.sum("price_effect").cast(MONEY).alias("price_effect"),
        F.sum(F.col("revenue").cast("decimal(20,0)")).cast(MONEY).alias("actual_revenue"),
    ]


def bridge_totals(effects: DataFrame) -> DataFrame:
    """Per period: budget revenue, volume and price effects, actual revenue and the reported residual."""
    return effects.groupBy("period").agg(*_totals()).withColumn(
        "residual",
        (F.col("actual_revenue") - F.col("budget_revenue") - F.col("volume_effect") - F.col("price_effect")).cast(MONEY),
    )


def bridge_by_category(effects: DataFrame) -> DataFrame:
    """The four bridge sums per period and product category."""
    return effects.groupBy("period", "category").agg(*_totals())
