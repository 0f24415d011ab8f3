"""Explains revenue growth on the same month a year before."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closekit.functions.reporting import ratio_pct
from closekit.schemas import MONEY

_WHOLE = "decimal(20,0)"


def like_for_like(sales: DataFrame) -> DataFrame:
    """Revenue of each month against the same month a year before, parted into opened stores, closed stores, volume and price.

    Volume and price effects cover the stores that traded in both months; a category sold in only one of them counts 0
    in the other.  Every row is taken once as this month's and once as the earlier one of the year after, so sums
    replace a join of the sales with themselves.  Months without an earlier one are left out.
    """
    measures = ["units", "avg_price", "revenue"]
    year_later = F.concat(F.lpad((F.substring("period", 1, 4).cast("int") + 1).cast("string"), 4, "0"), F.substring("period", 5, 3))
    now = sales.select("period", "store", "category", *[F.col(c).cast(_WHOLE) for c in measures],
                       *[F.lit(0).cast(_WHOLE).alias(f"prior_{c}") for c in measures], F.lit(True).alias("is_now"))
    before = sales.select(year_later.alias("period"), "store", "category", *[F.lit(0).cast(_WHOLE).alias(c) for c in measures],
                          *[F.col(c).cast(_WHOLE).alias(f"prior_{c}") for c in measures], F.lit(False).alias("is_now"))
    both = [c for m in measures for c in (m, f"prior_{m}")]
    lines = now.unionByName(before).groupBy("period", "store", "category").agg(
        *[F.sum(c).cast(_WHOLE).alias(c) for c in both], F.bool_or("is_now").alias("now"), F.bool_or(~F.col("is_now")).alias("before"))
    volume = (F.col("units") - F.col("prior_units")) * F.col("prior_avg_price")
    price = (F.col("avg_price") - F.col("prior_avg_price")) * F.col("units")
    stores = lines.groupBy("period", "store").agg(
        F.sum("revenue").alias("revenue"), F.sum("prior_revenue").alias("prior_revenue"), F.sum(volume).alias("volume"),
        F.sum(price).alias("price"), F.bool_or("now").alias("now"), F.bool_or("before").alias("before"))

    def total(value: str, of: str = "true") -> F.Column:
        return F.coalesce(F.sum(F.when(F.expr(of), F.col(value))), F.lit(0)).cast(MONEY)

    months = stores.groupBy("period").agg(
        total("prior_revenue").alias("prior_revenue"), total("revenue", "not before").alias("opened"),
        (-total("prior_revenue", "not now")).cast(MONEY).alias("closed"),
        total("volume", "now and before").alias("volume_effect"), total("price", "now and before").alias("price_effect"),
        total("revenue").alias("revenue"), F.bool_or("now").alias("now"), F.bool_or("before").alias("before"),
    ).where("now and before")
    residual = F.expr("revenue - prior_revenue - opened - closed - volume_effect - price_effect")
    comparable, comparable_before = F.expr("revenue - opened"), F.expr("prior_revenue + closed")
    return months.select(
        "period", "prior_revenue", "opened", "closed", "volume_effect", "price_effect", residual.cast(MONEY).alias("residual"),
        "revenue", ratio_pct(comparable - comparable_before, comparable_before).alias("comparable_growth_pct"))
