"""Lookup joins against dimension tables.

Dimensions are files or small aggregates of files, so Spark knows their size in bytes: it broadcasts them below
spark.sql.autoBroadcastJoinThreshold and shuffles beyond it.  No job runs while the plan is built.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame


def lookup_join(df: DataFrame, dim: DataFrame, on: str | Sequence[str], how: str = "left",
                columns: Sequence[str] | None = None) -> DataFrame:
    """Equi-join df with chosen columns of a dimension; null keys match nothing and a left join drops no df row."""
    return df.join(dim if columns is None else dim.select(*columns), on=on, how=how)
