"""Joins of many rows with facts about their keys, where a few keys may hold much of all rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Facts up to this many bytes are sent to all tasks, so the rows stay where they are.
SENT_BYTES = 48_000_000

# A key with more than one part in so many of all rows is hot; so there are fewer hot keys than this.
HOT_SHARE = 1000


def join_facts(rows: DataFrame, facts: DataFrame, key: str, how: str = "inner", width: Column | int = 64,
               sent_bytes: int = SENT_BYTES, hot_share: int = HOT_SHARE) -> DataFrame:
    """Join rows with facts: one fact for each key, read from a written table, with n, the rows that have it.

    width is the size of a fact in bytes.  Facts over sent_bytes are shuffled with the rows, except for those
    of hot keys: they are few whatever the data, and are sent to all tasks, so no task gets all rows of one key.
    how is inner or left.
    """
    size, total = facts.agg(F.sum(F.lit(width) if isinstance(width, int) else width), F.sum("n")).first()
    if (size or 0) <= sent_bytes:
        return rows.join(F.broadcast(facts), key, how)
    is_hot = F.col("n") * hot_share > total
    hot = facts.where(is_hot)
    others = rows.join(F.broadcast(hot.select(key)), key, "left_anti").join(facts.where(~is_hot), key, how)
    return rows.join(F.broadcast(hot), key).unionByName(others)
