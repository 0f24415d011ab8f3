"""Commentary guardrail: figures in written text checked against a payload's numbers.

Per document the work is a bounded inner loop: its figures against the allowed
values of its own period, which come from one payload document.  The allowed
sets are read from a written table, so Spark knows their size and broadcasts them
when they are small: then the commentary is not shuffled and a period holding most
documents causes no skew.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from closekit import config
from closekit.functions.figures import extract_figure_tokens, figure_values, parse_vn_number
from closekit.schemas import FIGURE

_NUMERIC_LEAVES_SQL = """
WITH RECURSIVE walk(period, path, node) MAX RECURSION LEVEL 1000000 AS (
  SELECT period, '$', parse_json(payload) FROM {docs}
  UNION ALL
  SELECT w.period,
         CASE WHEN e.key IS NOT NULL THEN w.path || '.' || e.key ELSE w.path || '[' || e.pos || ']' END,
         e.value
  FROM walk w, LATERAL variant_explode(w.node) AS e
)
SELECT period, path, kind, node FROM (
  SELECT period, path, node, schema_of_variant(node) AS kind FROM (SELECT * FROM walk LIMIT ALL)
) WHERE kind = 'BOOLEAN' OR kind IN ('TINYINT', 'SMALLINT', 'INT', 'BIGINT', 'FLOAT', 'DOUBLE')
     OR kind LIKE 'DECIMAL%'
"""


def commentary_numbers(docs: DataFrame) -> DataFrame:
    """(doc_id, pos, token, value): every figure of each text, in order from pos 1, repeats kept."""
    return docs.select("doc_id", F.posexplode(extract_figure_tokens("text")).alias("p", "token")).select(
        "doc_id", (F.col("p") + 1).cast("int").alias("pos"), "token", parse_vn_number("token").alias("value"))


def numeric_leaves(payload_docs: DataFrame) -> DataFrame:
    """(period, path, value): every number or boolean at any depth of each JSON payload.

    The documents are parsed to VARIANT and walked with a recursive CTE over
    variant_explode, row by row on the executors; booleans count 1 and 0, and
    strings (even '12'), nulls and empty arrays give nothing.
    """
    spark = payload_docs.sparkSession
    leaves = spark.sql(_NUMERIC_LEAVES_SQL, docs=payload_docs.select("period", "payload"))
    value = F.when(F.col("kind") == "BOOLEAN",
                   F.when(F.variant_get("node", "$", "boolean"), F.lit(1)).otherwise(F.lit(0)).cast(FIGURE)
                   ).otherwise(F.try_variant_get("node", "$", "decimal(38,6)"))
    return leaves.select("period", "path", value.alias("value"))


def allowed_numbers(leaves: DataFrame) -> DataFrame:
    """(period, value): distinct values among each numeric leaf and its absolute value."""
    both = leaves.where(F.col("value").isNotNull()).select(
        "period", F.explode(F.array(F.col("value"), F.abs("value"))).alias("value"))
    return both.select("period", F.col("value").cast(FIGURE)).distinct()


def allowed_sets(allowed: DataFrame) -> DataFrame:
    """(period, allowed): one array per period, as large as one payload document's numbers."""
    return allowed.groupBy("period").agg(F.collect_set("value").alias("allowed"))


def document_verdicts(docs: DataFrame, allowed_by_period: DataFrame,
                      tolerance=config.FIGURE_TOLERANCE, also: Sequence[str] = ()) -> DataFrame:
    """One row per document: numbers_found, ascending distinct suspects and passed.

    A figure is supported when some allowed value of the document's period lies
    within the tolerance, inclusive, in exact decimal arithmetic.  A document with a
    null period or no payload has every figure suspect; a null figure is always suspect.
    The columns of docs named in also are kept.
    """
    tol = F.lit(tolerance).cast(FIGURE)
    joined = docs.join(allowed_by_period, "period", "left")
    values = figure_values("text")
    supported = lambda v: F.exists(F.col("allowed"), lambda a: F.abs(v - a) <= tol)
    suspects = F.filter(values, lambda v: v.isNull() | F.col("allowed").isNull() | ~supported(v))
    return joined.select(
        "doc_id", "period",
        F.size(values).cast("int").alias("numbers_found"),
        F.sort_array(F.array_distinct(suspects)).cast("array<decimal(38,6)>").alias("suspects"),
        *also,
    ).withColumn("passed", F.size("suspects") == 0)


def unsupported_numbers(found: DataFrame, allowed: DataFrame, tolerance=config.FIGURE_TOLERANCE) -> DataFrame:
    """Rows of found (doc_id, period, value) with no allowed value of the same period within tolerance.

    The band condition |value - allowed| <= tolerance is answered by an
    equi-join: values fall into buckets twice as wide as the tolerance (so a
    match is at most one bucket away even after rounding the bucket number),
    each allowed value is entered in its own bucket and both neighbours, and the
    exact decimal comparison then filters the few candidates.  No pairwise product of a
    period's figures and allowed values is formed.  A null value or period
    matches nothing and is kept.
    """
    tol = F.lit(tolerance).cast(FIGURE)
    width = F.lit(tolerance).cast("double") * 2
    bucket = lambda c: F.floor(F.col(c).cast("double") / width).cast("bigint")
    keyed = found.withColumn("_bucket", bucket("value"))
    bands = allowed.select(F.col("period").alias("_period"), F.col("value").alias("_allowed"),
                           F.explode(F.array(bucket("value") - 1, bucket("value"), bucket("value") + 1)).alias("_bucket"))
    matched = keyed.join(bands, (keyed["period"] == bands["_period"]) & (keyed["_bucket"] == bands["_bucket"])
                         & (F.abs(keyed["value"] - bands["_allowed"]) <= tol), "left_anti")
    return matched.drop("_bucket")


def trace_figures(docs: DataFrame, leaves: DataFrame, tolerance=config.FIGURE_TOLERANCE) -> DataFrame:
    """Every figure of each text with the published number of its period that supports it best.

    A published number supports a figure if it, or its absolute value, lies within the tolerance.  One of the same unit
    (both percentages or both amounts) goes before any other, then the nearest, then the first path.  Without such a
    number path, published and unit_agrees are null.
    """
    published = leaves.where("value is not null").groupBy("period").agg(
        F.collect_list(F.struct("path", "value", F.col("path").contains("pct").alias("is_pct"))).alias("published"))
    tol = F.lit(tolerance).cast(FIGURE)

    def support(token: F.Column) -> F.Column:
        value = parse_vn_number(token)
        candidates = F.transform("published", lambda p: F.struct(
            (p["is_pct"] != token.endswith("%")).alias("unit_differs"),
            F.least(F.abs(value - p["value"]), F.abs(value - F.abs(p["value"]))).alias("distance"), p["path"], p["value"]))
        return F.array_min(F.filter(candidates, lambda c: c["distance"] <= tol))

    figures = F.transform(extract_figure_tokens("text"), lambda token, at: F.struct(
        (at + 1).cast("int").alias("pos"), token.alias("token"), parse_vn_number(token).alias("value"), support(token).alias("best")))
    return docs.join(published, "period", "left").select("doc_id", F.inline(figures)).select(
        "doc_id", "pos", "token", "value", F.col("best.path").alias("path"), F.col("best.value").alias("published"),
        (~F.col("best.unit_differs")).alias("unit_agrees"))


def suspect_numbers(verdicts: DataFrame) -> DataFrame:
    """(doc_id, value): one row per document and distinct unsupported figure."""
    return verdicts.select("doc_id", F.explode("suspects").alias("value"))


def _numeric_values(col: F.Column, dtype: T.DataType) -> F.Column | None:
    """ARRAY<DECIMAL(38,6)> of every numeric leaf under col, from its type; None when there are none."""
    if isinstance(dtype, T.BooleanType):
        return F.array(F.when(col, F.lit(1)).when(~col, F.lit(0)).cast(FIGURE))
    if isinstance(dtype, (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType,
                          T.DecimalType)):
        return F.array(col.cast(FIGURE))
    if isinstance(dtype, T.StructType):
        parts = [p for f in dtype.fields if (p := _numeric_values(col[f.name], f.dataType)) is not None]
        if not parts:
            return None
        return F.concat(*[F.coalesce(p, F.array().cast(f"array<{FIGURE.simpleString()}>")) for p in parts])
    if isinstance(dtype, T.ArrayType):
        if _numeric_values(F.lit(None).cast(dtype.elementType), dtype.elementType) is None:
            return None
        return F.flatten(F.transform(col, lambda x: F.coalesce(
            _numeric_values(x, dtype.elementType), F.array().cast(f"array<{FIGURE.simpleString()}>"))))
    return None


def payload_struct_values(payload: DataFrame, key: str = "period") -> DataFrame:
    """(period, value) for every numeric field at any depth of a typed payload table.

    The leaves are found from the schema on the driver, so each payload row is
    flattened by one projection; null fields and strings add nothing.
    """
    parts = [p for f in payload.schema.fields if f.name != key
             if (p := _numeric_values(F.col(f.name), f.dataType)) is not None]
    empty = F.array().cast(f"array<{FIGURE.simpleString()}>")
    values = F.concat(*[F.coalesce(p, empty) for p in parts]) if parts else empty
    return payload.select(key, F.explode(values).alias("value"))


class CommentaryRejected(RuntimeError):
    """At least one commentary document carries unsupported figures."""


def enforce_verdicts(verdicts: DataFrame) -> int:
    """Raise CommentaryRejected when any document failed; returns the number of documents checked."""
    stats = verdicts.agg(F.count(F.lit(1)).alias("n"), F.count_if(~F.col("passed")).alias("failed")).first()
    if stats["failed"]:
        raise CommentaryRejected(f"{stats['failed']} of {stats['n']} commentary documents carry unsupported figures")
    return stats["n"]
