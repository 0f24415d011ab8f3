"""Payload publishing and the commentary guardrail jobs."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from closekit import config
from closekit.functions.reporting import millions, pct_1dp
from closekit.operators import bridge, guardrail, stores
from closekit.operators.slices import slice_fact
from closekit.plans.model import CloseModel
from closekit.plans.reporting import headline_frame
from closekit.plans.workspace import job_folder, stage_table
from closekit.schemas import FIGURE
from closekit.sources.files import read_payload_json
from closekit.sources.tables import CloseSources

VERDICT_COLUMNS = ["doc_id", "period", "numbers_found", "suspects", "passed"]


def _store_list(top: DataFrame, name: str) -> DataFrame:
    """(period, name): the top-k rows of a period in rank order as (store, var_m) structs; k rows at most."""
    return top.groupBy("period").agg(
        F.transform(F.sort_array(F.collect_list(F.struct("rank", "cost_center", "var_m"))),
                    lambda s: F.struct(s["cost_center"].alias("store"), s["var_m"].alias("var_m"))).alias(name))


def build_payload(model: CloseModel, k: int = config.DEFAULT_TOP_K, variance: DataFrame | None = None) -> DataFrame:
    """One nested payload record per fact period, rounded last from the exact figures.

    The store lists come from variance (period, cost_center, variance), by default the ledger's revenue variance.
    """
    variance = model.store_variance if variance is None else variance
    h = headline_frame(model)
    totals = bridge.bridge_totals(model.bridge_effects).select("period", "volume_effect", "price_effect")
    misses = _store_list(stores.top_misses(variance, k), "top_store_misses")
    beats = _store_list(stores.top_beats(variance, k), "top_store_beats")
    empty = F.array().cast("array<struct<store:string,var_m:bigint>>")
    joined = h.join(totals, "period", "left").join(misses, "period", "left").join(beats, "period", "left")
    return joined.select(
        "period",
        F.struct(millions("revenue_actual").alias("actual_m"), millions("revenue_budget").alias("budget_m"),
                 millions("revenue_variance").alias("var_m"), pct_1dp("revenue_var_pct").alias("var_pct")).alias("revenue"),
        F.struct(pct_1dp("gm_actual").alias("actual"), pct_1dp("gm_budget").alias("budget")).alias("gross_margin_pct"),
        F.struct(millions("ebit_actual").alias("actual_m"), millions("ebit_budget").alias("budget_m"),
                 millions("ebit_variance").alias("var_m"), pct_1dp("ebit_var_pct").alias("var_pct")).alias("ebit"),
        F.struct(F.coalesce(millions("volume_effect"), F.lit(0).cast("bigint")).alias("volume_effect_m"),
                 F.coalesce(millions("price_effect"), F.lit(0).cast("bigint")).alias("price_effect_m"))
        .alias("revenue_bridge"),
        F.coalesce("top_store_misses", empty).alias("top_store_misses"),
        F.coalesce("top_store_beats", empty).alias("top_store_beats"),
    )


def write_payload(payload: DataFrame, path: str) -> None:
    """One JSON document per period, one per line; null fields kept, non-ASCII text written as is."""
    payload.write.mode("overwrite").option("ignoreNullFields", False).json(path)


def variance_payload(spark: SparkSession, root: str, out_path: str | None = None) -> DataFrame:
    """Assemble and publish each period's payload; returns the payload as written."""
    out_path = out_path or os.path.join(job_folder(spark, "payload"), "variance_payload")
    model = CloseModel.at(spark, root, staged=True)
    payload = build_payload(model)
    write_payload(payload, out_path)
    return spark.read.schema(payload.schema).json(out_path)


def variance_payload_restated(spark: SparkSession, root: str, out_path: str | None = None) -> DataFrame:
    """The payload with stores judged by point-of-sale revenue, so revenue booked as UNASSIGNED counts where it was earned.

    unassigned_revenue_m tells how much revenue the ledger still lacks a store for.
    """
    out_path = out_path or os.path.join(job_folder(spark, "payload"), "variance_payload_restated")
    model = CloseModel.at(spark, root, staged=True)
    restated = stores.restated_variance(model.revenue_fact, model.sources.volume_price()).where("rank is not null")
    unassigned = slice_fact(model.store_variance, cost_center=config.UNASSIGNED).select(
        "period", millions("actual").alias("unassigned_revenue_m"))
    payload = build_payload(model, variance=restated.select("period", "cost_center", F.col("restated_variance").alias("variance")))
    payload = payload.join(unassigned, "period", "left").fillna(0, ["unassigned_revenue_m"])
    write_payload(payload, out_path)
    return spark.read.schema(payload.schema).json(out_path)


def commentary_numbers(spark: SparkSession, root: str) -> DataFrame:
    """Every figure written in each commentary, after hiding store codes, dates and years."""
    return guardrail.commentary_numbers(CloseSources(spark, root).commentary())


def payload_numeric_leaves(spark: SparkSession, root: str) -> DataFrame:
    """Every numeric value anywhere inside each published payload document, with its path."""
    return guardrail.numeric_leaves(CloseSources(spark, root).payload_docs())


def payload_allowed_numbers(spark: SparkSession, root: str) -> DataFrame:
    """Per period, the numbers a commentary may cite: each payload number and its absolute value."""
    return guardrail.allowed_numbers(guardrail.numeric_leaves(CloseSources(spark, root).payload_docs()))


def payload_json_round_trip(spark: SparkSession, root: str, out_path: str | None = None) -> DataFrame:
    """Publish the computed payload and list every number in the written documents, read as published ones are."""
    out_path = out_path or os.path.join(job_folder(spark, "payload"), "variance_payload")
    write_payload(build_payload(CloseModel.at(spark, root)), out_path)
    return guardrail.numeric_leaves(read_payload_json(spark, out_path))


# Headline figures of a payload, by their place in the document.
HEADLINE_FIGURES = (
    "revenue.actual_m", "revenue.budget_m", "revenue.var_m", "revenue.var_pct",
    "gross_margin_pct.actual", "gross_margin_pct.budget",
    "ebit.actual_m", "ebit.budget_m", "ebit.var_m", "ebit.var_pct",
    "revenue_bridge.volume_effect_m", "revenue_bridge.price_effect_m",
)


def published_figures_restatement(spark: SparkSession, root: str) -> DataFrame:
    """Each published headline figure beside its value from today's ledger; restated tells whether they differ.

    A place that is missing or holds no number counts as null, on either side.
    """
    document = F.try_parse_json("payload")

    def number(figure: str) -> F.Column:
        node = F.try_variant_get(document, f"$.{figure}", "variant")
        is_number = F.schema_of_variant(node).rlike("^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL)")
        return F.when(is_number, F.try_variant_get(document, f"$.{figure}", FIGURE.simpleString()))

    published = CloseSources(spark, root).payload_docs().select("period", F.inline(F.array(*[
        F.struct(F.lit(f).alias("figure"), number(f).alias("published")) for f in HEADLINE_FIGURES])))
    current = build_payload(CloseModel.at(spark, root)).select("period", F.inline(F.array(*[
        F.struct(F.lit(f).alias("figure"), F.col(f).cast(FIGURE).alias("current")) for f in HEADLINE_FIGURES])))
    return published.join(current, ["period", "figure"], "left").select(
        "period", "figure", "published", "current",
        (F.col("current") - F.col("published")).cast(FIGURE).alias("difference"),
        (~F.col("current").eqNullSafe(F.col("published"))).alias("restated"))


def published_allowed_sets(sources: CloseSources) -> DataFrame:
    """Per period, the numbers its published payload allows a commentary to cite."""
    return stage_table(guardrail.allowed_sets(guardrail.allowed_numbers(guardrail.numeric_leaves(sources.payload_docs()))),
                       "allowed-numbers")


def published_verdicts(sources: CloseSources, tolerance=config.FIGURE_TOLERANCE) -> DataFrame:
    return guardrail.document_verdicts(sources.commentary(), published_allowed_sets(sources), tolerance)


def report_verdicts(verdicts: DataFrame, enforce: bool = False) -> DataFrame:
    """Write the verdicts, report how many documents failed, and return them; enforce=True raises on a failure."""
    verdicts = stage_table(verdicts, "verdicts")
    failed, total = verdicts.agg(F.count_if(~F.col("passed")), F.count("*")).first()
    print(f"[{'FAIL' if failed else 'PASS'}] {failed} of {total} commentary documents carry unsupported figures")
    if enforce:
        guardrail.enforce_verdicts(verdicts)
    return verdicts


def commentary_suspect_numbers(spark: SparkSession, root: str, tolerance=config.FIGURE_TOLERANCE) -> DataFrame:
    """Figures of each commentary that match no published number of its period within the tolerance."""
    return guardrail.suspect_numbers(published_verdicts(CloseSources(spark, root), tolerance))


def commentary_figure_trace(spark: SparkSession, root: str, tolerance=config.FIGURE_TOLERANCE) -> DataFrame:
    """For every figure in a commentary, the published number that supports it, and whether their units agree."""
    sources = CloseSources(spark, root)
    leaves = stage_table(guardrail.numeric_leaves(sources.payload_docs()), "published-numbers")
    return guardrail.trace_figures(sources.commentary(), leaves, tolerance)


def commentary_guardrail(spark: SparkSession, root: str, tolerance=config.FIGURE_TOLERANCE,
                         enforce: bool = False) -> DataFrame:
    """A verdict for every commentary document against the published payload of its period.

    Failures are reported.  With enforce=True the job also raises CommentaryRejected
    when any document fails, so a publishing step can stop on it.
    """
    return report_verdicts(published_verdicts(CloseSources(spark, root), tolerance).select(*VERDICT_COLUMNS), enforce)


def computed_verdicts(model: CloseModel, payload: DataFrame | None = None,
                      tolerance=config.FIGURE_TOLERANCE) -> DataFrame:
    """Verdicts of every commentary document against the payload computed from this close's data."""
    payload = payload if payload is not None else build_payload(model)
    allowed = stage_table(guardrail.allowed_sets(guardrail.allowed_numbers(guardrail.payload_struct_values(payload))),
                          "allowed-numbers")
    return guardrail.document_verdicts(model.sources.commentary(), allowed, tolerance).select(*VERDICT_COLUMNS)


def close_commentary_check(spark: SparkSession, root: str, tolerance=config.FIGURE_TOLERANCE) -> DataFrame:
    """Commentary figures checked against the payload computed from this close's own data."""
    return computed_verdicts(CloseModel.at(spark, root, staged=True), tolerance=tolerance)
