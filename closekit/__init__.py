"""closekit: the month-end financial close of a multi-store retailer as Spark jobs.

The package turns raw ledger extracts, a wide monthly budget and master data into
a star-schema warehouse, gates it with reconciliation and data-quality checks,
computes actual-versus-budget reporting (P&L, margin, EBIT, store variance,
price/volume bridge), publishes a headline payload and checks written commentary
against it.  Every operator is a DataFrame -> DataFrame (or Column) function that
Catalyst plans and the cluster runs.

Layout:
    functions/   Column expressions (cleaning, calendar, reporting, figures)
    sources/     Readers for the raw inputs and published documents
    operators/   DataFrame operators (dedup, mapping, pivots, bridge, checks, ...)
    plans/       End-to-end jobs over a folder of input tables
    streaming/   Structured Streaming versions of the ingest and the guardrail
"""

__version__ = "0.1.0"
