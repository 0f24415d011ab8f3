"""Structured Streaming jobs: incremental ledger ingest and the commentary guardrail on arrival."""
