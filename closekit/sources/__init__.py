"""Readers for the close inputs: ledger extracts, master data, budgets, point-of-sale data,
commentary and published payloads."""

from closekit.sources.tables import CloseSources, read_table
from closekit.sources.files import read_commentary_text, read_ledger_csv, read_payload_json, read_volume_price_csv

__all__ = ["CloseSources", "read_table", "read_commentary_text", "read_ledger_csv", "read_payload_json",
           "read_volume_price_csv"]
