"""Column expressions: each takes and returns a Column and stays inside codegen where Spark allows."""

from closekit.functions.calendar import calendar_attributes, group_order, month_name, quarter_label
from closekit.functions.cleaning import (
    blank_null_tokens,
    normalize_account,
    normalize_cost_center,
    parse_amount,
    parse_posting_date,
    strip_whitespace,
    to_period,
)
from closekit.functions.figures import extract_figure_tokens, mask_non_figures, parse_vn_number
from closekit.functions.reporting import ebit_weight, format_figure, report_round, variance_pct

__all__ = [
    "blank_null_tokens", "normalize_account", "normalize_cost_center", "parse_amount",
    "parse_posting_date", "strip_whitespace", "to_period", "calendar_attributes", "group_order",
    "month_name", "quarter_label", "extract_figure_tokens", "mask_non_figures", "parse_vn_number",
    "ebit_weight", "format_figure", "report_round", "variance_pct",
]
