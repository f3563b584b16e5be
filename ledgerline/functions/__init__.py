"""Column-expression helpers (all JVM-side built-ins, no Python UDFs)."""

from ledgerline.functions.calendar import month_name, parse_compact_date, quarter_label, year_of
from ledgerline.functions.money import line_amount, round_money
from ledgerline.functions.text import full_name, split_items

__all__ = [
    "full_name", "line_amount", "month_name", "parse_compact_date", "quarter_label",
    "round_money", "split_items", "year_of",
]
