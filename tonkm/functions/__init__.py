"""Column functions: exact rounding, display formats, wording and cell parsing."""

from tonkm.functions.cells import (
    is_bad_number, is_blank, is_decimal, is_negative, parse_double, parse_long,
)
from tonkm.functions.describe import describe_move, describe_vs_market
from tonkm.functions.numbers import (
    format_count, format_money, month_code, month_text, round_exact, sorted_median, whole_text,
)
from tonkm.functions.text import (
    corridor_dest, corridor_label, corridor_origin, short_place, table_place, title_case,
)

__all__ = [
    "corridor_dest", "corridor_label", "corridor_origin", "describe_move",
    "describe_vs_market", "format_count", "format_money", "is_bad_number", "is_blank",
    "is_decimal", "is_negative", "month_code", "month_text", "parse_double", "parse_long",
    "round_exact", "short_place", "sorted_median", "table_place", "title_case", "whole_text",
]
