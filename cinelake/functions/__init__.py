"""Column expressions built from Spark's own functions (no Python UDFs)."""

from cinelake.functions import columns, text
from cinelake.functions.columns import (
    clean_text,
    decimal_float,
    extract_fetch_year,
    file_base_name,
    is_json_object,
    list_names,
    month_name,
    parse_flag,
    parse_list_text,
    pooled_return,
    profit_percentage,
    round_half_up,
    strict_date,
    whole_number,
)

__all__ = [
    "columns", "text", "clean_text", "decimal_float", "extract_fetch_year",
    "file_base_name", "is_json_object", "list_names", "month_name",
    "parse_flag", "parse_list_text", "pooled_return", "profit_percentage",
    "round_half_up", "strict_date", "whole_number",
]
