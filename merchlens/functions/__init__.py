"""Column expressions shared by every plan; all are Spark built-ins."""

from merchlens.functions.calendar import (
    CALENDAR_COLUMNS,
    MONTH_ABBREVIATIONS,
    WALL_CLOCK_LAYOUT,
    month_index,
    month_label,
    month_label_of_index,
    month_sort,
    month_sort_of_index,
    parse_wall_clock,
    present,
    wall_clock_instant,
    wall_clock_seconds,
    with_calendar_columns,
    with_parsed_time,
)
from merchlens.functions.money import (
    cents,
    cents_to_money,
    mean_money,
    percent,
    round_half_away,
    sum_cents,
)
from merchlens.functions.risk import (
    GROSS_MARGIN,
    INSTALLMENTS_ERROR_CODE,
    MONTHLY_DEFAULT_RATE,
    cumulative_default,
    cumulative_default_exact,
    expected_profit,
    payment_type,
    profit_factor,
    profit_factor_exact,
    profit_of_cents,
)
from merchlens.functions.bands import SALES_RANGE_ORDER, sales_range_rank

__all__ = [
    "CALENDAR_COLUMNS", "MONTH_ABBREVIATIONS", "WALL_CLOCK_LAYOUT", "month_index", "month_label",
    "month_label_of_index", "month_sort", "month_sort_of_index", "parse_wall_clock", "present",
    "wall_clock_instant", "wall_clock_seconds", "with_calendar_columns", "with_parsed_time",
    "cents",
    "cents_to_money", "mean_money", "percent", "round_half_away",
    "sum_cents", "GROSS_MARGIN", "INSTALLMENTS_ERROR_CODE", "MONTHLY_DEFAULT_RATE",
    "cumulative_default", "cumulative_default_exact", "expected_profit", "payment_type",
    "profit_factor", "profit_factor_exact", "profit_of_cents",
    "SALES_RANGE_ORDER", "sales_range_rank",
]
