"""Column expressions used across jobs; all are built-in Spark functions, so they run inside generated code."""

from shelfcast.functions.scalar import (
    format_percent,
    future_dates,
    month_start,
    store_name,
    week_start,
)

__all__ = ["format_percent", "future_dates", "month_start", "store_name", "week_start"]
