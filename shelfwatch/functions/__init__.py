"""Column expressions for typing raw listing text and report arithmetic."""

from shelfwatch.functions.scalars import (
    SNAPSHOT_FORMAT,
    couple_rating_nulls,
    edge_trim,
    format_snapshot_time,
    parse_price,
    parse_review_count,
    parse_snapshot_time,
    price_range_label,
    revenue_index,
    revenue_proportion,
    review_count_rejected,
    year_month,
)

__all__ = [
    "SNAPSHOT_FORMAT",
    "couple_rating_nulls",
    "edge_trim",
    "format_snapshot_time",
    "parse_price",
    "parse_review_count",
    "parse_snapshot_time",
    "price_range_label",
    "revenue_index",
    "revenue_proportion",
    "review_count_rejected",
    "year_month",
]
