"""Column helpers and aggregate expressions shared by every operator."""

from shelfcast.functions.columns import (
    clip,
    day_of_week,
    iso_week,
    last_valid,
    monday,
    nan_to_null,
    rnd,
    strip,
    title,
    utc_date,
)

__all__ = [
    "clip",
    "day_of_week",
    "iso_week",
    "last_valid",
    "monday",
    "nan_to_null",
    "rnd",
    "strip",
    "title",
    "utc_date",
]
