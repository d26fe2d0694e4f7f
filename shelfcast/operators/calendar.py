"""Calendar tagging: date parts, seasons, holidays and promotion windows."""

from __future__ import annotations

from datetime import date
from itertools import chain

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.columns import day_of_week, iso_week, monday
from shelfcast.operators.common import bounded_broadcast

# Month number -> season name used by the planning calendar.
SEASON_BY_MONTH = {
    12: "Winter", 1: "Winter", 2: "Winter",
    3: "Spring", 4: "Spring",
    5: "Summer", 6: "Summer",
    7: "Monsoon", 8: "Monsoon", 9: "Monsoon",
    10: "Autumn", 11: "Autumn",
}


def tag_calendar(
    dates: DataFrame,
    holidays: DataFrame,
    season_by_month: dict[int, str] | None = None,
    date_col: str = "date",
) -> DataFrame:
    """ISO week, month, year, weekday (Monday 0), season and holiday flag per distinct date.

    ``dates`` is any dated table; ``holidays`` has a ``holiday_date`` column
    and a date is a holiday however often, and under whatever name, it appears.
    """
    season_map = F.create_map(*[F.lit(x) for x in chain.from_iterable((season_by_month or SEASON_BY_MONTH).items())])
    days = dates.select(F.col(date_col).alias("date")).where(F.col("date").isNotNull()).distinct()
    hol = holidays.select(F.col("holiday_date").alias("date")).where(F.col("date").isNotNull()).distinct()
    hol = bounded_broadcast(hol.withColumn("_hol", F.lit(1)))
    return days.join(hol, "date", "left").select(
        "date",
        iso_week("date").alias("week"),
        F.month("date").alias("month"),
        F.year("date").alias("year"),
        day_of_week("date").alias("day_of_week"),
        F.try_element_at(season_map, F.month("date")).alias("season"),
        F.coalesce(F.col("_hol"), F.lit(0)).cast("int").alias("is_holiday"),
    )


def tag_promotions(calendar: DataFrame, windows: DataFrame) -> DataFrame:
    """The promotion window covering each distinct calendar date; the latest listed wins.

    A window covers ``start_date..end_date`` inclusive; windows with a null bound
    or a start after their end cover nothing.  The windows table is small and
    checked before it is broadcast, so the range join runs as a nested-loop join
    against the calendar without exploding long windows into days.
    """
    valid = windows.where(
        F.col("start_date").isNotNull() & F.col("end_date").isNotNull() & (F.col("start_date") <= F.col("end_date"))
    ).select("window_no", "promo_event", "start_date", "end_date")
    days = calendar.select("date").where(F.col("date").isNotNull()).distinct()
    covered = days.join(
        bounded_broadcast(valid),
        (F.col("date") >= F.col("start_date")) & (F.col("date") <= F.col("end_date")),
        "left",
    )
    return covered.groupBy("date").agg(
        F.max_by("promo_event", "window_no").alias("promo_event"),
        F.max("window_no").alias("window_no"),
    )


def event_weeks(windows: DataFrame, holidays: DataFrame, first: date, last: date) -> DataFrame:
    """(week_start, promo_weeks, is_holiday_week) for the Monday weeks from ``first`` to ``last`` that hold an event.

    A week counts if any of its days lies in a promotion window, both ends included, or is a
    listed holiday.  Windows with a null end or a start after the end cover nothing.
    """
    start = F.greatest(monday("start_date"), F.lit(first))
    end = F.least("end_date", F.date_add(F.lit(last), 6))
    covered = windows.where((F.col("start_date") <= F.col("end_date")) & (start <= end))
    promoted = covered.select(F.explode(F.sequence(start, end, F.expr("interval 7 days"))).alias("week_start"), F.lit(1).alias("p"), F.lit(0).alias("h"))
    days_off = holidays.select(monday("holiday_date").alias("week_start"), F.lit(0).alias("p"), F.lit(1).alias("h"))
    listed = promoted.union(days_off.where(F.col("week_start").between(first, last)))
    return listed.groupBy("week_start").agg(F.max("p").alias("promo_weeks"), F.max("h").alias("is_holiday_week"))
