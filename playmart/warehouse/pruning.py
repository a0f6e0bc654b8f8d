"""Filters for `Warehouse.read` that enable partition pruning and Parquet page skipping."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit, make_date

from playmart.schema import Table

_MAX_DAY_RANGES = 32
_YEAR_MONTH_SQL = "year * 100 + month"


def collect_distinct_dates(df: DataFrame, timestamp_col: str) -> list[date]:
    """Collect the sorted distinct dates of a timestamp column, at most one value per calendar day."""
    dates_df = (
        df.selectExpr(f"CAST({timestamp_col} AS DATE) AS day").dropna().distinct()
    )
    return sorted(row.day for row in dates_df.collect())


def in_load(*load_ids: str) -> Column:
    """Build a filter for rows that belong to the given loads."""
    return col("load_id").isin(*load_ids)


def build_month_filter(months: Iterable[tuple[int, int]]) -> Column:
    """Build a filter for rows whose timestamp falls in one of the given (year, month) pairs."""
    return expr(_YEAR_MONTH_SQL).isin(
        sorted({year * 100 + month for year, month in months})
    )


def expand_dates(dates: Iterable[date], margin_days: int) -> list[date]:
    """Return the sorted dates within `margin_days` of any input date."""
    ordinals = {
        day.toordinal() + offset
        for day in dates
        for offset in range(-margin_days, margin_days + 1)
    }
    return [
        date.fromordinal(ordinal)
        for ordinal in sorted(ordinals)
        if 1 <= ordinal <= date.max.toordinal()
    ]


def build_date_filter(table: Table, dates: Iterable[date]) -> Column:
    """Build a filter for rows timestamped on `dates`. With many disjoint ranges, dates in between may also match."""
    dates = sorted(set(dates))
    if not dates:
        return lit(False)
    if "day" in table.periods:
        return make_date("year", "month", "day").isin(dates)
    gaps = [((dates[i] - dates[i - 1]).days, i) for i in range(1, len(dates))]
    largest_gaps = sorted(gaps, reverse=True)[: _MAX_DAY_RANGES - 1]
    range_starts = [0, *sorted(i for gap, i in largest_gaps if gap > 1)]
    ranges_sql = " OR ".join(
        f"date BETWEEN DATE '{dates[start]}' AND DATE '{dates[end - 1]}'"
        for start, end in zip(range_starts, [*range_starts[1:], len(dates)])
    )
    month_filter = (
        build_month_filter((day.year, day.month) for day in dates)
        if table.periods
        else lit(True)
    )
    return month_filter & expr(ranges_sql)
