"""Column expressions shared by the builds, checks and reports.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation. None depends on the session time zone: business dates are
computed from epoch microseconds at a fixed offset.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The shop's business day is the calendar day at a fixed UTC-3 offset (no daylight saving).
BUSINESS_OFFSET_SECONDS = -3 * 3600

_MICROS_PER_DAY = 86_400_000_000


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def business_date(ts: Column | str, offset_seconds: int = BUSINESS_OFFSET_SECONDS) -> Column:
    """Calendar date of an instant shifted by a fixed offset: 01:00 UTC at -3h is the day before."""
    micros = F.unix_micros(_c(ts)) + F.lit(offset_seconds * 1_000_000)
    days = (micros - F.pmod(micros, F.lit(_MICROS_PER_DAY))) / F.lit(_MICROS_PER_DAY)
    return F.date_from_unix_date(days.cast("int"))


def date_key(d: Column | str) -> Column:
    """A date as the integer yyyymmdd."""
    d = _c(d)
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def date_key_year(k: Column | str) -> Column:
    return (_c(k) / 10000).cast("int")


def date_key_month(k: Column | str) -> Column:
    return (F.pmod(_c(k), F.lit(10000)) / 100).cast("int")


def iso_weekday(d: Column | str) -> Column:
    """Monday 1 ... Sunday 7."""
    return (F.weekday(_c(d)) + 1).cast("short")


def calendar_columns(d: Column | str) -> list[Column]:
    """The calendar dimension's columns for a date column."""
    d = _c(d)
    wd = iso_weekday(d)
    return [
        date_key(d).alias("date_key"),
        d.alias("full_date"),
        F.year(d).cast("short").alias("year"),
        F.quarter(d).cast("short").alias("quarter"),
        F.month(d).cast("short").alias("month"),
        F.dayofmonth(d).cast("short").alias("day"),
        wd.alias("iso_weekday"),
        (wd >= 6).alias("is_weekend"),
    ]


def elapsed_micros(start: Column | str, end: Column | str) -> Column:
    return (F.unix_micros(_c(end)) - F.unix_micros(_c(start))).cast("decimal(20,0)")


def delivery_days(ordered_at: Column | str, delivered_at: Column | str) -> Column:
    """Elapsed days, rounded half away from zero to two places; NULL if either end is NULL."""
    days = elapsed_micros(ordered_at, delivered_at) / F.lit(_MICROS_PER_DAY).cast("decimal(12,0)")
    return F.round(days, 2).cast("decimal(6,2)")


def elapsed_seconds(start: Column | str, end: Column | str) -> Column:
    """Elapsed seconds to two places, half away from zero; NULL while the end is NULL."""
    secs = elapsed_micros(start, end) / F.lit(1_000_000).cast("decimal(7,0)")
    return F.round(secs, 2).cast("decimal(20,2)")


def exact_sum(col: Column | str) -> Column:
    """Sum as decimal(38,0): exact for cents, NULLs ignored, 0 when there are no values."""
    return F.coalesce(F.sum(_c(col).cast("decimal(38,0)")), F.lit(0).cast("decimal(38,0)")).cast(
        "decimal(38,0)"
    )


def round_ratio(num: Column, den: Column, places: int = 0) -> Column:
    """num / den rounded half away from zero; NULL when den is 0 or NULL."""
    whole = "decimal(38,0)"
    num = (num.cast(whole) * F.lit(10**places)).cast(whole)
    den = F.when(den != 0, den.cast(whole))
    # Quotient and remainder are exact; a rounded quotient would be rounded a second time.
    rest = num % den
    away = F.when(F.abs(rest) * 2 < F.abs(den), 0).when((num < 0) == (den < 0), 1).otherwise(-1)
    units = (((num - rest) / den).cast(whole) + away).cast(whole)
    return (units / F.lit(10**places).cast("decimal(10,0)")).cast(f"decimal(38,{places})")


def cents_to_units(cents: Column) -> Column:
    """Whole currency units from cents, rounded half away from zero."""
    return F.round(cents.cast("decimal(38,0)") / F.lit(100).cast("decimal(3,0)"), 0).cast("decimal(38,0)")


def margin_percent(margin: Column, revenue: Column) -> Column:
    """100 * margin / revenue to one place, half away from zero; NULL when revenue is 0."""
    return round_ratio(margin.cast("decimal(38,0)") * F.lit(100), revenue, 1)


def ratio(num: Column, den: Column) -> Column:
    """num / den as a double; NULL when den is 0."""
    return F.when(den != 0, num.cast("double") / den.cast("double"))


def line_cost(quantity: Column | str, unit_cost: Column | str) -> Column:
    """quantity x unit cost, 0 when the cost is unknown or NULL."""
    return F.coalesce(_c(quantity) * F.coalesce(_c(unit_cost), F.lit(0)), F.lit(0)).cast("long")
