"""Forecast next month's units of every product, for purchasing.

Sales per product are small and jumpy: a rare large order would lift a mean for months, so a product's forecast is
the median of its latest months. How many months to look back is learned from the shop's own history: the number
whose forecasts, made for every past month from the months before it, missed the fewest units.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martforge import schemas as S
from martforge.plans.mart import Mart, replay_mart
from martforge.session import checkpoint_dir, tune
from martforge.sources.tables import read_extracts

LOOK_BACK = (3, 6, 12, 24)  # months


def median_of_last(units: Column, months: int) -> Column:
    """The median of an array's last entries, at least 0."""
    latest = F.array_sort(F.slice(units, F.greatest(F.size(units) - months, F.lit(0)) + 1, months))
    lower, upper = F.floor((F.size(latest) + 1) / 2).cast("int"), F.floor(F.size(latest) / 2).cast("int") + 1
    return F.greatest((F.element_at(latest, lower) + F.element_at(latest, upper)) / 2, F.lit(0.0))


def _missed_units(units: Column, months: int) -> Column:
    """By how many units the forecasts for an array's second and later months are wrong together."""
    past = F.when(F.size(units) > 1, F.sequence(F.lit(1), F.size(units) - 1)).otherwise(F.array().cast("array<int>"))
    missed = F.transform(past, lambda n: F.abs(F.element_at(units, n + 1) - median_of_last(F.slice(units, F.lit(1), n), months)))
    return F.aggregate(missed, F.lit(0.0), lambda total, m: total + m)


def learn_look_back(series: DataFrame, units: Column) -> int:
    """The number of months whose forecasts missed the fewest units over all products; ties go to the longest."""
    errors = series.agg(*[F.sum(_missed_units(units, n)).alias(str(n)) for n in LOOK_BACK]).first()
    return min(LOOK_BACK, key=lambda n: (errors[str(n)] or 0.0, -n))


def monthly_units(lines: DataFrame) -> DataFrame:
    """Per product key: its units per month with sales, months counted through the years."""
    month = (F.floor(F.col("date_key") / 10000) * 12 + F.floor(F.col("date_key") / 100) % 100).cast("int")
    per_month = lines.groupBy("product_key", month.alias("month")).agg(F.coalesce(F.sum("quantity"), F.lit(0)).alias("units"))
    return per_month.groupBy("product_key").agg(F.map_from_entries(F.collect_list(F.struct("month", "units"))).alias("sold"))


def forecast_product_demand_from(mart: Mart) -> DataFrame:
    """One row per known product sold before the last month of the line facts.

    ``units`` are those of the last month, ``backtest`` its forecast from earlier months only, and ``forecast`` that
    for the month after it. Months without sales count as 0 from a product's first sale on.
    """
    spark = mart.fact_order_items.sparkSession
    checkpoint_dir(spark)
    sold = monthly_units(mart.fact_order_items).checkpoint()
    last = F.lit(sold.agg(F.max(F.array_max(F.map_keys("sold")))).first()[0]).cast("int")
    first = F.array_min(F.map_keys("sold"))
    months = F.transform(F.sequence(first, last), lambda m: F.coalesce(F.col("sold")[m], F.lit(0).cast("long")))
    series = sold.where((F.col("product_key") != S.UNKNOWN_KEY) & (first < last)).select("product_key", months.alias("all"))
    series = series.withColumn("earlier", F.slice("all", F.lit(1), F.size("all") - 1))
    forecasts = {
        name: median_of_last(F.col(history), learn_look_back(series, F.col(history))).alias(name)
        for name, history in (("backtest", "earlier"), ("forecast", "all"))
    }
    return series.join(mart.dim_product.select("product_key", "product_id"), "product_key").select(
        "product_id", F.element_at("all", -1).alias("units"), *forecasts.values()
    )


def forecast_product_demand(spark: SparkSession, folder: str) -> DataFrame:
    """Forecasts over the mart after all extracts are applied."""
    return forecast_product_demand_from(replay_mart(read_extracts(tune(spark), folder)))
