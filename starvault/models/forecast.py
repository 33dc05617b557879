"""Forecast daily revenue per store using a linear trend and day-of-week seasonality."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_sub, expr, unix_date

from starvault.functions.values import sum_amounts
from starvault.sources.scratch import materialize
from starvault.sources.warehouse import open_tables
from starvault.vault.current import get_dated_sales

HORIZON_DAYS = 14
MIN_HISTORY_DAYS = 28


def forecast_revenue(
    sales: DataFrame,
    horizon_days: int = HORIZON_DAYS,
    cutoff_date: Column | None = None,
) -> DataFrame:
    """Forecast daily revenue by least squares for each store with at least four weeks of history.

    A store's time series runs from its first sale to ``cutoff_date`` (default: the latest sale date
    overall), with zero revenue on days without sales. The series is never materialized: the fit needs
    only revenue per weekday and the sum of day times revenue, and each weekday's dates are evenly spaced,
    so their mean and variance have closed forms. With one intercept per weekday, the trend is the pooled
    within-weekday slope.
    """
    weekday_sums = ", ".join(
        f"sum(IF(pmod(day, 7) = {weekday}, amount, 0))" for weekday in range(7)
    )
    store_stats = materialize(
        sales.selectExpr(
            "hk_store", "unix_date(sale_day) AS day", "nvl(total_amount, 0) AS amount"
        )
        .groupBy("hk_store")
        .agg(
            expr("min(day) AS first_day"),
            expr("max(day) AS last_day"),
            expr("CAST(sum(amount) AS decimal(28,2)) AS revenue"),
            expr("sum(day * amount) AS moment"),
            expr(f"array({weekday_sums}) AS weekdays"),
        )
    )
    # Time is measured relative to the forecast origin, the last day of the series.
    origin_day = (
        store_stats.agg(F.max("last_day")).scalar()
        if cutoff_date is None
        else unix_date(cutoff_date)
    )
    weekday_stats = (
        store_stats.withColumn("today", origin_day)
        .selectExpr("*", "today - first_day + 1 AS history_days")
        .filter(f"history_days >= {MIN_HISTORY_DAYS}")
        .selectExpr("*", "posexplode(weekdays) AS (weekday, weekday_revenue)")
        .selectExpr("*", "pmod(today - weekday, 7) AS days_since")
        .selectExpr("*", "double((history_days - 1 - days_since) DIV 7 + 1) AS days")
        .selectExpr(
            "*",
            "double(weekday_revenue) / days AS mean_revenue",
            "-days_since - 7 * (days - 1) / 2 AS mean_time",
            "7 * 7 * days * (days * days - 1) / 12 AS time_spread",
        )
    )
    store_window = "OVER (PARTITION BY hk_store)"
    between_weekday_term = f"sum(mean_time * double(weekday_revenue)) {store_window}"
    trend = f"(double(moment - today * revenue) - {between_weekday_term}) / sum(time_spread) {store_window}"
    return (
        weekday_stats.selectExpr("*", f"{trend} AS trend")
        .selectExpr("*", f"explode(sequence(1, {horizon_days})) AS ahead")
        .filter("pmod(today + ahead, 7) = weekday")
        .selectExpr(
            "hk_store",
            "date_from_unix_date(today + ahead) AS forecast_day",
            "mean_revenue + trend * (ahead - mean_time) AS forecast_revenue",
            "history_days",
        )
    )


def backtest(sales: DataFrame, horizon_days: int = HORIZON_DAYS) -> DataFrame:
    """Hold out the last ``horizon_days`` and return the forecast's mean absolute error per store.

    ``flat_error`` is the error of a baseline that always predicts the store's mean daily revenue. If
    ``forecast_error`` is no smaller, the store gains nothing from the trend and seasonality terms.
    """
    revenue = sum_amounts("total_amount").alias("total_amount")
    daily_revenue = materialize(sales.groupBy("hk_store", "sale_day").agg(revenue))
    cutoff_date = date_sub(daily_revenue.agg(F.max("sale_day")).scalar(), horizon_days)
    train = daily_revenue.filter(col("sale_day") <= cutoff_date)
    actuals = daily_revenue.selectExpr(
        "hk_store", "sale_day AS forecast_day", "double(total_amount) AS actual"
    )
    train_revenue = train.groupBy("hk_store").agg(
        expr("double(sum(total_amount)) AS past_revenue")
    )
    return (
        forecast_revenue(train, horizon_days, cutoff_date)
        .join(actuals, ["hk_store", "forecast_day"], "left")
        .fillna({"actual": 0})
        .join(train_revenue, "hk_store")
        .groupBy("hk_store")
        .agg(
            expr("avg(actual) AS mean_revenue"),
            expr("avg(abs(forecast_revenue - actual)) AS forecast_error"),
            expr("avg(abs(past_revenue / history_days - actual)) AS flat_error"),
        )
    )


def store_revenue_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each store's daily revenue for the next 14 days."""
    return forecast_revenue(get_dated_sales(open_tables(spark, data_dir)))


def forecast_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest each store's revenue forecast on the last 14 days."""
    return backtest(get_dated_sales(open_tables(spark, data_dir)))
