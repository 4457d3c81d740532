"""Spending reports by time, location, channel and category, built from warehouse transactions."""

from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardflow.functions.dates import hour_of, month_index, month_start, valid_hh_mm_ss
from cardflow.functions.money import money_as_double, ratio, total
from cardflow.functions.text import folded
from cardflow.operators.joins import lookup_join
from cardflow.operators.payments import CHANNEL, IS_PURCHASE
from cardflow.operators.quantiles import exact_quantiles
from cardflow.sources.storage import materialize
from cardflow.sources.tables import read_warehouse

_QUANTILES = {
    "p25_usd": Fraction(1, 4),
    "median_usd": Fraction(1, 2),
    "p75_usd": Fraction(3, 4),
    "p99_usd": Fraction(99, 100),
}


def build_spending_cube(transactions: DataFrame) -> DataFrame:
    """Aggregate spending by year, channel and category, including all subtotals.

    ``totalled`` is the grouping ID, a bitmask of the aggregated dimensions (year 4, channel 2,
    category 1) that distinguishes a subtotal from a null category. The cube expands each row
    eight times, so the input is pre-aggregated per user.
    """
    dimensions = ["txn_year", "channel", "mcc"]
    user_totals = transactions.groupBy(
        F.year("txn_date").alias("txn_year"), F.expr(CHANNEL), "mcc", "user_id"
    ).agg(F.count("*").alias("rows"), _usd(), _total_vnd())
    return (
        user_totals.cube(*dimensions)
        .agg(
            F.grouping_id().cast("int").alias("totalled"),
            F.sum("rows").alias("txn_count"),
            F.count_distinct("user_id").alias("users"),
            F.sum("total_usd").alias("total_usd"),
            F.sum("total_vnd").alias("total_vnd"),
        )
        .select("totalled", *dimensions, "txn_count", "users", "total_usd", "total_vnd")
        .withColumn("mean_usd", ratio("total_usd", "txn_count"))
    )


def rollup_by_location(transactions: DataFrame) -> DataFrame:
    """Roll up purchases by city, state and overall, with each row's share of its parent total."""
    location_totals = (
        transactions.filter(IS_PURCHASE)
        .withColumns(
            {"state": folded("merchant_state"), "city": folded("merchant_city")}
        )
        .rollup("state", "city")
        .agg(
            F.expr(
                "CASE grouping_id() WHEN 0 THEN 'city' WHEN 1 THEN 'state' ELSE 'all' END AS grain"
            ),
            F.count("*").alias("purchases"),
            F.count_distinct("merchant_name").alias("merchants"),
            _usd(),
            _total_vnd(),
        )
    )
    location_totals = materialize(location_totals)
    parents = location_totals.filter("grain <> 'city'").selectExpr(
        "if(grain = 'all', 'state', 'city') AS grain",
        "state AS parent",
        "total_usd AS parent_usd",
    )
    children = location_totals.withColumn(
        "parent", F.expr("if(grain = 'city', state, NULL)")
    )
    return lookup_join(children, parents, ["grain", "parent"]).select(
        "grain",
        "state",
        "city",
        "purchases",
        "merchants",
        "total_usd",
        "total_vnd",
        ratio("total_usd", "parent_usd").alias("share_of_parent"),
    )


def aggregate_by_hour_of_week(transactions: DataFrame) -> DataFrame:
    """Aggregate purchases for all 168 hours of the week, even empty ones. Monday is weekday 1."""
    hourly_totals = (
        transactions.filter(IS_PURCHASE)
        .groupBy(
            (F.weekday("txn_date") + 1).alias("weekday_no"),
            hour_of(valid_hh_mm_ss(F.col("txn_time"))).alias("hour_no"),
        )
        .agg(
            F.count("*").alias("purchases"),
            F.count_distinct("user_id").alias("users"),
            _usd(),
        )
    )
    hour_spine = transactions.sparkSession.range(7 * 24, numPartitions=1).selectExpr(
        "int(id div 24 + 1) AS weekday_no",
        "int(id % 24) AS hour_no",
        "id >= 5 * 24 AS is_weekend",
    )
    weekday_purchases = F.sum("purchases").over(Window.partitionBy("weekday_no"))
    return (
        hour_spine.join(F.broadcast(hourly_totals), ["weekday_no", "hour_no"], "left")
        .fillna(0)
        .withColumn("mean_usd", ratio("total_usd", "purchases"))
        .withColumn("share_of_weekday", ratio("purchases", weekday_purchases))
    )


def build_channel_time_series(transactions: DataFrame) -> DataFrame:
    """Return gap-filled daily spending per channel, with weekly and month-to-date metrics."""
    daily = materialize(
        transactions.groupBy(F.expr(CHANNEL), "txn_date").agg(
            F.count("*").alias("txn_count"), _usd()
        )
    )
    days = daily.selectExpr(
        "sequence(unix_date(min(txn_date)), unix_date(max(txn_date)))"
    ).scalar()
    date_spine = (
        daily.select("channel")
        .distinct()
        .withColumn("days", days)
        .selectExpr("channel", "explode(days) AS day")
        .selectExpr("channel", "date_from_unix_date(day) AS txn_date")
    )
    w_channel = Window.partitionBy("channel").orderBy("txn_date")
    w_7d = w_channel.rowsBetween(-6, 0)
    w_mtd = Window.partitionBy("channel", month_start("txn_date")).orderBy("txn_date")
    return (
        date_spine.join(daily, ["channel", "txn_date"], "left")
        .fillna(0)
        .withColumn(
            "mean_7d_usd", ratio(F.sum("total_usd").over(w_7d), F.count("*").over(w_7d))
        )
        .withColumn("month_to_date_usd", F.sum("total_usd").over(w_mtd))
        .withColumn(
            "week_change_usd",
            F.col("total_usd") - F.lag("total_usd", 7).over(w_channel),
        )
    )


def compute_category_growth(transactions: DataFrame) -> DataFrame:
    """Compute month-over-month and year-over-year growth in purchase totals per category."""
    category_totals = (
        transactions.filter(f"{IS_PURCHASE} AND mcc IS NOT NULL")
        .groupBy("mcc", month_start("txn_date").alias("month_start"))
        .agg(_usd())
    )
    month_totals = category_totals.groupBy("month_start").agg(
        F.sum("total_usd").alias("month_usd")
    )
    w_category = Window.partitionBy("mcc").orderBy(month_index("month_start"))

    def compute_growth(months: int) -> Column:
        return (
            ratio(
                "total_usd",
                F.max("total_usd").over(w_category.rangeBetween(-months, -months)),
            )
            - 1
        )

    return lookup_join(
        category_totals, F.broadcast(month_totals), ["month_start"]
    ).select(
        *category_totals.columns,
        ratio("total_usd", "month_usd").alias("share_of_month"),
        compute_growth(1).alias("month_growth"),
        compute_growth(12).alias("year_growth"),
    )


def count_payment_errors(transactions: DataFrame) -> DataFrame:
    """Compute the count and rate of each payment error type by month and channel."""
    keys = ["month_start", "channel"]
    df = transactions.select(
        "*", month_start("txn_date").alias("month_start"), F.expr(CHANNEL)
    )
    error_labels = F.array_except(
        F.transform(F.split("errors", ","), folded), F.lit(["", "no"])
    )
    error_counts = (
        df.filter("errors <> 'No'")
        .withColumn("error_label", F.explode(error_labels))
        .groupBy(*keys, "error_label")
        .agg(
            F.count("*").alias("txn_count"),
            F.count_distinct("user_id").alias("users"),
            _usd(),
        )
    )
    joined = lookup_join(error_counts, df.groupBy(*keys).count(), keys)
    return joined.select(
        *error_counts.columns, ratio("txn_count", "count").alias("error_rate")
    )


def compute_purchase_distribution(transactions: DataFrame) -> DataFrame:
    """Compute exact purchase statistics per category, including the count and total above p99."""
    histogram = materialize(
        transactions.filter(IS_PURCHASE).groupBy("mcc", "amount_usd").count()
    )
    quantiles = exact_quantiles(histogram, ["mcc"], "amount_usd", _QUANTILES)
    count_above_p99 = F.expr("if(amount_usd > p99_usd, count, 0)")
    # Center amounts on the median to keep the single-pass variance numerically stable.
    deviation = "double(amount_usd - median_usd)"
    sum_of_squares = (
        f"sum(count * pow({deviation}, 2)) - pow(sum(count * {deviation}), 2) / size"
    )
    return (
        lookup_join(histogram, quantiles, ["mcc"])
        .groupBy(*quantiles.columns)
        .agg(
            F.min("amount_usd").alias("min_usd"),
            F.max("amount_usd").alias("max_usd"),
            ratio(F.expr("sum(amount_usd * count)"), "size").alias("mean_usd"),
            F.expr(f"sqrt(try_divide({sum_of_squares}, size - 1)) AS stddev_usd"),
            F.sum(count_above_p99).alias("large_purchases"),
            total(count_above_p99 * F.col("amount_usd")).alias("large_usd"),
        )
        .selectExpr(
            "mcc",
            "size AS purchases",
            "min_usd",
            *_QUANTILES,
            "max_usd",
            "mean_usd",
            "stddev_usd",
            "large_purchases",
            "large_usd",
        )
    )


def spend_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the warehouse spending cube, for use by dashboard filters."""
    return money_as_double(build_spending_cube(read_warehouse(spark, data_dir)))


def location_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return warehouse purchase totals overall, by state and by city."""
    return money_as_double(rollup_by_location(read_warehouse(spark, data_dir)))


def hour_weekday_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return warehouse purchase totals by weekday and hour."""
    return money_as_double(aggregate_by_hour_of_week(read_warehouse(spark, data_dir)))


def daily_spend_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily spending time series for each channel in the warehouse."""
    return money_as_double(build_channel_time_series(read_warehouse(spark, data_dir)))


def category_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly and yearly growth for each merchant category in the warehouse."""
    return money_as_double(compute_category_growth(read_warehouse(spark, data_dir)))


def error_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return warehouse payment error counts and rates by error type."""
    return money_as_double(count_payment_errors(read_warehouse(spark, data_dir)))


def amount_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distribution of warehouse purchase amounts by category."""
    return money_as_double(
        compute_purchase_distribution(read_warehouse(spark, data_dir))
    )


def _usd() -> Column:
    return F.sum("amount_usd").alias("total_usd")


def _total_vnd() -> Column:
    return F.sum("amount_vnd").alias("total_vnd")
