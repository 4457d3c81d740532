"""Reports on user and card activity over time, built from warehouse rows and raw deliveries.

Window functions run over monthly aggregates, so window size is bounded by the number of months
regardless of a card's transaction volume.
"""

from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardflow.functions.dates import month_index, month_start
from cardflow.functions.money import money_as_double, ratio
from cardflow.operators.deliveries import CARDS, HOLDERS
from cardflow.operators.joins import lookup_join
from cardflow.operators.payments import IS_PURCHASE
from cardflow.operators.quantiles import exact_quantiles
from cardflow.schemas import CARD_KEY, CHARGE_KEY, MONEY_TOTAL_TYPE
from cardflow.sources.storage import materialize
from cardflow.sources.tables import read_table, read_warehouse


def aggregate_spending_by_group(
    transactions: DataFrame, holders: DataFrame, cards: DataFrame
) -> DataFrame:
    """Aggregate purchases by age decade, gender and card type, using current dimension records."""
    yearly_totals = (
        transactions.filter(IS_PURCHASE)
        .groupBy(*CARD_KEY, F.year("txn_date").alias("year"))
        .agg(
            F.count("*").alias("purchases"),
            F.sum("amount_usd").alias("usd"),
            F.sum("amount_vnd").alias("vnd"),
        )
    )
    enriched_df = lookup_join(
        lookup_join(yearly_totals, CARDS.current(cards), CARD_KEY),
        HOLDERS.current(holders),
        ["user_id"],
    )
    age_decade = F.expr(
        "try_cast(floor((bigint(year) - birth_year) / 10) * 10 AS int) AS age_decade"
    )
    return (
        enriched_df.groupBy(age_decade, "gender", "card_type")
        .agg(
            F.sum("purchases").alias("purchases"),
            F.count_distinct("user_id").alias("users"),
            F.sum("usd").alias("total_usd"),
            F.sum("vnd").alias("total_vnd"),
        )
        .withColumn("usd_per_user", ratio("total_usd", "users"))
    )


def build_monthly_statements(transactions: DataFrame, cards: DataFrame) -> DataFrame:
    """Build monthly card statements with a running total and utilisation of the month-end limit."""
    running_window = Window.partitionBy(*CARD_KEY).orderBy("month_start")
    statements = (
        transactions.groupBy(*CARD_KEY, month_start("txn_date").alias("month_start"))
        .agg(
            F.count("*").alias("txn_count"),
            F.expr("sum(greatest(amount_usd, 0)) AS purchases_usd"),
            F.expr("sum(least(amount_usd, 0)) AS refunds_usd"),
            F.sum("amount_usd").alias("net_usd"),
            F.sum("amount_vnd").alias("net_vnd"),
        )
        .withColumn("running_usd", F.sum("net_usd").over(running_window))
    )
    with_limit_df = CARDS.known_on(
        statements, cards, F.last_day("month_start"), ["limit_usd"]
    )
    utilisation = F.when(F.col("limit_usd") > 0, ratio("net_usd", "limit_usd"))
    return with_limit_df.withColumn("utilisation", utilisation)


def compute_rfm_scores(transactions: DataFrame) -> DataFrame:
    """Score each buyer from 1 to 5 on recency, frequency and monetary value (RFM).

    Scores reflect the share of buyers who rank lower. At least k/5 rank lower if and only if a
    value exceeds the k-th quintile, so twelve cut points are enough to score every buyer.
    """
    buyers = materialize(
        transactions.filter(IS_PURCHASE)
        .groupBy("user_id")
        .agg(
            F.max("txn_date").alias("last_date"),
            F.count("*").alias("purchases"),
            F.sum("amount_usd").alias("total_usd"),
        )
        .select(
            "user_id",
            F.datediff(_max_txn_date(transactions), "last_date").alias("recency_days"),
            "purchases",
            "total_usd",
        )
    )
    metrics = {
        "recency_score": -F.col("recency_days"),
        "frequency_score": F.col("purchases"),
        "monetary_score": F.col("total_usd"),
    }
    metric_values = buyers.select(
        *(metric.cast(MONEY_TOTAL_TYPE).alias(name) for name, metric in metrics.items())
    )
    histogram = materialize(
        metric_values.unpivot([], list(metrics), "score", "value")
        .groupBy("score", "value")
        .count()
    )
    quintiles = {f"cut_{k}": Fraction(k, 5) for k in range(1, 5)}
    cut_points = exact_quantiles(histogram, ["score"], "value", quintiles).collect()

    def compute_score(name: str) -> Column:
        above_cut_flags = [
            metrics[name] > row[cut]
            for row in cut_points
            if row.score == name
            for cut in quintiles
        ]
        return sum((flag.cast("int") for flag in above_cut_flags), F.lit(1))

    return buyers.withColumns({name: compute_score(name) for name in metrics})


def compute_cohort_retention(transactions: DataFrame) -> DataFrame:
    """Compute monthly retention for user cohorts defined by month of first purchase."""
    user_months = (
        transactions.filter(IS_PURCHASE)
        .groupBy("user_id", month_start("txn_date").alias("month"))
        .agg(F.sum("amount_usd").alias("usd"))
        .withColumn("cohort_month", F.min("month").over(Window.partitionBy("user_id")))
    )
    activity = materialize(
        user_months.groupBy("cohort_month", "month").agg(
            F.count("*").alias("active_users"), F.sum("usd").alias("total_usd")
        )
    )
    last_month = activity.agg(F.max("month")).scalar()
    month_spine = (
        activity.filter("month = cohort_month")
        .withColumn("age", month_index(last_month) - month_index("cohort_month"))
        .selectExpr(
            "cohort_month",
            "explode(sequence(0, age)) AS months_since",
            "active_users AS cohort_users",
        )
        .withColumn("month", F.add_months("cohort_month", "months_since"))
    )
    filled_df = (
        month_spine.join(activity, ["cohort_month", "month"], "left")
        .drop("month")
        .fillna(0)
    )
    return filled_df.withColumn("retention", ratio("active_users", "cohort_users"))


def find_recurring_charges(transactions: DataFrame, min_months: int = 3) -> DataFrame:
    """Find streaks of consecutive months in which a merchant charged a card the same amount."""
    monthly_charges = (
        transactions.filter(IS_PURCHASE)
        .groupBy(*CHARGE_KEY, month_index("txn_date").alias("month"))
        .agg(
            F.count("*").alias("charges"),
            F.min("txn_date").alias("first"),
            F.max("txn_date").alias("last"),
        )
    )
    # Gaps and islands: month index minus row number is constant within a streak and identifies it.
    streak_id = F.col("month") - F.row_number().over(
        Window.partitionBy(*CHARGE_KEY).orderBy("month")
    )
    return (
        monthly_charges.withColumn("streak", streak_id)
        .groupBy(*CHARGE_KEY, "streak")
        .agg(
            F.min("first").alias("first_date"),
            F.max("last").alias("last_date"),
            F.count("*").cast("int").alias("months"),
            F.sum("charges").alias("charges"),
        )
        .filter(f"months >= {min_months}")
        .withColumn("total_usd", F.expr("charges * amount_usd"))
        .withColumn(
            "ongoing",
            month_index("last_date") >= month_index(_max_txn_date(transactions)) - 1,
        )
        .drop("streak")
    )


def find_inactive_cards(
    transactions: DataFrame, cards: DataFrame, min_idle_days: int = 90
) -> DataFrame:
    """Find unexpired cards unused for ``min_idle_days`` days and flag holders who use another."""
    last_usage = materialize(
        transactions.groupBy(*CARD_KEY).agg(F.max("txn_date").alias("last_used"))
    )
    as_of_date = last_usage.agg(F.max("last_used")).scalar()
    card_recency = last_usage.withColumn(
        "idle_days", F.datediff(as_of_date, "last_used")
    )
    active_users = (
        card_recency.filter(f"idle_days < {min_idle_days}")
        .selectExpr("user_id", "true AS active")
        .distinct()
    )
    inactive_cards = (
        CARDS.current(cards)
        .filter(
            F.isnull("expires_month")
            | F.isnull(as_of_date)
            | (F.last_day("expires_month") >= as_of_date)
        )
        .join(card_recency, CARD_KEY, "left")
        .filter(f"idle_days IS NULL OR idle_days >= {min_idle_days}")
    )
    return lookup_join(inactive_cards, active_users, ["user_id"]).selectExpr(
        *CARD_KEY,
        "card_type",
        "limit_usd",
        "last_used",
        "idle_days",
        "active IS TRUE AS holder_active",
    )


def spend_by_cardholder_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report warehouse purchases by age, gender and card type."""
    holders, cards = (
        read_table(spark, data_dir, dimension.table) for dimension in (HOLDERS, CARDS)
    )
    return money_as_double(
        aggregate_spending_by_group(read_warehouse(spark, data_dir), holders, cards)
    )


def card_monthly_statement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report monthly statements for each card in the warehouse."""
    cards = read_table(spark, data_dir, CARDS.table)
    return money_as_double(
        build_monthly_statements(read_warehouse(spark, data_dir), cards)
    )


def cardholder_rfm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report recency, frequency and monetary scores for each buyer in the warehouse."""
    return money_as_double(compute_rfm_scores(read_warehouse(spark, data_dir)))


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report monthly retention for each first-purchase cohort in the warehouse."""
    return money_as_double(compute_cohort_retention(read_warehouse(spark, data_dir)))


def recurring_charges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the subscriptions detected in warehouse transactions."""
    return money_as_double(find_recurring_charges(read_warehouse(spark, data_dir)))


def dormant_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report cards from the raw deliveries with no warehouse transactions in the last 90 days."""
    cards = read_table(spark, data_dir, CARDS.table)
    return money_as_double(find_inactive_cards(read_warehouse(spark, data_dir), cards))


def _max_txn_date(transactions: DataFrame) -> Column:
    return transactions.agg(F.max("txn_date")).scalar()
