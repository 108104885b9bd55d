"""Subscriber churn prediction.

Statuses and refunds are undated, so they are excluded from the features to avoid target leakage.
"""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from careledger import rules
from careledger.customers.retention import CHURN_DAYS
from careledger.functions.basics import coalesce_false, coalesce_zero, integer_divide
from careledger.operators.joins import lookup_join
from careledger.predictions.risk import RiskModel
from careledger.runtime.scratch import materialize
from careledger.sources.warehouse import Warehouse

# Default as-of dates for the training features, in days before the cutoff.
TRAINING_LOOKBACKS = tuple(CHURN_DAYS + days for days in (0, 45, 90, 135))

MODEL = RiskModel(
    "churn_risk",
    outcome="churned",
    features=(
        "silence",
        "orders",
        "is_last_paid",
        "order_contacts",
        "recent_contacts",
        "open_cases",
        "slow_cases",
    ),
)


def build_subscriber_features(
    orders: DataFrame, consultations: DataFrame, as_of_dates: Sequence[date]
) -> DataFrame:
    """Return one row per ``as_of`` date and customer with a subscription order in the preceding ``CHURN_DAYS``.

    Features use only data available at the start of that date. The ``churned`` label is true if the
    customer placed no order in the following ``CHURN_DAYS``.
    """
    order_features = materialize(
        _build_order_features(orders, as_of_dates), "subscribers"
    )
    consultation_features = _build_consultation_features(order_features, consultations)
    return order_features.join(
        consultation_features, ["customer_id", "as_of"], "left"
    ).select(
        "customer_id",
        "as_of",
        "churned",
        F.concat_ws(
            "/",
            "product_name",
            integer_divide(F.datediff("as_of", "last_order_date"), 8),
        ).alias("silence"),
        "is_last_paid",
        _bucketize_count("orders", 4),
        *[_bucketize_count(name, 4) for name in ("order_contacts", "recent_contacts")],
        *[_bucketize_count(name, 2) for name in ("open_cases", "slow_cases")],
    )


def get_training_dates(
    cutoff: date, lookbacks: Sequence[int] = TRAINING_LOOKBACKS
) -> list[date]:
    """Return the dates ``lookbacks`` days before the cutoff.

    Each date yields at most one labelled row per customer, which bounds the training set size.
    """
    if not lookbacks or min(lookbacks) < CHURN_DAYS:
        raise ValueError(
            f"An outcome takes {CHURN_DAYS} days to show, so there must be lookbacks and none shorter"
        )
    return [cutoff - timedelta(lookback) for lookback in sorted(set(lookbacks))]


def train(subscribers: DataFrame, cutoff: date, warehouse: Warehouse) -> None:
    """Fit and save the model on the ``build_subscriber_features`` rows whose label was known at the cutoff."""
    with warehouse.transaction() as txn:
        MODEL.fit(subscribers.filter(F.date_add("as_of", CHURN_DAYS) <= cutoff), txn)


def score(subscribers: DataFrame, cutoff: date, warehouse: Warehouse) -> DataFrame:
    """Score the ``build_subscriber_features`` rows whose ``as_of`` date is the cutoff."""
    scored = MODEL.score(
        subscribers.filter(F.col("as_of") == cutoff),
        warehouse.snapshot(),
        "churn_probability",
    )
    return scored.select("customer_id", "churned", "churn_probability")


def _build_order_features(orders: DataFrame, as_of_dates: Sequence[date]) -> DataFrame:
    age_days = F.datediff("as_of", "order_date")
    is_subscription = F.col("product_name").isin(*rules.SUBSCRIPTION_PRODUCTS)
    subscription = F.struct(
        "order_timestamp",
        F.col("order_date").alias("last_order_date"),
        F.col("order_id").alias("last_order_id"),
        coalesce_false(F.col("order_paid_date") < F.col("as_of")).alias("is_last_paid"),
        "product_name",
    )
    return (
        orders.dropna(subset=["customer_id", "order_timestamp"])
        .withColumn("as_of", F.explode(F.lit(list(as_of_dates))))
        .filter(age_days > -CHURN_DAYS)
        .groupBy("customer_id", "as_of")
        .agg(
            F.max(
                F.when(is_subscription & age_days.between(1, CHURN_DAYS), subscription)
            ).alias("latest"),
            F.count_if(age_days > 0).alias("orders"),
            (F.min(age_days) > 0).alias("churned"),
        )
        .filter(F.isnotnull("latest"))
        .select("customer_id", "as_of", "orders", "churned", "latest.*")
    )


def _build_consultation_features(
    order_features: DataFrame, consultations: DataFrame
) -> DataFrame:
    """Aggregate each subscriber's consultations between their latest subscription order and ``as_of``."""
    latest_orders = order_features.select(
        "customer_id", "as_of", "last_order_id", "last_order_date"
    )
    was_closed = coalesce_false(F.col("resolution_date") < F.col("as_of"))
    return (
        lookup_join(
            consultations,
            latest_orders,
            ["customer_id"],
            "inner",
            spread_by=["consultation_date"],
        )
        .filter(
            (F.col("consultation_date") >= F.col("last_order_date"))
            & (F.col("consultation_date") < F.col("as_of"))
        )
        .groupBy("customer_id", "as_of")
        .agg(
            F.count("*").alias("recent_contacts"),
            F.count_if(F.col("order_id") == F.col("last_order_id")).alias(
                "order_contacts"
            ),
            F.count_if(~was_closed).alias("open_cases"),
            F.count_if(
                was_closed & (F.col("calendar_resolution_hours") > rules.SLA_HOURS)
            ).alias("slow_cases"),
        )
    )


def _bucketize_count(count_col: str, max_count: int) -> Column:
    """Convert a count to a categorical feature, capped at ``max_count``."""
    return (
        F.least(coalesce_zero(count_col), F.lit(max_count))
        .cast("string")
        .alias(count_col)
    )
