"""Predict which orders will not be paid within the payment term."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from careledger.functions.basics import coalesce_false
from careledger.functions.clock import add_hours, utc_date
from careledger.operators.joins import find_hot_keys
from careledger.operators.ordered import running_total, with_running_values
from careledger.predictions.risk import RiskModel
from careledger.runtime.scratch import materialize
from careledger.sources.warehouse import Warehouse

PAYMENT_TERM_DAYS = 30

# Thresholds in hours since order placement. A customer's payment history counts the orders still unpaid at each.
PAYMENT_DELAY_HOURS = {
    "placed": 0,
    "waited_hours": 6,
    "waited_days": 10 * 24,
    "overdue": (PAYMENT_TERM_DAYS + 1) * 24,
}
_DELAYS = tuple(PAYMENT_DELAY_HOURS)[1:]
_ORDER_FEATURES = ("product_name", "user_country", "order_currency")

MODEL = RiskModel(
    "late_payment_risk",
    outcome="paid_late",
    features=(
        *_ORDER_FEATURES,
        "price_class",
        *[f"times_{name}" for name in PAYMENT_DELAY_HOURS],
        *[f"share_{name}" for name in _DELAYS],
    ),
)


def build_payment_history_features(orders: DataFrame) -> DataFrame:
    """Return one row per order id with its attributes, its label and the customer's payment history at order time.

    Orders and their payment history events form one timeline per customer. Each event is timestamped when
    it becomes known. An order counts only strictly earlier events, so its own never leak into its features.
    """
    order_attrs = F.struct(
        F.col("order_timestamp").alias("at"),
        "customer_id",
        *_ORDER_FEATURES,
        "order_amount",
    )
    deduplicated_orders = materialize(
        orders.filter(F.isnotnull("order_id"))
        .groupBy("order_id")
        .agg(
            F.min(F.when(F.isnotnull("order_timestamp"), order_attrs)).alias("terms"),
            F.min("order_paid_timestamp").alias("paid_at"),
        )
        .filter(F.isnotnull("terms"))
        .select("order_id", "paid_at", "terms.*"),
        "placed-orders",
    )
    events = [
        F.struct(
            F.lit(None).cast("string").alias("mark"), F.col("at").alias("known_at")
        )
    ]
    events += [_mark(name, hours) for name, hours in PAYMENT_DELAY_HOURS.items()]
    order = F.when(
        F.isnull("mark"),
        F.struct("order_id", "at", "paid_at", *_ORDER_FEATURES, "order_amount"),
    )
    timeline = (
        deduplicated_orders.select("*", F.inline(F.array(*events)))
        .filter(F.isnotnull("known_at"))
        .select("customer_id", "known_at", "mark", order.alias("order"))
    )
    counts = {
        name: running_total((F.col("mark") == name).cast("int"))
        for name in PAYMENT_DELAY_HOURS
    }
    placed_on = utc_date("at")
    return (
        with_running_values(
            timeline,
            ["customer_id"],
            ["known_at", "mark"],
            find_hot_keys(orders, ["customer_id"]),
            **counts,
        )
        .filter(F.isnull("mark"))
        .select("order.*", *counts)
        .withColumns(
            {
                "placed_on": placed_on,
                "paid_late": ~coalesce_false(
                    F.datediff(utc_date("paid_at"), placed_on) <= PAYMENT_TERM_DAYS
                ),
                "price_class": F.floor(F.asinh("order_amount") * 2).cast("string"),
                **{
                    f"times_{name}": F.least(name, F.lit(4)).cast("string")
                    for name in PAYMENT_DELAY_HOURS
                },
                **{
                    f"share_{name}": F.col(name) / (F.col("placed") + 1)
                    for name in _DELAYS
                },
            }
        )
    )


def train(examples: DataFrame, cutoff: date, warehouse: Warehouse) -> None:
    """Fit and save the model on the ``build_payment_history_features`` rows whose term expired before the cutoff.

    More recent orders are excluded even if already paid, as they would bias the sample towards on-time payments.
    """
    with warehouse.transaction() as txn:
        MODEL.fit(
            examples.filter(F.date_add("placed_on", PAYMENT_TERM_DAYS) < cutoff), txn
        )


def score(
    examples: DataFrame, first_day: date, last_day: date, warehouse: Warehouse
) -> DataFrame:
    """Score the ``build_payment_history_features`` rows for orders placed in the given date range, inclusive."""
    in_period = examples.filter(F.col("placed_on").between(first_day, last_day))
    scored = MODEL.score(in_period, warehouse.snapshot(), "late_probability")
    return scored.select("order_id", "placed_on", "paid_late", "late_probability")


def _mark(event_name: str, delay_hours: int) -> Column:
    known_at = add_hours("at", delay_hours)
    should_emit = F.isnotnull("customer_id")
    if delay_hours:
        should_emit &= ~coalesce_false(F.col("paid_at") <= known_at)
    return F.when(
        should_emit,
        F.struct(F.lit(event_name).alias("mark"), known_at.alias("known_at")),
    )
