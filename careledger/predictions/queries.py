"""Training and scoring jobs on the data in ``data_dir``. Fitted models are saved to the warehouse at ``target``."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from careledger.models.layers import Layers
from careledger.predictions import churn, late_payment, sla_breach, volume
from careledger.runtime.scratch import materialize
from careledger.sources.warehouse import Warehouse

_CUTOFF = date(2025, 4, 1)


def sla_breach_risk_model(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    cutoff: date = _CUTOFF,
) -> DataFrame:
    """Score each consultation opened on or after the cutoff for its risk of taking over 72 hours to resolve."""
    consultations = Layers.read(spark, data_dir).int_consultations
    warehouse = Warehouse(spark, target)
    sla_breach.train(consultations, cutoff, warehouse)
    return sla_breach.score(consultations, cutoff, warehouse)


def churn_risk_model(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    cutoff: date = _CUTOFF,
    lookbacks: Sequence[int] = churn.TRAINING_LOOKBACKS,
) -> DataFrame:
    """Score each subscriber at the cutoff for their risk of not ordering again within 90 days.

    The model is trained on the features of all subscribers as of ``lookbacks`` days before the cutoff.
    """
    layers = Layers.read(spark, data_dir)
    warehouse = Warehouse(spark, target)
    as_of_dates = [*churn.get_training_dates(cutoff, lookbacks), cutoff]
    subscribers = churn.build_subscriber_features(
        layers.stg_orders, layers.int_consultations, as_of_dates
    )
    churn.train(subscribers, cutoff, warehouse)
    return churn.score(subscribers, cutoff, warehouse)


def late_payment_risk_model(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    cutoff: date = _CUTOFF,
    last_day: date = date(2025, 5, 31),
) -> DataFrame:
    """Score each order placed from the cutoff to ``last_day`` for its risk of not being paid within 30 days."""
    warehouse = Warehouse(spark, target)
    examples = materialize(
        late_payment.build_payment_history_features(
            Layers.read(spark, data_dir).stg_orders
        ),
        "payment-records",
    )
    late_payment.train(examples, cutoff, warehouse)
    return late_payment.score(examples, cutoff, last_day, warehouse)


def consultation_volume_forecast(
    spark: SparkSession,
    data_dir: str,
    first_day: date = date(2025, 6, 3),
    days: int = 28,
) -> DataFrame:
    """Return the forecast and actual daily consultation counts per lifecycle stage."""
    return volume.forecast_volume(
        Layers.read(spark, data_dir).int_consultations, first_day, days
    )
