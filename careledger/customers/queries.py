"""Customer analytics queries over the raw tables in ``data_dir``."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from careledger.customers import journeys, profiles, retention
from careledger.models.layers import Layers


def customer_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per customer with their latest country, orders, net revenue and consultations."""
    layers = Layers.read(spark, data_dir)
    return profiles.customer_profile(layers.int_orders, layers.int_consultations)


def linked_customer_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each account to a group of accounts linked by shared orders."""
    layers = Layers.read(spark, data_dir)
    return profiles.linked_customer_accounts(
        layers.stg_orders, layers.stg_consultations
    )


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly retention and net revenue for each customer cohort."""
    return retention.cohort_retention(Layers.read(spark, data_dir).int_orders)


def repeat_contact_outcomes(
    spark: SparkSession, data_dir: str, placed_before: date = date(2025, 4, 1)
) -> DataFrame:
    """Compute refund and churn rates of subscription orders by consultation count."""
    layers = Layers.read(spark, data_dir)
    return retention.repeat_contact_outcomes(
        layers.stg_orders, layers.stg_consultations, placed_before
    )


def lifecycle_stage_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the frequency and mean duration of lifecycle stage transitions between consecutive contacts."""
    return journeys.lifecycle_stage_transitions(
        Layers.read(spark, data_dir).int_consultations
    )


def contact_episodes(
    spark: SparkSession, data_dir: str, gap_hours: int = 72
) -> DataFrame:
    """Sessionize each customer's contacts into episodes to detect repeat contact, even without an order."""
    return journeys.contact_episodes(
        Layers.read(spark, data_dir).stg_consultations, gap_hours
    )


def link_unlinked_consultations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest an order for each consultation without an order id."""
    layers = Layers.read(spark, data_dir)
    return journeys.link_unlinked_consultations(
        layers.stg_consultations, layers.stg_orders
    )
