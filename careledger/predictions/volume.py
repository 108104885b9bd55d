"""Daily consultation volume forecast."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from careledger.functions.basics import coalesce_zero
from careledger.functions.clock import utc_midnight

# Half-lives of the exponential decay weights. Weekly seasonality changes more slowly than the level.
TREND_HALF_LIFE_DAYS = 42
SEASONALITY_HALF_LIFE_DAYS = 120

# Number of contacts on a weekday at which a stage's own seasonality has the same weight as the global seasonality.
SEASONALITY_PRIOR_CONTACTS = 500

# Added to the variance of the day offsets, in days squared, to prevent steep slopes on very short histories.
SLOPE_DAMPING = 49


def forecast_volume(
    consultations: DataFrame, first_day: date, horizon_days: int
) -> DataFrame:
    """Return the forecast and actual daily volume per lifecycle stage, fitted on the days before ``first_day``.

    The forecast is an exponentially weighted linear trend multiplied by a day-of-week factor. Rows are
    aggregated per stage and day first, so the fit runs on a daily time series, not on individual consultations.
    """
    offset = F.col("offset")
    count = F.col("actual_count")
    by_stage = Window.partitionBy("lifecycle_stage")
    by_weekday = Window.partitionBy("weekday")
    by_stage_weekday = Window.partitionBy("lifecycle_stage", "weekday")

    def decayed_sum(value: Column | int, half_life: int, window) -> Column:
        return coalesce_zero(
            F.sum(F.when(offset < 0, F.pow(2.0, offset / half_life) * value)).over(
                window
            )
        )

    def seasonal_sum(value: Column | int, window) -> Column:
        return decayed_sum(value, SEASONALITY_HALF_LIFE_DAYS, window)

    def trend_mean(value: Column) -> Column:
        exposure = decayed_sum(F.col("rhythm"), TREND_HALF_LIFE_DAYS, by_stage)
        return F.try_divide(
            decayed_sum(value, TREND_HALF_LIFE_DAYS, by_stage), exposure
        )

    # Compare each day with a centred 7-day moving average so that trend is not mistaken for seasonality.
    centred_window = by_stage.orderBy("offset").rangeBetween(-3, 3)
    moving_avg = F.col("usual")
    global_seasonality = (seasonal_sum(count, by_weekday) + 1) / (
        seasonal_sum(moving_avg, by_weekday) + 1
    )
    seasonality = (
        seasonal_sum(count, by_stage_weekday)
        + SEASONALITY_PRIOR_CONTACTS * global_seasonality
    ) / (seasonal_sum(moving_avg, by_stage_weekday) + SEASONALITY_PRIOR_CONTACTS)

    mean_offset = trend_mean(F.col("rhythm") * offset)
    level = trend_mean(count)
    offset_variance = (
        trend_mean(F.col("rhythm") * offset * offset) - mean_offset * mean_offset
    )
    slope = (trend_mean(count * offset) - mean_offset * level) / (
        offset_variance + SLOPE_DAMPING
    )
    return (
        _daily_volumes(consultations, first_day, horizon_days)
        .withColumn("weekday", F.pmod(offset, F.lit(7)))
        .withColumn("usual", F.avg(F.when(offset < 0, count)).over(centred_window))
        .withColumn("rhythm", seasonality)
        .withColumn(
            "forecast_count",
            F.greatest(
                (level + slope * (offset - mean_offset)) * F.col("rhythm"), F.lit(0.0)
            ),
        )
        .filter(offset >= 0)
        .select(
            F.date_add(F.lit(first_day), offset).alias("forecast_date"),
            "lifecycle_stage",
            count,
            "forecast_count",
        )
    )


def _daily_volumes(
    consultations: DataFrame, first_day: date, horizon_days: int
) -> DataFrame:
    """Return zero-filled daily counts for each stage with history, indexed by ``offset`` from ``first_day``.

    Each series starts on the stage's first active day.
    """
    by_stage = Window.partitionBy("lifecycle_stage").orderBy("active_day")
    gap_fill_offsets = F.sequence(
        "active_day", F.lead("active_day", 1, horizon_days).over(by_stage) - 1
    )
    return (
        consultations.filter(
            F.col("consultation_timestamp")
            < utc_midnight(first_day + timedelta(horizon_days))
        )
        .groupBy(
            "lifecycle_stage",
            F.datediff("consultation_date", F.lit(first_day)).alias("active_day"),
        )
        .count()
        .withColumns(
            {
                "has_past": F.min("active_day").over(by_stage) < 0,
                "offsets": gap_fill_offsets,
            }
        )
        .filter("has_past")
        .withColumn("offset", F.explode("offsets"))
        .withColumn(
            "actual_count",
            F.when(F.col("offset") == F.col("active_day"), F.col("count")).otherwise(0),
        )
        .select("lifecycle_stage", "offset", "actual_count")
    )
