"""Predict which consultations will breach the resolution SLA.

Assignee cardinality grows with the business, so the model has no per-assignee coefficients. Instead,
historical breach scores are stored in a table alongside the model and joined in as one numeric feature.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from careledger import rules
from careledger.functions.basics import coalesce_zero, integer_divide, safe_divide
from careledger.functions.clock import local_hour, local_weekday, utc_midnight
from careledger.functions.desk import resolved_hours
from careledger.operators.joins import lookup_join
from careledger.predictions.risk import RiskModel
from careledger.runtime.scratch import materialize
from careledger.sources.warehouse import Warehouse

ASSIGNEE_SCORES_TABLE = "sla_breach_track_records"

# Smoothing pseudo-count added to both the observed and the expected breaches of each assignee.
PRIOR_BREACHES = 3

_CONSULTATION_FEATURES = ("consultation_type", "has_linked_order", "weekday", "shift")
MODEL = RiskModel(
    "sla_breach_risk",
    outcome="breached",
    features=(*_CONSULTATION_FEATURES, "track_record"),
)


def cases(consultations: DataFrame) -> DataFrame:
    """Return one row per consultation id with its features when first opened and whether it ever breached the SLA."""
    opening = F.struct(
        F.col("consultation_timestamp").alias("opened_at"),
        "consultation_type",
        "assignee",
        "has_linked_order",
    )
    weekday = local_weekday("opened_at").cast("string")
    return (
        consultations.dropna(subset=["consultation_id", "consultation_timestamp"])
        .groupBy("consultation_id")
        .agg(
            F.min(opening).alias("opening"),
            F.bool_or(resolved_hours() > rules.SLA_HOURS).alias("breached"),
        )
        .select("consultation_id", "opening.*", "breached")
        .withColumns(
            {
                "weekday": weekday,
                "shift": F.concat_ws(
                    "/", weekday, integer_divide(local_hour("opened_at"), 8)
                ),
            }
        )
    )


def compute_assignee_breach_scores(case_counts: DataFrame) -> DataFrame:
    """Return each assignee's smoothed log ratio of observed to expected breaches, given their consultation types."""
    breaches = coalesce_zero(F.sum(F.when(F.col("breached"), F.col("count"))))
    base_rates = case_counts.groupBy("consultation_type").agg(
        safe_divide(breaches, F.sum("count")).alias("usual_rate")
    )
    expected = F.sum(F.col("count") * F.col("usual_rate"))
    # Round the score so that training examples from similar assignees can be aggregated together.
    breach_score = F.round(
        F.log((breaches + PRIOR_BREACHES) / (expected + PRIOR_BREACHES)), 1
    )
    return (
        lookup_join(
            case_counts,
            base_rates,
            ["consultation_type"],
            "inner",
            spread_by=["assignee"],
        )
        .groupBy("assignee")
        .agg(breach_score.alias("track_record"))
    )


def train(consultations: DataFrame, cutoff: date, warehouse: Warehouse) -> None:
    """Fit and save the model on consultations that were opened and resolved before the cutoff."""
    cutoff_ts = utc_midnight(cutoff)
    history = consultations.filter(
        (F.col("consultation_timestamp") < cutoff_ts)
        & (F.col("resolution_timestamp") < cutoff_ts)
    )
    grouped = cases(history.filter("is_resolved")).groupBy(
        "assignee", *_CONSULTATION_FEATURES, "breached"
    )
    case_counts = materialize(grouped.count(), "past-cases")
    with warehouse.transaction() as txn:
        assignee_scores = txn.replace(
            ASSIGNEE_SCORES_TABLE, compute_assignee_breach_scores(case_counts)
        )
        MODEL.fit(
            case_counts.join(assignee_scores, "assignee", "left"),
            txn,
            weight=F.col("count"),
        )


def score(consultations: DataFrame, cutoff: date, warehouse: Warehouse) -> DataFrame:
    """Score the consultations first opened on or after the cutoff. ``breached`` is null while unresolved."""
    snapshot = warehouse.snapshot()
    recent = cases(consultations).filter(F.col("opened_at") >= utc_midnight(cutoff))
    enriched = lookup_join(
        recent,
        snapshot.read(ASSIGNEE_SCORES_TABLE),
        ["assignee"],
        spread_by=["consultation_id"],
    )
    scored = MODEL.score(enriched, snapshot, "breach_probability")
    return scored.select(
        "consultation_id", "opened_at", "breached", "breach_probability"
    )
