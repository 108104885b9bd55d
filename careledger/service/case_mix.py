"""Case-mix adjustment of assignee resolution times.

Log resolution hours are modelled as an assignee effect plus a consultation-type effect. The fit is
least squares with a ridge penalty on the assignee effects, which shrinks assignees with few cases
towards the mean. It needs only a count and a sum per assignee and type.

Given the type effects, each assignee effect is a shrunken mean. Substituting that leaves a linear
system with one unknown per type, regardless of the number of assignees.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from careledger.operators.joins import find_hot_keys, salted_join
from careledger.runtime.scratch import materialize, create_scratch_folder

# Convergence tolerance of the conjugate gradient solver, relative to the initial residual.
TOLERANCE = 1e-13

_TYPE = "consultation_type"


def case_mix_factors(consultations: DataFrame, penalty: float) -> DataFrame:
    """Return each assignee's measured case count, geometric mean resolution hours and ``time_factor``.

    A factor above 1 means slower than colleagues on the same types. The factors' geometric mean is 1.
    """
    if not penalty > 0:
        raise ValueError(
            f"Only a positive penalty makes the factors unique, not {penalty}"
        )
    hours = F.col("calendar_resolution_hours")
    case_stats = materialize(
        consultations.filter(F.col("is_resolved") & (hours > 0))
        .dropna(subset=["assignee", _TYPE])
        .groupBy("assignee", _TYPE)
        .agg(F.count("*").alias("cases"), F.sum(F.log(hours)).alias("log_hours")),
        "case-mix",
    )
    hot_types = find_hot_keys(case_stats, [_TYPE])
    type_effects = _solve_type_effects(
        case_stats, penalty, hot_types, find_hot_keys(case_stats, ["assignee"])
    )

    cases = F.sum("cases")
    log_hours = F.sum("log_hours")
    residual = log_hours - F.sum(F.col("cases") * F.col("effect"))
    return (
        salted_join(
            case_stats,
            type_effects,
            [_TYPE],
            "inner",
            hot_types,
            spread_by=["assignee"],
        )
        .groupBy("assignee")
        .agg(
            cases.alias("measured_count"),
            F.exp(log_hours / cases).alias("typical_hours"),
            F.exp(residual / (cases + penalty)).alias("time_factor"),
        )
    )


def _solve_type_effects(
    case_stats: DataFrame,
    penalty: float,
    hot_types: DataFrame | None,
    hot_assignees: DataFrame | None,
) -> DataFrame:
    """Solve for the type effects with the preconditioned conjugate gradient method.

    Vectors are stored as DataFrames with one row per type. The system matrix is positive definite, so the
    iteration converges. ``hot_types`` and ``hot_assignees`` are the skewed join keys of ``case_stats``.
    """

    def subtract_assignee_effects(totals: DataFrame, output_col: str) -> DataFrame:
        """Sum ``total`` per type after subtracting the assignee effects."""
        assignee_effects = totals.groupBy("assignee").agg(
            (F.sum("total") / (F.sum("cases") + penalty)).alias("own")
        )
        return (
            salted_join(
                totals,
                assignee_effects,
                ["assignee"],
                "inner",
                hot_assignees,
                spread_by=[_TYPE],
            )
            .groupBy(_TYPE)
            .agg(
                F.sum(F.col("total") - F.col("cases") * F.col("own")).alias(output_col),
                F.sum("cases").alias("scale"),
            )
        )

    effect, residual, direction, matvec, scale = map(
        F.col, ("effect", "residual", "direction", "image", "scale")
    )
    initial = subtract_assignee_effects(
        case_stats.withColumn("total", F.col("log_hours")), "residual"
    )
    state_dir = create_scratch_folder(case_stats.sparkSession, "case-mix")
    state = materialize(
        initial.withColumns({"effect": F.lit(0.0), "direction": residual / scale}),
        "state",
        state_dir,
    )
    initial_error = error = (
        state.agg(F.sum(residual * residual / scale)).first()[0] or 0.0
    )
    while error > initial_error * TOLERANCE**2:
        directions = state.select(_TYPE, "direction")
        joined = salted_join(
            case_stats, directions, [_TYPE], "inner", hot_types, spread_by=["assignee"]
        )
        matvec_df = subtract_assignee_effects(
            joined.withColumn("total", F.col("cases") * direction), "image"
        ).drop("scale")
        with state_dir:
            state_dir = create_scratch_folder(case_stats.sparkSession, "case-mix")
            state = materialize(
                state.drop("image").join(matvec_df, _TYPE), "state", state_dir
            )
        step_size = error / state.agg(F.sum(direction * matvec)).first()[0]
        state = state.withColumns(
            {
                "effect": effect + step_size * direction,
                "residual": residual - step_size * matvec,
            }
        )
        prev_error = error
        error = state.agg(F.sum(residual * residual / scale)).first()[0]
        state = state.withColumn(
            "direction", residual / scale + error / prev_error * direction
        )
    return state.select(_TYPE, "effect")
