"""Tests that models are accurate on post-cutoff outcomes and free of data leakage."""

from collections import Counter
from datetime import timedelta

import pytest

from careledger.models.layers import Layers
from careledger.predictions import late_payment, queries, sla_breach
from careledger.sources.warehouse import Warehouse
from careledger.sql_specs import load_sql_spec
from tests.builders import (
    at,
    consultation,
    day,
    make_layers,
    order,
    read_raw_rows,
    write_tables,
)
from tests.compare import assert_rows, assert_same_rows, connect_duckdb, to_records

CUTOFF = at("2025-04-01")

# The rows each model should score, with their ground-truth labels.
OUTCOME_QUERIES = {
    "sla_breach_risk_model": f"""
        SELECT consultation_id, min(consultation_timestamp) AS opened_at,
               bool_or(calendar_resolution_hours > 72) FILTER (is_resolved) AS breached
        FROM ({load_sql_spec("int_consultations")})
        WHERE consultation_id NOTNULL
        GROUP BY consultation_id HAVING opened_at >= '2025-04-01'
    """,
    "churn_risk_model": """
        SELECT customer_id, NOT bool_or(order_date >= '2025-04-01' AND order_date < '2025-06-30') AS churned
        FROM shop_orders
        WHERE customer_id NOTNULL
        GROUP BY customer_id
        HAVING bool_or(product_name IN ('occ_monthly', 'occ_bimonthly')
                       AND order_date >= '2025-01-01' AND order_date < '2025-04-01')
    """,
    "late_payment_risk_model": """
        SELECT order_id, min(order_date)::DATE AS placed_on,
               ifnull(min(order_paid_date)::DATE - placed_on > 30, true) AS paid_late
        FROM shop_orders
        WHERE order_id NOTNULL
        GROUP BY order_id HAVING placed_on BETWEEN '2025-04-01' AND '2025-05-31'
    """,
}


def get_probabilities_by_id(predictions):
    return dict(
        zip(predictions.column(0).to_pylist(), predictions.column(-1).to_pylist())
    )


def mask_future_timestamps(rows, *time_columns):
    """Return the rows with timestamps at or after the cutoff set to null in the given columns."""
    return [
        {
            **row,
            **{
                name: None for name in time_columns if row[name] and row[name] >= CUTOFF
            },
        }
        for row in rows
    ]


@pytest.mark.parametrize(
    ("name", "least_auc"),
    [
        ("sla_breach_risk_model", 0.72),
        ("churn_risk_model", 0.65),
        ("late_payment_risk_model", 0.72),
    ],
)
def test_model_meets_auc_and_calibration_thresholds(spark, medium_dir, name, least_auc):
    predictions = (
        getattr(queries, name)(spark, medium_dir).toArrow().to_pandas().dropna()
    )
    labels = predictions.iloc[:, -2].astype(bool)
    probabilities = predictions.iloc[:, -1]
    mann_whitney_u = (
        probabilities.rank()[labels].sum() - labels.sum() * (labels.sum() + 1) / 2
    )
    assert len(predictions) >= 1000
    assert mann_whitney_u / (labels.sum() * (~labels).sum()) >= least_auc
    assert probabilities.mean() == pytest.approx(labels.mean(), abs=0.05)


@pytest.mark.parametrize("name", OUTCOME_QUERIES)
def test_edge_case_rows_get_correct_labels_and_valid_probabilities(
    spark, at_scale, odd_dir, name
):
    predictions = getattr(queries, name)(spark, odd_dir).toArrow()
    expected = connect_duckdb(odd_dir).sql(OUTCOME_QUERIES[name]).to_arrow_table()
    assert expected.num_rows > 0
    assert_same_rows(predictions.select(expected.column_names), expected)
    assert all(
        0 < probability < 1
        for probability in get_probabilities_by_id(predictions).values()
    )


def test_churn_scores_ignore_future_data_and_undated_columns(
    spark, tmp_path, small_dir
):
    orders = mask_future_timestamps(
        read_raw_rows(small_dir, "shop_orders"), "order_date", "order_paid_date"
    )
    contacts = mask_future_timestamps(
        read_raw_rows(small_dir, "consultations"),
        "consultation_date",
        "resolution_time",
    )
    masked_dir = write_tables(
        tmp_path,
        shop_orders=[
            {**row, "order_status": None, "refund_amount": None} for row in orders
        ],
        consultations=[{**row, "current_status": None} for row in contacts],
    )
    unmasked, masked = (
        queries.churn_risk_model(spark, data_dir).toArrow()
        for data_dir in (small_dir, masked_dir)
    )
    assert get_probabilities_by_id(masked) == pytest.approx(
        get_probabilities_by_id(unmasked)
    )


def test_breach_scores_ignore_future_resolutions_and_use_persisted_model(
    spark, tmp_path, small_dir, target
):
    contacts = mask_future_timestamps(
        read_raw_rows(small_dir, "consultations"), "resolution_time"
    )
    masked_df = Layers.read(
        spark, write_tables(tmp_path, consultations=contacts)
    ).int_consultations
    sla_breach.train(masked_df, CUTOFF.date(), Warehouse(spark, target))

    holdout_df = masked_df.where(masked_df.consultation_timestamp >= CUTOFF)
    rescored = sla_breach.score(
        holdout_df, CUTOFF.date(), Warehouse(spark, target)
    ).toArrow()
    unmasked = queries.sla_breach_risk_model(spark, small_dir).toArrow()
    assert get_probabilities_by_id(rescored) == pytest.approx(
        get_probabilities_by_id(unmasked)
    )


def test_payment_history_features_are_point_in_time_correct(spark, either_plan):
    orders = [
        order("first", order_date="2025-01-01", order_paid_date="2025-03-01"),
        order(
            "at the same time",
            order_date="2025-01-01",
            order_paid_date="2025-01-01 00:05",
        ),
        order("within the term", order_date="2025-01-20", order_paid_date="2025-01-20"),
        order("after the term", order_date="2025-02-10", order_paid_date=None),
        *[
            order(
                f"anonymous {month}", customer_id=None, order_date=f"2024-0{month}-01"
            )
            for month in (1, 6)
        ],
    ]
    features_df = late_payment.build_payment_history_features(
        make_layers(spark, shop_orders=orders).stg_orders
    )
    assert_rows(
        features_df.select("order_id", "placed", "waited_days", "overdue", "paid_late"),
        [
            ("first", 0, 0, 0, True),
            ("at the same time", 0, 0, 0, False),
            ("within the term", 2, 1, 0, False),
            ("after the term", 3, 1, 1, True),
            ("anonymous 1", 0, 0, 0, True),
            ("anonymous 6", 0, 0, 0, True),
        ],
    )


def test_forecast_beats_seasonal_naive_baseline(spark, medium_dir):
    stage_dates_sql = f"SELECT lifecycle_stage, consultation_date FROM ({load_sql_spec('int_consultations')})"
    volumes = Counter(connect_duckdb(medium_dir).execute(stage_dates_sql).fetchall())
    first_day = day("2025-06-03")
    forecast_error = naive_error = 0
    for row in to_records(queries.consultation_volume_forecast(spark, medium_dir)):
        stage = row["lifecycle_stage"]
        date = row["forecast_date"]
        baseline_date = first_day + timedelta((date - first_day).days % 7 - 7)
        assert row["actual_count"] == volumes[stage, date]
        forecast_error += abs(row["forecast_count"] - volumes[stage, date])
        naive_error += abs(volumes[stage, baseline_date] - volumes[stage, date])
    assert forecast_error < 0.9 * naive_error


def test_forecast_covers_horizon_for_stages_with_history_and_ignores_future_data(
    spark, tmp_path
):
    past = [
        consultation(consultation_type="initial", consultation_date="1970-01-01"),
        consultation(
            None, consultation_type=None, consultation_date="2025-06-02 23:59:59"
        ),
        consultation(consultation_type="renewal", consultation_date=None),
    ]
    future = [
        consultation(consultation_type=kind, consultation_date="2025-06-03")
        for kind in ("initial", "inquiry")
    ]
    past_only, with_future = (
        queries.consultation_volume_forecast(
            spark, write_tables(tmp_path / name, consultations=rows)
        ).toArrow()
        for name, rows in [("blind", past), ("seeing", past + future * 50)]
    )
    assert_same_rows(
        with_future.drop(["actual_count"]), past_only.drop(["actual_count"])
    )
    assert Counter(with_future["lifecycle_stage"].to_pylist()) == {
        "1_acquisition": 28,
        "7_other": 28,
    }
    assert all(0 <= count < 5 for count in with_future["forecast_count"].to_pylist())
