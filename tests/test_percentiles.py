"""Test histogram-based percentiles against NumPy."""

from random import Random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from careledger.operators.percentiles import (
    histogram,
    percentiles_with_total,
    compute_histogram_percentiles,
)
from tests.compare import assert_rows

PERCENTILES = {"lowest": 0.0, "median": 0.5, "p90": 0.9, "highest": 1.0}


@pytest.fixture
def groups():
    rng = Random(1)
    return {
        "spread": [rng.uniform(-5, 100) for _ in range(301)],
        "tied": [float(rng.randrange(3)) for _ in range(200)],
        None: [1.0, 2.0, None, 3.0, 10.0],
        "single": [-7.5],
        "unmeasured": [None, None],
    }


@pytest.fixture
def rows(spark, groups):
    records = [
        {"group": group, "value": value}
        for group, values in groups.items()
        for value in values
    ]
    return spark.createDataFrame(pa.Table.from_pylist(records))


def count_and_percentiles(values):
    non_null = [value for value in values if value is not None]
    return len(non_null), *(
        float(np.quantile(non_null, p)) if non_null else None
        for p in PERCENTILES.values()
    )


@pytest.mark.parametrize("continuous", [False, True])
def test_percentiles_interpolate_linearly(either_plan, groups, rows, continuous):
    result_df = compute_histogram_percentiles(
        histogram(rows, ["group"], F.col("value")),
        ["group"],
        PERCENTILES,
        continuous=continuous,
    )
    assert_rows(
        result_df,
        [
            (group, *count_and_percentiles(values)[1:])
            for group, values in groups.items()
        ],
    )


def test_total_row_is_distinct_from_null_group(groups, rows):
    expected = [
        (False, group, *count_and_percentiles(values))
        for group, values in groups.items()
    ]
    expected.append((True, None, *count_and_percentiles(sum(groups.values(), []))))
    assert_rows(
        percentiles_with_total(
            rows, ["group"], F.col("value"), "measured", PERCENTILES
        ),
        expected,
    )


def test_total_row_is_returned_for_empty_input(rows):
    result_df = percentiles_with_total(
        rows.limit(0), [], F.col("value"), "measured", {"median": 0.5}
    )
    assert_rows(result_df, [(True, 0, None)])
