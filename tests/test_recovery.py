"""Tests that shuffle output lost mid-job is recomputed without dropping or duplicating rows."""

from collections import Counter
from itertools import islice

import pytest

from careledger.catalog import get_all_queries
from tests.sessions import lose_shuffle_output


@pytest.mark.parametrize(
    "name",
    ["join_orders_invoices", "is_repeat_contact_order", "link_unlinked_consultations"],
)
def test_result_is_unchanged_after_mid_job_shuffle_loss(spark, at_scale, odd_dir, name):
    query = get_all_queries()[name]
    expected = query(spark, odd_dir).collect()

    row_iterator = query(spark, odd_dir).toLocalIterator()
    rows = list(islice(row_iterator, len(expected) // 2))
    lose_shuffle_output(spark)
    rows += row_iterator

    assert Counter(rows) == Counter(expected)
