"""Test connected components and linked account groups against a set-merging reference implementation."""

from collections import defaultdict
from random import Random

import pyarrow as pa

from careledger.customers.queries import linked_customer_accounts
from careledger.operators.components import connected_components
from tests.builders import consultation, order, read_raw_rows, write_tables
from tests.compare import assert_rows


def reference_components(linked_sets):
    """Map each node to its connected component by merging overlapping sets."""
    components = {}
    for nodes in linked_sets:
        merged = set(nodes).union(*(components.get(node, ()) for node in nodes))
        components.update(dict.fromkeys(merged, merged))
    return components


def expected_groups(rows):
    accounts_by_order = defaultdict(set)
    for row in rows:
        if row["customer_id"] is not None:
            group_key = (
                (row["customer_id"],) if row["order_id"] is None else row["order_id"]
            )
            accounts_by_order[group_key].add(row["customer_id"])
    return [
        (account, min(group), len(group))
        for account, group in reference_components(accounts_by_order.values()).items()
    ]


def test_finds_components_in_long_chains_stars_and_cycles(spark):
    chain = Random(1).sample(range(200), 200)
    edges = [
        *zip(chain, chain[1:]),
        *[(999, leaf) for leaf in range(300, 400)],
        (500, 501),
        (501, 502),
        (502, 500),
    ]
    ignored_edges = [(600, 600), (601, None)]
    df = spark.createDataFrame(
        pa.table(
            list(map(list, zip(*edges, *edges[:5], *ignored_edges))), names=["a", "b"]
        )
    )
    assert_rows(
        connected_components(df),
        [(node, min(group)) for node, group in reference_components(edges).items()],
    )


def test_linked_accounts_match_reference_on_sample_data(spark, medium_dir):
    rows = read_raw_rows(medium_dir, "shop_orders") + read_raw_rows(
        medium_dir, "consultations"
    )
    assert_rows(linked_customer_accounts(spark, medium_dir), expected_groups(rows))


def test_linked_accounts_match_reference_on_edge_cases(
    spark, at_scale, odd_dir, odd_rows
):
    expected = expected_groups(odd_rows["shop_orders"] + odd_rows["consultations"])
    assert_rows(linked_customer_accounts(spark, odd_dir), expected)


def test_links_accounts_on_unmatched_order_id_but_not_on_null(spark, tmp_path):
    account_orders = [
        ("B", "unknown"),
        ("C", "unknown"),
        ("C", None),
        ("D", None),
        (None, "A"),
    ]
    contacts = [
        consultation(customer_id=account, order_id=order_id)
        for account, order_id in account_orders
    ]
    data_dir = write_tables(
        tmp_path, shop_orders=[order("A", customer_id="A")], consultations=contacts
    )
    assert_rows(
        linked_customer_accounts(spark, data_dir),
        [("A", "A", 1), ("B", "B", 2), ("C", "B", 2), ("D", "D", 1)],
    )
