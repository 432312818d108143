"""Test account linking, and check connected components against a brute-force reference on adversarial graphs."""

import random

import pytest

from guildhall.operators.accounts import link_accounts
from guildhall.operators.components import connected_components
from guildhall.sources.literals import create_literal_df
from guildhall.sources.scratch import Scratch
from guildhall.tables import SITE3_CUSTOMERS
from tests.support import make_customer, values

RANDOM = random.Random(8)
GRAPHS = {
    "none": [],
    "ascending chain": [(node, node + 1) for node in range(600)],
    "star around its greatest node": [(node, 1000) for node in range(1000)],
    "sparse tangle": [tuple(RANDOM.sample(range(-300, 300), 2)) for _ in range(330)],
}


def find_components_brute_force(edges) -> set[frozenset]:
    components = set()
    for edge in edges:
        overlapping = {component for component in components if component & set(edge)}
        components = components - overlapping | {frozenset(edge).union(*overlapping)}
    return components


@pytest.mark.parametrize("shape", GRAPHS)
def test_components_match_brute_force_in_bounded_iterations(
    spark, scratch, monkeypatch, shape
):
    writes, original_keep = [], Scratch.keep
    monkeypatch.setattr(
        Scratch, "keep", lambda *args: writes.append(1) or original_keep(*args)
    )
    edges_df = create_literal_df(
        spark, {"node": "bigint", "neighbour": "bigint"}, GRAPHS[shape]
    )

    nodes_by_component = {}
    for node, component in values(
        connected_components(edges_df, scratch), "node", "component"
    ):
        nodes_by_component.setdefault(component, []).append(node)
    assert sorted(nodes_by_component.values()) == sorted(
        map(sorted, find_components_brute_force(GRAPHS[shape]))
    )
    assert len(writes) < 50


def test_links_accounts_transitively_and_ignores_blank_match_keys(
    make_warehouse, scratch
):
    # All names and emails are synthetic.
    accounts = [
        make_customer(4, "Kim", None, customer_email=" Kim@Example.test"),
        make_customer(3, "K. Lee", "1990-01-01", customer_email="kim@example.test "),
        make_customer(2, " K. Lee ", "1990-01-01"),
        make_customer(5, "k. lee", "1990-01-01", customer_email=" "),
        make_customer(6, "Kim", None, customer_email=""),
        make_customer(7, " ", "1990-01-01", customer_email="k. lee"),
        make_customer(None, "k. lee", "1990-01-01", customer_email="kim@example.test"),
    ]
    linked_df = link_accounts(
        make_warehouse(src3_customers=accounts).read(SITE3_CUSTOMERS), scratch
    )
    assert values(linked_df) == [
        (2, 2, 3),
        (3, 2, 3),
        (4, 2, 3),
        (5, 5, 1),
        (6, 6, 1),
        (7, 7, 1),
    ]
