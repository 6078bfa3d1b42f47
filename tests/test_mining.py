"""Tests for graph algorithms, pattern mining and similarity search on adversarial inputs."""

import itertools
import random
from collections import Counter
from datetime import timedelta

import pytest

from shoptrail.mining import baskets, communities, components, patterns, similarity
from shoptrail.plans import discovery
from shoptrail.plans.inputs_sql import ACTIONS_CTE
from tests.support import (
    make_action,
    assert_rows,
    collect_rows,
    run_sql,
    make_typed_actions,
    utc,
)

START_TIME = utc("2019-09-01 00:00:00")


def clicks(session, products):
    return [
        make_action(session, START_TIME + timedelta(seconds=n), click_product_id=p)
        for n, p in enumerate(products)
    ]


def test_account_chain_and_shared_session_each_form_one_connected_component(spark):
    chain_rows = [
        make_action(f"s{n}", START_TIME, user=user)
        for n in range(300)
        for user in (n, n + 1)
    ]
    shared_rows = [
        make_action("kiosk", START_TIME, user=user) for user in (-1, *range(1000, 1200))
    ]
    isolated_rows = [make_action("other", START_TIME, user=user) for user in (-1, 5000)]
    assert_rows(
        components.linked_accounts(
            make_typed_actions(spark, chain_rows + shared_rows + isolated_rows)
        ),
        [
            *[(n, 0, 301) for n in range(301)],
            *[(n, 1000, 200) for n in range(1000, 1200)],
            (5000, 5000, 1),
        ],
    )


def test_detects_planted_communities_regardless_of_partitioning(spark):
    cliques = [range(0, 6), range(10, 16), range(20, 26)]
    edges = [edge for clique in cliques for edge in itertools.combinations(clique, 2)]
    rows = [
        row
        for edge in [*edges, (5, 10), (15, 20), (30, 31)]
        for row in clicks(str(edge), edge)
    ]
    actions = make_typed_actions(spark, rows + clicks("alone", [99, 99]))
    expected = [
        *[(p, clique[0]) for clique in cliques for p in clique],
        (30, 30),
        (31, 30),
        (99, 99),
    ]
    for num_partitions in (1, 5):
        assert_rows(
            communities.product_communities(actions.repartition(num_partitions)),
            expected,
        )


def test_communities_have_high_modularity_on_sample_data(spark, sample_shop):
    shop = sample_shop(0.1)
    labels = dict(collect_rows(discovery.product_communities(spark, shop)))
    transitions_sql = f"""
        WITH {ACTIONS_CTE} SELECT click_product_id AS a, lead(a) OVER (
            PARTITION BY session_id ORDER BY action_time, a) FROM actions WHERE a IS NOT NULL"""
    transitions = collect_rows(run_sql(shop, transitions_sql))
    edges = [(labels[a], labels[b]) for a, b in transitions if b not in (a, None)]
    degrees = Counter(label for edge in edges for label in edge)
    intra_community_ratio = sum(a == b for a, b in edges) / len(edges)

    assert set(labels) == {a for a, _ in transitions}
    assert all(labels[label] == label <= product for product, label in labels.items())
    assert (
        intra_community_ratio
        - sum((degree / (2 * len(edges))) ** 2 for degree in degrees.values())
        > 0.55
    )


@pytest.mark.parametrize("seed", range(3))
def test_condensing_long_sessions_preserves_all_sequences(spark, monkeypatch, seed):
    monkeypatch.setattr(patterns, "MOST_VIEWS_UNCONDENSED", 0)
    rng = random.Random(seed)
    rows = []
    expected = Counter()
    for session in range(40):
        views = sorted(
            (rng.randrange(20), rng.choice([1] * 9 + [2] * 4 + [3, 3, 4]))
            for _ in range(22)
        )
        rows += [
            make_action(str(session), START_TIME + timedelta(seconds=s), page)
            for s, page in views
        ]
        page_ids = [str(page) for _, page in views]
        expected.update(
            {
                sequence
                for n in (2, 3, 4)
                for sequence in itertools.combinations(page_ids, n)
            }
        )
    result = patterns.frequent_page_sequences(
        make_typed_actions(spark, rows), patterns.MinSupport(100, 1)
    )
    assert_rows(
        result,
        [(",".join(pages), len(pages), count) for pages, count in expected.items()],
    )


def test_bulk_orders_are_counted_exactly_without_pair_explosion(spark):
    orders = [
        range(30_000),
        range(1, 30_001),
        [1, 2],
        [2, 3],
        [2, 3],
        [0, 1],
        [0, 5],
        [0, 5],
    ]
    orders += [[product] for product in range(30_000)]
    rows = [
        make_action("s", START_TIME, order_product_ids=",".join(map(str, order)))
        for order in orders
    ]
    result = baskets.products_ordered_together(make_typed_actions(spark, rows), 3)
    assert_rows(
        result.select("product_a", "product_b", "basket_count"),
        [(1, 2, 3), (2, 3, 4), (0, 5, 3)],
    )


@pytest.mark.parametrize("threshold", [0.5, 0.7, 1.0])
def test_similar_sessions_match_brute_force_jaccard(spark, threshold):
    rng = random.Random(0)
    product_sets = {
        f"s{n:03}": set(rng.sample(range(13), rng.randint(3, 13))) for n in range(120)
    }
    rows = [
        row
        for session, products in product_sets.items()
        for row in clicks(session, [*products] * 2)
    ]
    scored_pairs = [
        (
            a,
            b,
            len(product_sets[a] & product_sets[b])
            / len(product_sets[a] | product_sets[b]),
        )
        for a, b in itertools.combinations(
            [s for s in product_sets if len(product_sets[s]) >= 5], 2
        )
    ]
    result = similarity.similar_sessions(make_typed_actions(spark, rows), threshold, 5)
    assert_rows(result, [pair for pair in scored_pairs if pair[2] >= threshold])
