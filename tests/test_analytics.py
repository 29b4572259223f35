"""Approximate jobs against exact counts, and the graph operators on made-up graphs."""

import pytest
from support import data_dir
from oracle import duck_rows

from savings_engine.operators import graph
from savings_engine.plans import analytics


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_approx_audience_sizes_within_five_percent(spark, tables):
    tables_dir = data_dir(tables)
    got = {r.offer_id: r.approx_members for r in analytics.approx_audience_sizes(spark, tables_dir).collect()}
    _, exact = duck_rows(tables_dir, analytics.EXACT_AUDIENCE_SIZES_SQL)
    assert set(got) == {offer for offer, _ in exact}
    for offer, members in exact:
        assert abs(got[offer] - members) <= 0.05 * members


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_approx_member_reach_within_five_percent(spark, tables):
    tables_dir = data_dir(tables)
    got = {r.offer_source: r.approx_members for r in analytics.approx_member_reach(spark, tables_dir).collect()}
    _, exact = duck_rows(tables_dir, analytics.EXACT_MEMBER_REACH_SQL)
    assert set(got) == {source for source, _ in exact}
    for source, members in exact:
        assert abs(got[source] - members) <= 0.05 * members


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_approx_discount_quantiles_rank_error(spark, tables):
    from savings_engine.plans.clearance import clearance_feed_all_clubs

    tables_dir = data_dir(tables)
    records = clearance_feed_all_clubs(spark, tables_dir).collect()
    depths = {}
    for r in records:
        depths.setdefault(r.clubs[0], []).append(float(r.discountValue) / float(r.basePrice))
    got = analytics.approx_discount_quantiles(spark, tables_dir).collect()
    assert {r.club for r in got} == set(depths)
    for r in got:
        values = sorted(depths[r.club])
        n = len(values)
        for q, v in ((0.5, r.p50), (0.9, r.p90)):
            # Depths are compared with a little slack for decimal-to-double rounding.
            below = sum(1 for x in values if x < v - 1e-9)
            at_most = sum(1 for x in values if x <= v + 1e-9)
            target = q * n
            # Some rank of v among the depths lies within 1% of n of the target rank.
            assert below - 0.01 * n - 1 <= target <= at_most + 0.01 * n + 1


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_top_recommended_products(spark, tables):
    tables_dir = data_dir(tables)
    _, exact_rows = duck_rows(tables_dir, analytics.EXACT_RECOMMENDED_PRODUCT_ROWS_SQL)
    exact = dict(exact_rows)
    _, (total,) = duck_rows(tables_dir, "SELECT count(*) FROM recommendations")
    got = analytics.approx_top_recommended_products(spark, tables_dir, k=100).collect()
    kth = sorted(exact.values(), reverse=True)[min(99, len(exact) - 1)]
    assert len(got) == min(100, len(exact))
    for r in got:
        assert exact[r.prod_id] >= kth - 0.001 * total[0]
        assert abs(r.est_rows - exact[r.prod_id]) <= 0.001 * total[0]


def test_components_of_a_long_chain(spark):
    # A made-up chain i0 - p0 - i1 - p1 - ... plus a separate pair.
    n = 40
    rows = [(i, f"p{i}") for i in range(n)] + [(i + 1, f"p{i}") for i in range(n)]
    rows += [(1000, "q"), (1001, "q")]
    edges = spark.createDataFrame(rows, "item bigint, product string")
    comp = {r.item: r.component for r in graph.connected_items(edges).collect()}
    assert all(comp[i] == 0 for i in range(n + 1))
    assert comp[1000] == comp[1001] == 1000


def test_overlap_prune_keeps_every_qualifying_pair(spark):
    # Made-up audiences: offers 1 and 2 share 5 members; 3 shares 2 with each.
    rows = [(1, m) for m in range(10)] + [(2, m) for m in range(5)] + [(3, 0), (3, 1), (3, 50)]
    audience = spark.createDataFrame(rows, "offer_id bigint, membership_id bigint")
    got = {(r.offer_a, r.offer_b): (r.shared, r.jaccard) for r in graph.audience_overlap(audience, 2).collect()}
    assert got == {(1, 2): (5, 0.5), (1, 3): (2, 2 / 11), (2, 3): (2, 2 / 6)}
    assert graph.audience_overlap(audience, 3).count() == 1


def test_sketches_on_built_rows(spark, scratch_dir):
    # Made-up tables: repeated audience rows, NULL members, an offer that is not live,
    # and recommendation lists with empty and repeated tokens.
    import os
    from datetime import datetime

    from savings_engine.schemas import RAW_SCHEMAS

    live = (datetime(2026, 1, 1), datetime(2026, 6, 1))
    offers = [
        (1, "TIO", *live, "CST", "AMOUNT_OFF", 1.0, [], [1], []),
        (2, "Tetris", *live, "CST", "AMOUNT_OFF", 1.0, [], [1], []),
        (3, "TIO", datetime(2025, 1, 1), datetime(2025, 2, 1), "CST", "AMOUNT_OFF", 1.0, [], [1], []),
        (4, "TIO", *live, "CST", "AMOUNT_OFF", 1.0, [], [1], []),
    ]
    members = [(1, m) for m in range(30)] * 2 + [(1, None), (2, 5), (2, 5), (3, 7), (4, None)]
    recs = [(1, "a,b,a,,c"), (2, "a,"), (3, None), (3, ""), (4, "b,b,b")]
    tables = {"offers": offers, "member_offers": members, "recommendations": recs}
    for name, schema in RAW_SCHEMAS.items():
        spark.createDataFrame(tables.get(name, []), schema).write.parquet(
            os.path.join(scratch_dir, f"{name}.parquet")
        )
    sizes = {r.offer_id: r.approx_members for r in analytics.approx_audience_sizes(spark, scratch_dir).collect()}
    assert sizes == {1: 30, 2: 1, 4: 0}
    reach = {r.offer_source: r.approx_members for r in analytics.approx_member_reach(spark, scratch_dir).collect()}
    assert reach == {"TIO": 30, "Tetris": 1}
    top = {r.prod_id: r.est_rows for r in analytics.approx_top_recommended_products(spark, scratch_dir, k=2).collect()}
    assert top == {"a": 2, "b": 2}
