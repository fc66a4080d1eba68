"""Approximate summaries, sampling and identity clusters against exact answers."""

from __future__ import annotations

import math
import os

import pytest

from salesmart import jobs

from .compare import duckdb_rows


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def data_dir(request, data_root):
    return os.path.join(data_root, request.param)


def test_approx_distinct_customers_within_bounds(spark, data_dir):
    got = {(r.store_name, r.store_email, r.year, r.month): r.approx_customers
           for r in jobs.approx_distinct_customers_store_month(spark, data_dir).collect()}
    exact = {(a, b, c, d): n for a, b, c, d, n in duckdb_rows(data_dir, """
        SELECT store_name, store_email, year(sale_date), month(sale_date), count(DISTINCT customer_email)
        FROM pet_sales_flat WHERE customer_email IS NOT NULL AND sale_date IS NOT NULL GROUP BY ALL""")}
    assert got.keys() == exact.keys()
    for key, n in exact.items():
        assert abs(got[key] - n) <= max(2, 0.05 * n), key


def test_approx_column_distincts_within_bounds(spark, data_dir):
    got = {r.column_name: r.approx_distinct for r in jobs.approx_column_distincts(spark, data_dir).collect()}
    assert len(got) == 50
    for column, approx in got.items():
        exact = duckdb_rows(data_dir, f'SELECT count(DISTINCT "{column}") FROM pet_sales_flat')[0][0]
        assert abs(approx - exact) <= max(2, 0.05 * exact), column


def test_quantiles_are_values_of_the_group_within_rank_error(spark, data_dir):
    rows = jobs.approx_sale_value_quantiles(spark, data_dir).collect()
    values = {}
    for name, email, price in duckdb_rows(data_dir, """
            SELECT store_name, store_email, sale_total_price FROM pet_sales_flat WHERE sale_total_price IS NOT NULL"""):
        values.setdefault((name, email), []).append(price)
    assert {(r.store_name, r.store_email) for r in rows} == set(values)
    for r in rows:
        xs = sorted(values[(r.store_name, r.store_email)])
        n = len(xs)
        assert r.sales == n
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            ranks = [i + 1 for i, x in enumerate(xs) if x == v]
            assert ranks, (q, v)
            assert min(abs(k - q * n) for k in ranks) <= 0.01 * n + 1


def test_heavy_hitters_cover_every_large_product(spark, data_dir):
    got = {(r.product_name, r.supplier_email): r.est_rows
           for r in jobs.approx_heavy_hitter_products(spark, data_dir).collect()}
    n = duckdb_rows(data_dir, "SELECT count(*) FROM pet_sales_flat")[0][0]
    exact = {(a, b): c for a, b, c in duckdb_rows(data_dir, """
        SELECT product_name, supplier_email, count(*) FROM pet_sales_flat GROUP BY ALL""")}
    for key, c in exact.items():
        if c >= 0.005 * n:
            assert key in got
    for key, est in got.items():
        assert exact[key] >= 0.004 * n
        assert abs(est - exact[key]) <= 0.001 * n


def test_sample_is_per_month_proportional_and_repeatable(spark, data_dir):
    first = jobs.sample_sales_by_month(spark, data_dir)
    again = jobs.sample_sales_by_month(spark, data_dir)
    a = sorted(map(repr, first.collect()))
    assert a == sorted(map(repr, again.collect()))
    kept = {}
    for r in first.collect():
        assert r.sale_date is not None
        kept[(r.sale_date.year, r.sale_date.month)] = kept.get((r.sale_date.year, r.sale_date.month), 0) + 1
    for y, m, n in duckdb_rows(data_dir, """
            SELECT year(sale_date), month(sale_date), count(*) FROM pet_sales_flat
            WHERE sale_date IS NOT NULL GROUP BY ALL"""):
        k = kept.get((y, m), 0)
        assert abs(k - 0.01 * n) <= 3 * math.sqrt(0.01 * n) + 2, (y, m, n, k)


def _union_find_clusters(pairs, emails):
    parent = {e: e for e in emails}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_key = {}
    for email, key in pairs:
        by_key.setdefault(key, []).append(email)
    for members in by_key.values():
        for other in members[1:]:
            ra, rb = find(members[0]), find(other)
            if ra != rb:
                parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for e in emails:
        groups.setdefault(find(e), []).append(e)
    return {e: (min(g), len(g)) for g in groups.values() for e in g}


def test_identity_clusters_match_union_find(spark, data_dir):
    got = {r.email: (r.cluster_email, r.cluster_size) for r in jobs.customer_identity_clusters(spark, data_dir).collect()}
    emails = [r[0] for r in duckdb_rows(data_dir, "SELECT DISTINCT customer_email FROM pet_sales_flat "
                                                  "WHERE customer_email IS NOT NULL")]
    pairs = duckdb_rows(data_dir, """
        SELECT DISTINCT customer_email, lower(trim(customer_first_name)) || chr(1) || lower(trim(customer_last_name))
               || chr(1) || lower(trim(customer_postal_code))
        FROM pet_sales_flat WHERE customer_email IS NOT NULL AND customer_first_name IS NOT NULL
          AND customer_last_name IS NOT NULL AND customer_postal_code IS NOT NULL""")
    want = _union_find_clusters(pairs, emails)
    assert got == want
