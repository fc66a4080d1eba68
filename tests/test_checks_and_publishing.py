"""Integrity findings on broken stars; publishing, reruns and layouts."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from salesmart.operators.quality import star_findings
from salesmart.plans import warehouse as wh

from .fixtures import EDGE_ROWS, row, staging


def _findings(star):
    return {(r.table_name, r.rule, r.column_names): r.violations for r in star_findings(star.tables()).collect()}


def test_clean_star_has_all_zero_findings(spark):
    clean = staging(spark, [row(id=1), row(id=2, customer_email="b@x", product_color=None)])
    found = _findings(wh.build_star(clean))
    assert found and all(v == 0 for v in found.values())


def test_null_emails_and_shared_store_email_are_found(spark):
    rows = [row(id=1), row(id=2, customer_email=None), row(id=3, seller_email=None),
            row(id=4, store_name="Other"), row(id=5, sale_date=None)]
    found = _findings(wh.build_star(staging(spark, rows)))
    assert found[("dim_customer", "not_null", "email")] == 1
    assert found[("dim_seller", "not_null", "email")] == 1
    assert found[("dim_store", "unique", "email")] == 1
    assert found[("dim_date", "not_null", "full_date")] == 1


def test_two_stores_without_email_are_not_a_violation(spark):
    rows = [row(id=1, store_email=None), row(id=2, store_name="Other", store_email=None)]
    found = _findings(wh.build_star(staging(spark, rows)))
    assert found[("dim_store", "unique", "email")] == 0


def test_null_quantity_in_fact_is_found(spark):
    found = _findings(wh.build_star(staging(spark, [row(id=1, sale_quantity=None)])))
    assert found[("fact_sales", "not_null", "sale_quantity")] == 1


def test_orphan_fact_reference_is_found(spark):
    star = wh.build_star(staging(spark, EDGE_ROWS))
    broken = wh.Star(**{**star.tables(), "dim_customer": star.dim_customer.where("email <> 'a@x'")})
    found = _findings(broken)
    assert found[("fact_sales", "foreign_key", "customer_id")] == 2


@pytest.mark.parametrize("partitions", [1, 3, 7])
def test_dense_ids_match_row_number(spark, partitions):
    from salesmart.operators.keys import number_rows

    data = spark.range(0, 500).select((F.col("id") * 7919 % 503).alias("k"), (F.col("id") % 5).alias("g"))
    data = data.union(data.limit(20)).repartition(partitions)
    numbered = number_rows(data, ["k", "g"], "n", num_partitions=partitions)
    rows = sorted((r.k, r.g, r.n) for r in numbered.collect())
    assert [n for _, _, n in rows] == list(range(1, len(rows) + 1))
