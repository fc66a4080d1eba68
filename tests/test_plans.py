"""Plan shape of core queries: no Python UDFs, no Cartesian products, pruned scans."""

from __future__ import annotations

import contextlib
import io
import os
import re

import pytest

from salesmart import jobs
from salesmart.plans import warehouse as wh

from .fixtures import EDGE_ROWS, staging

FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython")
CORE = [
    "product_sales_report", "customer_sales_report", "time_sales_report", "store_sales_report",
    "supplier_sales_report", "product_quality_report", "top_products_by_revenue", "natural_key_conflicts",
    "email_variant_collisions", "staging_date_coverage", "revenue_cube_country_category", "customer_rfm",
    "export_value_errors", "customer_history_scd2", "stream_customer_sessions", "top_customers_per_country",
]


def _plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


@pytest.mark.parametrize("name", CORE)
def test_plan_has_no_slow_operators_and_prunes_columns(spark, data_root, name):
    plan = _plan(getattr(jobs, name)(spark, os.path.join(data_root, "sf0.001")))
    for op in FORBIDDEN:
        assert op not in plan, op
    for schema in re.findall(r"ReadSchema: struct<([^>]*)>", plan):
        assert schema.count(":") < 50, schema[:80]


def test_top_k_per_group_limits_before_the_shuffle(spark, data_root):
    plan = _plan(jobs.top_customers_per_country(spark, os.path.join(data_root, "sf0.001")))
    assert "WindowGroupLimit" in plan


@pytest.mark.parametrize("match, large", [
    (wh.FULL_KEY, ["product_name", "customer_email"]), (wh.NAME_SUPPLIER, ["customer_email", "product_name"])])
def test_sales_find_ids_of_small_dimensions_first(spark, match, large):
    sales = staging(spark, EDGE_ROWS)
    rows = wh.resolve_keys(sales, wh.build_dimensions(sales), match)
    plan = rows._jdf.queryExecution().analyzed().toString()
    keys = re.findall(r"Join Inner, \(+(\w+)#\w+ = __\1#", plan)
    assert keys[::-1] == ["sale_date", "store_name", "seller_email", *large]
