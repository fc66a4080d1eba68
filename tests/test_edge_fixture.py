"""The six-row edge case through dimensions, both fact rules and the reports."""

from __future__ import annotations

from decimal import Decimal

import pytest

from salesmart.plans import reports as rp
from salesmart.plans import warehouse as wh

from .fixtures import EDGE_ROWS, staging


@pytest.fixture(scope="module")
def edge(spark):
    return staging(spark, EDGE_ROWS)


@pytest.fixture(scope="module", params=[wh.FULL_KEY, wh.NAME_SUPPLIER])
def star(request, edge):
    return request.param, wh.build_star(edge, request.param)


def test_dimension_sizes(edge):
    dims = wh.build_dimensions(edge)
    sizes = {name: getattr(dims, name).count() for name in ("customer", "seller", "store", "supplier", "product",
                                                             "date")}
    assert sizes == {"customer": 3, "seller": 1, "store": 2, "supplier": 2, "product": 4, "date": 4}


def test_ids_follow_natural_key_order_nulls_first(edge):
    dims = wh.build_dimensions(edge)
    stores = [(r.store_id, r.email) for r in dims.store.orderBy("store_id").collect()]
    assert stores == [(1, None), (2, "s@x")]
    products = [(r.product_id, r.product_name, r.product_color)
                for r in dims.product.orderBy("product_id").collect()]
    assert products == [(1, "Bowl", "blue"), (2, "Bowl", "red"), (3, "Cage", "red"), (4, "Leash", None)]
    cage = dims.product.where("product_name = 'Cage'").first()
    assert cage.supplier_id is None


def test_fact_rows_and_revenue(star):
    rule, s = star
    rows = s.fact_sales.collect()
    want = (4, Decimal("62.01")) if rule == wh.FULL_KEY else (6, Decimal("64.02"))
    assert (len(rows), sum(r.sale_total_price for r in rows)) == want
    assert sorted(r.fact_sale_id for r in rows) == list(range(1, len(rows) + 1))


def _report(name, s):
    return {tuple(r)[0]: r for r in rp.report_from_star(name, s, all_dimensions=True).collect()}


def test_customer_report(star):
    rule, s = star
    customers = {r.customer_id: r for r in s.dim_customer.collect()}
    report = {customers[k].email: v for k, v in _report("customer_sales_report", s).items()}
    a, b = report["a@x"], report["b@x"]
    if rule == wh.FULL_KEY:
        assert (a.total_orders, a.total_spent, a.avg_check) == (2, Decimal("2.01"), Decimal("1.01"))
    else:
        assert (a.total_orders, a.total_spent, a.avg_check) == (4, Decimal("4.02"), Decimal("1.01"))
    assert (b.total_orders, b.total_spent, b.avg_check) == (2, Decimal("60.00"), Decimal("30.00"))
    assert "c@x" not in report


def test_time_store_supplier_reports(star):
    rule, s = star
    months = {(r.year_num, r.month_num): r for r in rp.report_from_star("time_sales_report", s).collect()}
    jan, feb = months[(2021, 1)], months[(2021, 2)]
    assert (2021, 3) not in months
    if rule == wh.FULL_KEY:
        assert (jan.total_orders, jan.total_quantity, jan.total_revenue, jan.avg_order_value) == (
            2, 3, Decimal("2.01"), Decimal("1.01"))
    else:
        assert (jan.total_orders, jan.total_quantity, jan.total_revenue, jan.avg_order_value) == (
            4, 6, Decimal("4.02"), Decimal("1.01"))
    assert (feb.total_orders, feb.total_quantity, feb.total_revenue, feb.avg_order_value) == (
        2, 6, Decimal("60.00"), Decimal("30.00"))
    store = rp.report_from_star("store_sales_report", s).collect()
    supplier = rp.report_from_star("supplier_sales_report", s).collect()
    assert len(store) == 1 and len(supplier) == 1
    if rule == wh.FULL_KEY:
        assert (store[0].total_orders, store[0].total_revenue, store[0].avg_check) == (4, Decimal("62.01"),
                                                                                       Decimal("15.50"))
        assert (supplier[0].total_revenue, supplier[0].avg_product_price, supplier[0].total_quantity_sold) == (
            Decimal("62.01"), Decimal("12.50"), 9)
    else:
        assert (store[0].total_orders, store[0].total_revenue, store[0].avg_check) == (6, Decimal("64.02"),
                                                                                       Decimal("10.67"))
        assert (supplier[0].total_revenue, supplier[0].avg_product_price, supplier[0].total_quantity_sold) == (
            Decimal("64.02"), Decimal("10.00"), 12)


def test_product_report_counts_reviews_per_sale(star):
    rule, s = star
    products = {r.product_id: r for r in s.dim_product.collect()}
    report = rp.report_from_star("product_sales_report", s).collect()
    by_key = {(products[r.product_id].product_name, products[r.product_id].product_color): r for r in report}
    red, blue, leash = by_key[("Bowl", "red")], by_key[("Bowl", "blue")], by_key[("Leash", None)]
    if rule == wh.FULL_KEY:
        assert (red.total_quantity_sold, red.total_revenue, red.total_reviews) == (1, Decimal("1.00"), 10)
        assert (blue.total_quantity_sold, blue.total_revenue, blue.total_reviews) == (2, Decimal("1.01"), 10)
    else:
        for bowl in (red, blue):
            assert (bowl.total_quantity_sold, bowl.total_revenue, bowl.total_reviews) == (3, Decimal("2.01"), 20)
    assert (leash.total_quantity_sold, leash.total_revenue, leash.total_reviews) == (6, Decimal("60.00"), 20)
    assert leash.avg_rating == Decimal("4.50")
    ordered = [r.total_revenue for r in report]
    assert ordered == sorted(ordered, reverse=True)


def test_report_row_counts_on_empty_input(spark):
    empty = staging(spark, [])
    s = wh.ReportStar(empty)
    counts = rp.report_row_counts({name: rp.report_from_star(name, s) for name in rp.REPORTS}).collect()
    assert [(r.report_name, r.rows) for r in counts] == [(name, 0) for name in rp.REPORTS]


@pytest.mark.parametrize("id_col", wh.ALL_IDS)
def test_totals_per_natural_key_equal_those_of_the_fact(edge, id_col):
    by_key = wh.ReportStar(edge).totals_by(id_col).collect()
    by_sale = wh.build_star(edge).totals_by(id_col).collect()
    assert sorted(map(tuple, by_key)) == sorted(map(tuple, by_sale))


def test_reports_do_not_look_up_ids_sale_by_sale(edge, monkeypatch):
    monkeypatch.setattr(wh, "resolve_keys", None)
    star = wh.ReportStar(edge)
    assert all(rp.report_from_star(name, star).columns for name in rp.REPORTS)
