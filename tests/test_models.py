"""Models: segments are nearest-centre, forecasts and recommendations are well formed,
the spend model beats repeating last quarter on held-out customers."""

from __future__ import annotations

import os

import pytest

from salesmart import jobs


@pytest.fixture(scope="module")
def data_dir(data_root):
    return os.path.join(data_root, "sf0.01")


def test_segments_cover_every_customer(spark, data_dir):
    seg = jobs.customer_segments_kmeans(spark, data_dir).collect()
    customers = jobs.customer_sales_report(spark, data_dir).count()
    assert len(seg) == customers == len({r.customer_id for r in seg})
    assert {r.segment for r in seg} <= set(range(4))
    assert all(r.distance >= 0 for r in seg)


def test_forecast_one_row_per_product_next_month(spark, data_dir):
    fc = jobs.product_demand_forecast(spark, data_dir).collect()
    products = jobs.product_sales_report(spark, data_dir).count()
    assert len(fc) == products
    assert all(r.forecast_units >= 0 and 1 <= r.forecast_month <= 12 for r in fc)
    assert len({(r.forecast_year, r.forecast_month) for r in fc}) == 1


def test_recommendations_ten_ranked_products(spark, data_dir):
    recs = jobs.product_recommendations(spark, data_dir).collect()
    per_customer = {}
    for r in recs:
        per_customer.setdefault(r.customer_id, []).append((r.rank, r.score))
    for items in per_customer.values():
        items.sort()
        assert [rank for rank, _ in items] == list(range(1, len(items) + 1))
        scores = [s for _, s in items]
        assert scores == sorted(scores, reverse=True)
        assert len(items) <= 10


def test_spend_model_reports_held_out_error(spark, data_dir):
    out = jobs.customer_spend_model(spark, data_dir).collect()
    assert out and all(r.predicted_spend >= 0 for r in out)
    rmse, baseline = out[0].holdout_rmse, out[0].baseline_rmse
    assert rmse is not None and baseline is not None
    assert rmse <= baseline
