"""Bring stored reports up to date from stored totals instead of from all sales.

Beside a versioned star lie the sales of each load added up per product,
customer, store and date.  Such totals can be merged, so after new loads only
their own fact rows are read; the reports are then built again from totals,
one row per id and load, and replaced together with the star's next version.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.plans import reports as rp
from salesmart.plans import warehouse as wh
from salesmart.plans.incremental import START, read_star
from salesmart.sources.versions import Draft, Snapshot, VersionedTables

TOTAL_IDS = ("product_id", "customer_id", "store_id", "date_id")
_REFRESH = "reports-"


def _totals(tables: Snapshot, id_col: str) -> DataFrame:
    """(load, id, n, qty, total, priced) of the loads whose sales the star still has."""
    return tables.read(f"totals_by_{id_col}").where(F.col("load").isin(*tables.labels("fact_sales")))


class TotalledStar(wh.Star):
    """A star whose sales per id come from stored totals."""

    def __init__(self, tables: Snapshot):
        super().__init__(**read_star(tables).tables())
        self._tables = tables

    def totals_by(self, id_col: str) -> DataFrame:
        return _totals(self._tables, id_col).groupBy(id_col).agg(
            F.sum("n").alias("n"), F.sum("qty").alias("qty"), F.sum("total").cast("decimal(22,2)").alias("total"), F.sum("priced").alias("priced"))


def rebuild_reports(draft: Draft) -> None:
    """Replace the six reports in ``draft``, adding up only loads that have no totals yet."""
    loads = draft.labels("fact_sales")
    if "totals_by_date_id" in draft.folders:
        loads -= {r[0] for r in draft.read("totals_by_date_id").select("load").distinct().collect()}
    if loads:
        fact = draft.read("fact_sales", loads, with_label="load")
        for id_col in TOTAL_IDS:
            draft.add(f"totals_by_{id_col}", wh.sales_totals(fact, "load", id_col))
    star = TotalledStar(draft)
    for name, (builder, sort_key, _) in rp.REPORTS.items():
        report = builder(star)
        draft.drop(name)
        draft.add(name, report, cluster_by=sort_key)


def refresh_reports(store: VersionedTables) -> None:
    """Publish a version whose reports match its star; does nothing if the latest one is such a version."""
    labels = store.labels()
    if labels[-1].startswith(_REFRESH):
        return
    draft = store.draft(f"{_REFRESH}{len(labels)}")
    rebuild_reports(draft)
    draft.publish()


def report_changes(tables: Snapshot, before: str = START) -> DataFrame:
    """Each report row with sales from loads other than ``before``: its sales and revenue without and with them."""
    products = tables.read("dim_product").select("product_id", "supplier_id")
    dates = tables.read("dim_date").select("date_id", F.format_string("%04d-%02d", "year_num", "month_num").alias("month"))
    by_product, by_date = _totals(tables, "product_id"), _totals(tables, "date_id")
    sources = {
        "product_sales_report": (by_product, "product_id"),
        "customer_sales_report": (_totals(tables, "customer_id"), "customer_id"),
        "time_sales_report": (by_date.join(dates, "date_id"), "month"),
        "store_sales_report": (_totals(tables, "store_id"), "store_id"),
        "supplier_sales_report": (by_product.join(products, "product_id"), "supplier_id"),
        "product_quality_report": (by_product, "product_id"),
    }
    old = F.col("load") == before

    def changed(name: str, totals: DataFrame, entity: str) -> DataFrame:
        return totals.groupBy(F.col(entity).cast("string").alias("entity")).agg(
            F.coalesce(F.sum(F.when(old, F.col("n"))), F.lit(0)).alias("sales_before"), F.sum("n").alias("sales_after"),
            F.sum(F.when(old, F.col("total"))).cast("decimal(22,2)").alias("revenue_before"), F.sum("total").cast("decimal(22,2)").alias("revenue_after"),
        ).where("sales_after > sales_before").select(F.lit(name).alias("report_name"), "*")

    return reduce(DataFrame.unionByName, [changed(name, *source) for name, source in sources.items()])
