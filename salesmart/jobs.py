"""Runnable jobs: each takes a session and the folder holding the input tables.

These are the entry points a scheduler calls.  Each reads the Parquet tables
it needs from ``data_dir`` and returns the job's result as a DataFrame; jobs
that publish tables write them below the session's checkpoint folder (or a
``target`` the caller passes) and return what they wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from salesmart.operators import quality as qc
from salesmart.plans import analytics as an
from salesmart.plans import exploration as xp
from salesmart.plans import incremental as inc
from salesmart.plans import lookups as lu
from salesmart.plans import load_checks as lc
from salesmart.plans import models as ml
from salesmart.plans import profiling as pf
from salesmart.plans import publishing as pub
from salesmart.plans import report_refresh as rr
from salesmart.plans import reports as rp
from salesmart.plans import star_corrections as sc
from salesmart.plans import warehouse as wh
from salesmart.session import checkpoint_root, scratch_path
from salesmart.streaming import events as ev
from salesmart.sources import export_csv as ex
from salesmart.sources.tables import read_batches, read_export_records, read_pos_events, read_staging
from salesmart.sources.versions import VersionedTables


def _dims(spark: SparkSession, data_dir: str) -> wh.Dimensions:
    return wh.build_dimensions(read_staging(spark, data_dir))


# --- warehouse -------------------------------------------------------------

def dim_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    return wh.build_dim_customer(read_staging(spark, data_dir))


def dim_seller(spark: SparkSession, data_dir: str) -> DataFrame:
    return wh.build_dim_seller(read_staging(spark, data_dir))


def dim_store(spark: SparkSession, data_dir: str) -> DataFrame:
    return wh.build_dim_store(read_staging(spark, data_dir))


def dim_supplier(spark: SparkSession, data_dir: str) -> DataFrame:
    return wh.build_dim_supplier(read_staging(spark, data_dir))


def dim_product(spark: SparkSession, data_dir: str) -> DataFrame:
    staging = read_staging(spark, data_dir)
    return wh.build_dim_product(staging, wh.build_dim_supplier(staging))


def dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    return wh.build_dim_date(read_staging(spark, data_dir))


def fact_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    staging = read_staging(spark, data_dir)
    return wh.build_fact_sales(staging, wh.build_dimensions(staging), wh.FULL_KEY)


def fact_sales_name_supplier(spark: SparkSession, data_dir: str) -> DataFrame:
    staging = read_staging(spark, data_dir)
    return wh.build_fact_sales(staging, wh.build_dimensions(staging), wh.NAME_SUPPLIER)


# --- reports -----------------------------------------------------------------

def _report(name: str, spark: SparkSession, data_dir: str) -> DataFrame:
    star = wh.ReportStar(read_staging(spark, data_dir), rp.report_ids(name))
    return rp.report_from_star(name, star)


def product_sales_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return _report("product_sales_report", spark, data_dir)


def customer_sales_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return _report("customer_sales_report", spark, data_dir)


def time_sales_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return _report("time_sales_report", spark, data_dir)


def store_sales_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return _report("store_sales_report", spark, data_dir)


def supplier_sales_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return _report("supplier_sales_report", spark, data_dir)


def product_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return _report("product_quality_report", spark, data_dir)


def seller_sales_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return _report("seller_sales_report", spark, data_dir)


def report_row_counts(spark: SparkSession, data_dir: str, reports_path: str | None = None) -> DataFrame:
    """Rows per report: of those stored in ``reports_path``, or else of new ones."""
    if reports_path:
        return rp.report_row_counts(pub.read_reports(spark, reports_path))
    star = wh.ReportStar(read_staging(spark, data_dir))
    return rp.report_row_counts({name: rp.report_from_star(name, star) for name in rp.REPORTS})


def top_products_by_revenue(spark: SparkSession, data_dir: str, reports_path: str | None = None) -> DataFrame:
    """The ten products with most revenue, from the product report stored in ``reports_path`` or a new one."""
    if reports_path:
        return rp.top_products_by_revenue(pub.read_reports(spark, reports_path)["product_sales_report"])
    return rp.top_products_by_revenue(product_sales_report(spark, data_dir))


# --- staging profile -----------------------------------------------------------

def staging_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return pf.staging_column_profile(read_staging(spark, data_dir))


def exact_duplicate_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return pf.exact_duplicate_sales(read_staging(spark, data_dir))


def email_variant_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    return pf.email_variant_collisions(read_staging(spark, data_dir))


def natural_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    return pf.natural_key_conflicts(read_staging(spark, data_dir))


def product_variant_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    return pf.product_variant_fanout(read_staging(spark, data_dir))


def sales_lost_by_star(spark: SparkSession, data_dir: str) -> DataFrame:
    return pf.sales_lost_by_star(read_staging(spark, data_dir))


def staging_date_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    return pf.staging_date_coverage(read_staging(spark, data_dir))


# --- integrity checks ----------------------------------------------------------------

def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    return qc.star_not_null(wh.build_star(read_staging(spark, data_dir)).tables())


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    return qc.star_unique(wh.build_star(read_staging(spark, data_dir)).tables())


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return qc.star_foreign_keys(wh.build_star(read_staging(spark, data_dir)).tables())


# --- analytics -----------------------------------------------------------------------

def _star(spark: SparkSession, data_dir: str, ids: tuple[str, ...]) -> wh.Star:
    return wh.ReportStar(read_staging(spark, data_dir), ids)


def revenue_by_store_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return an.revenue_by_store_month(_star(spark, data_dir, ("store_id", "date_id")))


def revenue_rollup_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    return an.revenue_rollup_calendar(_star(spark, data_dir, ("date_id",)))


def revenue_cube_country_category(spark: SparkSession, data_dir: str) -> DataFrame:
    return an.revenue_cube_country_category(_star(spark, data_dir, ("customer_id", "product_id")))


def monthly_revenue_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    return an.monthly_revenue_growth(time_sales_report(spark, data_dir))


def store_cumulative_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return an.store_cumulative_revenue(revenue_by_store_month(spark, data_dir))


def top_customers_per_country(spark: SparkSession, data_dir: str) -> DataFrame:
    return an.top_customers_per_country(customer_sales_report(spark, data_dir))


def top_products_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    return an.top_products_per_category(product_sales_report(spark, data_dir))


def customer_rfm(spark: SparkSession, data_dir: str) -> DataFrame:
    return an.customer_rfm(_star(spark, data_dir, ("customer_id", "date_id")))


def customer_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    return an.customer_cohort_retention(_star(spark, data_dir, ("customer_id", "date_id")))


def customer_purchase_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    return an.customer_purchase_intervals(_star(spark, data_dir, ("customer_id", "date_id")))


def weekday_sales_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return an.weekday_sales_profile(_star(spark, data_dir, ("date_id",)))


def returns_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    return an.returns_by_product(_star(spark, data_dir, ("product_id",)))


def product_rating_sales_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    return an.product_rating_sales_correlation(product_sales_report(spark, data_dir))


def product_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return an.product_price_history(read_staging(spark, data_dir))


def customer_history_scd2(spark: SparkSession, data_dir: str) -> DataFrame:
    return an.customer_history_scd2(read_staging(spark, data_dir))


# --- export files ------------------------------------------------------------------

def load_export_files(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Empty and reload the staging table in ``target`` from the export records; return it as stored."""
    return ex.reload_staging(read_export_records(spark, data_dir), target or scratch_path(spark, "staging"))


def export_value_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    return ex.export_value_errors(read_export_records(spark, data_dir))


def export_file_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return ex.export_file_summary(read_export_records(spark, data_dir))


# --- publishing ----------------------------------------------------------------------

def warehouse_build(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Build, check and (when clean) publish the star in ``target``, or a new folder below the checkpoint folder."""
    return pub.warehouse_build(read_staging(spark, data_dir), target or scratch_path(spark, "warehouse"))


def reports_build(spark: SparkSession, data_dir: str, target: str | None = None, star_path: str | None = None) -> DataFrame:
    """Publish the six reports in ``target``, or a new folder below the checkpoint folder.

    They read the star that ``warehouse_build`` published in ``star_path``;
    without one, they build it from the staging table.
    """
    star = pub.read_star(spark, star_path) if star_path else wh.ReportStar(read_staging(spark, data_dir))
    return pub.reports_build(star, target or scratch_path(spark, "reports"))


def sales_mart_publish(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Publish star, reports and quarantined sales in ``target``, or a new folder below the checkpoint folder."""
    return pub.sales_mart_publish(read_staging(spark, data_dir), target or scratch_path(spark, "sales_mart"))


def fact_report_consistency(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Store the star and its reports in ``target``, then compare the stored reports with the stored fact."""
    target = target or scratch_path(spark, "consistency")
    pub.store_star(wh.build_star(read_staging(spark, data_dir)).tables(), target)
    star = pub.read_star(spark, target)
    pub.reports_build(star, target)
    return rp.fact_report_consistency(star, pub.read_reports(spark, target))


def fact_clustered_export(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    return pub.fact_clustered_export(fact_sales(spark, data_dir), target or scratch_path(spark, "fact_sales"))


def fact_lookups_by_any_id(spark: SparkSession, data_dir: str, target: str | None = None, fact_sale_id: int | None = None) -> DataFrame:
    """Store the fact for lookups by any id, then find the rows like one fact row by each of its ids."""
    target = target or scratch_path(spark, "fact_lookups")
    lu.store_for_lookups(fact_sales(spark, data_dir), target)
    return lu.look_up_like(spark.read.parquet(target), fact_sale_id)


# --- event stream ----------------------------------------------------------------------

def _stream(spark: SparkSession, data_dir: str, root: str | None) -> ev.EventStreamPaths:
    """Deliver the events of ``data_dir`` that ``root`` has not seen yet; a new root starts from the beginning."""
    return ev.run_event_stream(spark, data_dir, root or scratch_path(spark, "pos_stream"), glob="pos_events*.parquet")


def _delivered(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    return ev.delivered_events(spark, _stream(spark, data_dir, root))


def stream_event_dedup(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    return ev.deduplicated(_delivered(spark, data_dir, root))


def stream_late_events(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """The side table of events that came too late."""
    return ev.stored_late_events(spark, _stream(spark, data_dir, root))


def stream_store_revenue_hourly(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Hourly revenue per store as written window by window; those still open at the end are closed."""
    paths = _stream(spark, data_dir, root)
    ev.close_open_windows(spark, paths)
    return ev.stored_hourly_revenue(spark, paths)


def stream_hourly_windows_emitted(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Hourly revenue per store of the windows that have closed, with the time each closed."""
    return ev.closed_hourly_revenue(spark, _stream(spark, data_dir, root))


def stream_revenue_restatements(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """How each day's revenue grew as late events arrived."""
    return ev.revenue_restatements(_delivered(spark, data_dir, root))


def stream_customer_as_of_sale(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Each streamed sale with the customer's country and postal code on the day of sale."""
    return ev.customer_as_of_sale(_delivered(spark, data_dir, root), customer_history_scd2(spark, data_dir))


def stream_customer_spend(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    return ev.customer_spend(_delivered(spark, data_dir, root))


def stream_customer_sessions(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    return ev.customer_sessions(_delivered(spark, data_dir, root))


def stream_daily_top_products(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    return ev.daily_top_products(_delivered(spark, data_dir, root))


def stream_events_to_fact(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Fact rows of delivered events; unmatched events go to a quarantine table."""
    dims = _dims(spark, data_dir)
    root = root or scratch_path(spark, "pos_fact")
    paths = ev.run_event_stream(spark, data_dir, f"{root}/stream", glob="pos_events*.parquet")
    facts, quarantine = ev.events_to_fact(ev.delivered_events(spark, paths), dims.customer, dims.seller,
                                          dims.store, dims.supplier, dims.product, dims.date)
    quarantine.write.mode("overwrite").parquet(f"{root}/quarantine")
    facts.write.mode("overwrite").parquet(f"{root}/facts")
    return spark.read.parquet(f"{root}/facts")


# --- exploration -------------------------------------------------------------------------

def approx_distinct_customers_store_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return xp.approx_distinct_customers_store_month(read_staging(spark, data_dir))


def approx_sale_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return xp.approx_sale_value_quantiles(read_staging(spark, data_dir))


def approx_heavy_hitter_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return xp.approx_heavy_hitter_products(read_staging(spark, data_dir))


def approx_column_distincts(spark: SparkSession, data_dir: str) -> DataFrame:
    return xp.approx_column_distincts(read_staging(spark, data_dir))


def sample_sales_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return xp.sample_sales_by_month(read_staging(spark, data_dir))


def customer_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    return xp.customer_identity_clusters(read_staging(spark, data_dir))


# --- incremental loads ----------------------------------------------------------------------

def _export_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staging rows of the export files that load cleanly, parsed once."""
    checkpoint_root(spark)
    return ex.load_export_files(read_export_records(spark, data_dir)).checkpoint(eager=True)


def dim_customer_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    existing = dim_customer(spark, data_dir)
    return inc.merge_customers(existing, _export_batch(spark, data_dir))


def fact_incremental_append(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Publish the star in ``target``, then the export files as one more batch; return the fact rows it added."""
    store = VersionedTables(spark, target or scratch_path(spark, "star"))
    inc.publish_star(store, read_staging(spark, data_dir))
    inc.publish_batch(store, _export_batch(spark, data_dir), "exports")
    return store.snapshot().read("fact_sales", {"exports"})


def _star_with_batches(spark: SparkSession, data_dir: str, target: str | None) -> VersionedTables:
    """The star below ``target``, or a new one, brought up to date with all export batches."""
    store = VersionedTables(spark, target or scratch_path(spark, "star"))
    inc.publish_batches(store, read_staging(spark, data_dir), read_batches(spark, data_dir))
    return store


def star_reload_incremental_batches(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Every row of the star after all batches, with the batch that added it."""
    return inc.star_rows(_star_with_batches(spark, data_dir, target).snapshot())


def star_load_findings(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Which of the star's constraints each batch breaks, found from stored keys before the batch is published."""
    store = VersionedTables(spark, target or scratch_path(spark, "checked_star"))
    lc.publish_checked_batches(store, read_staging(spark, data_dir), read_batches(spark, data_dir))
    return lc.stored_findings(store.snapshot())


def star_version_history(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Each month's sales in every version of the star."""
    return inc.monthly_versions(_star_with_batches(spark, data_dir, target))


def report_refresh_after_batches(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Bring the reports stored with the star up to date; list the report rows that the batches touched."""
    store = _star_with_batches(spark, data_dir, target)
    rr.refresh_reports(store)
    return rr.report_changes(store.snapshot())


def star_batch_admission(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Add the sound sales of each batch to a star without faults; count those set aside."""
    store = VersionedTables(spark, target or scratch_path(spark, "clean_star"))
    return sc.admit_batches(store, read_staging(spark, data_dir), read_batches(spark, data_dir))


def star_batch_withdrawal(spark: SparkSession, data_dir: str, target: str | None = None, batch_id: int | None = None) -> DataFrame:
    """Take one batch, by default the first, out of the star and its reports; list the rows that went or changed."""
    store = _star_with_batches(spark, data_dir, target)
    batches = read_batches(spark, data_dir)
    batch_id = min(inc.batch_ids(batches), default=None) if batch_id is None else batch_id
    if batch_id is not None:
        sc.withdraw_batch(store, batches, batch_id)
    return sc.withdrawn_rows(store, batch_id)


def customer_account_merge(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Merge the customers of a stored star whose emails are spelling variants; list them."""
    store = VersionedTables(spark, target or scratch_path(spark, "star"))
    inc.publish_star(store, read_staging(spark, data_dir))
    return sc.merge_accounts(store)


def till_staging_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales per store and day in the event stream beside those of the export files."""
    return an.till_staging_reconciliation(read_pos_events(spark, data_dir), read_staging(spark, data_dir))


# --- models ----------------------------------------------------------------------------------

def customer_segments_kmeans(spark: SparkSession, data_dir: str) -> DataFrame:
    return ml.customer_segments_kmeans(_star(spark, data_dir, ("customer_id", "product_id", "date_id")))


def product_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    return ml.product_demand_forecast(_star(spark, data_dir, ("product_id", "date_id")))


def product_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    return ml.product_recommendations(_star(spark, data_dir, ("customer_id", "product_id")))


def customer_spend_model(spark: SparkSession, data_dir: str) -> DataFrame:
    return ml.customer_spend_model(_star(spark, data_dir, ("customer_id", "date_id")))


def fact_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    staging = read_staging(spark, data_dir)
    return an.fact_reconciliation(staging, wh.ReportStar(staging, ("date_id",)))


# --- tables and views ---------------------------------------------------------------------

def join_star_view(spark: SparkSession, data_dir: str, star_path: str | None = None) -> DataFrame:
    """The joined sales view: each fact row with its dimension attributes, from the star stored in ``star_path`` or a new one."""
    star = pub.read_star(spark, star_path) if star_path else wh.ReportStar(read_staging(spark, data_dir))
    return rp.sales_view(star).select(*rp.FACT_VIEW_COLUMNS, *rp.VIEW_COLUMNS)
