"""Keep a published star clean: admit only sound sales, withdraw faulty batches, merge double accounts.

Every correction is one new version of the star, so readers see it whole or
not at all, and its outcome is stored with it.  Repeating one changes nothing.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.operators.keys import pick_survivors
from salesmart.plans import warehouse as wh
from salesmart.plans.incremental import START, add_batches, batch_ids, new_batches, publish_star
from salesmart.plans.profiling import normalized_email
from salesmart.plans.publishing import REQUIRED_COLUMNS, with_quarantine_reason
from salesmart.plans.report_refresh import rebuild_reports
from salesmart.plans.reports import revenue_sum
from salesmart.schemas import DIM_PRODUCT, DIMENSIONS, STAR_TABLES
from salesmart.session import scratch_path
from salesmart.sources.versions import Draft, VersionedTables

OUTCOMES = ("admitted", "missing_value", "store_email_taken")


def with_outcome(batches: DataFrame, dim_store: DataFrame) -> DataFrame:
    """Add ``outcome``: whether a sale may join the star, or which of its constraints it would break.

    A store's email belongs to the name it has in the star; a new one to the
    first name, in text order, among the sales without missing values in the
    first batch that has such sales.  That name joins the star with its batch,
    so it also holds for all later ones.
    """
    incomplete = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in REQUIRED_COLUMNS])
    known = dim_store.select(F.col("email").alias("store_email"), F.col("store_name").alias("__known"))
    owners = (
        batches.where(~incomplete).select("store_email", "batch_id", "store_name").distinct()
        .groupBy("store_email").agg(F.min(F.struct("batch_id", "store_name"))["store_name"].alias("__first")).join(known, "store_email", "left")
        .select("store_email", F.coalesce("__known", "__first").alias("__owner"))
    )
    outcome = F.when(incomplete, "missing_value").when(F.col("store_name") != F.col("__owner"), "store_email_taken").otherwise("admitted")
    return batches.join(owners, "store_email", "left").select(*batches.columns, outcome.alias("outcome"))


def admit_batches(store: VersionedTables, staging: DataFrame, batches: DataFrame) -> DataFrame:
    """Start a star from the sound rows of ``staging``, then add the sound sales of every batch and store the others beside them.

    All batches are checked before any of their rows is stored; each makes a
    version of its own.  Returns (batch_id, outcome, sales, revenue) as
    stored, with a row for each outcome of each batch.
    """
    spark = store.spark
    if START not in store.labels():
        path = scratch_path(spark, "sound_sales")
        with_quarantine_reason(staging).where("reason IS NULL").drop("reason").write.parquet(path)
        publish_star(store, spark.read.parquet(path))
    ids = batch_ids(batches)
    added, loads = new_batches(store, batches)
    if loads:
        draft, path = store.draft(loads[0]), scratch_path(spark, "checked_batches")
        with_outcome(added, draft.read("dim_store")).write.parquet(path)
        checked = spark.read.parquet(path)
        draft.add_loads("set_aside_sales", checked.where("outcome <> 'admitted'"), "batch_id")
        add_batches(draft, checked.where("outcome = 'admitted'").drop("outcome"), loads)
        draft.publish(loads)
    grid = store.spark.createDataFrame([(i, o) for i in ids for o in OUTCOMES], "batch_id long, outcome string")
    if not ids:
        return grid.select("*", F.lit(0).cast("long").alias("sales"), F.lit(0).cast("decimal(22,2)").alias("revenue"))
    tables = store.snapshot()
    stored = tables.read("fact_sales", {str(i) for i in ids}, "load").select("load", F.lit("admitted").alias("outcome"), "sale_total_price").unionByName(
        tables.read("set_aside_sales", with_label="load").select("load", "outcome", "sale_total_price"))
    counts = stored.groupBy(F.col("load").cast("long").alias("batch_id"), "outcome").agg(
        F.count(F.lit(1)).alias("sales"), revenue_sum("sale_total_price").alias("revenue"))
    return grid.join(counts, ["batch_id", "outcome"], "left").select(
        "batch_id", "outcome", F.coalesce("sales", F.lit(0)).alias("sales"), F.coalesce("revenue", F.lit(0)).cast("decimal(22,2)").alias("revenue"))


def _next_owner(later: DataFrame, draft: Draft, name: str) -> DataFrame:
    """Each natural key of the ``later`` batches with the first batch that has it and its attributes there."""
    if name == "dim_date":
        return later.groupBy(F.col("sale_date").alias("full_date")).agg(F.min("batch_id").alias("batch_id"))
    spec = next(s for s in DIMENSIONS if s.table == name)
    if spec is not DIM_PRODUCT:
        rows = later.select("batch_id", "id", *[F.col(source).alias(out) for out, source in spec.columns])
        return pick_survivors(rows, spec.natural_key, ["batch_id", "id"], ["batch_id", *spec.output_columns])
    attributes = [out for out in spec.output_columns if out != "supplier_id"]
    rows = later.select("batch_id", "id", "supplier_email", *[F.col(source).alias(out) for out, source in spec.columns if out != "supplier_id"])
    survivors = pick_survivors(rows, wh.PRODUCT_GROUP_KEY, ["batch_id", "id"], ["batch_id", *attributes])
    return survivors.join(draft.read("dim_supplier").select("supplier_email", "supplier_id"), "supplier_email", "left").drop("supplier_email")


def withdraw_batch(store: VersionedTables, batches: DataFrame, batch: int) -> None:
    """Take one batch out of the star and its reports; later batches stay, and so do all ids.

    Its fact rows go.  A dimension row that it added goes too, unless a later
    batch has the same natural key; then the row takes its attributes from
    the next such batch.  What went or changed is stored as ``withdrawals``.
    """
    label = str(batch)
    draft = store.draft(f"without-{label}")
    if draft is None or label not in draft.labels("fact_sales"):
        return
    later = batches.where(F.col("batch_id") > batch)
    changes = [draft.read("fact_sales", {label}).select(F.lit("fact_sales").alias("table_name"), F.col("fact_sale_id").alias("row_id"), F.lit("removed").alias("change"))]
    kept = {}
    for name in STAR_TABLES[:-1]:
        spec = next((s for s in DIMENSIONS if s.table == name), None)
        id_column, key = (spec.id_column, spec.natural_key) if spec else ("date_id", ("full_date",))
        added = draft.read(name, {label}).alias("old")
        new = _next_owner(later, draft, name).alias("new")
        same_key = reduce(lambda a, b: a & b, [F.col(f"old.{c}").eqNullSafe(F.col(f"new.{c}")) for c in key])
        joined = added.join(new, same_key, "left")
        restated = [F.col(f"new.{c}" if spec and c not in (id_column, *key) else f"old.{c}").alias(c) for c in added.columns]
        differs = reduce(lambda a, b: a | b, [~F.col(f"old.{c}").eqNullSafe(F.col(f"new.{c}")) for c in (spec.attributes if spec else ())], F.lit(False))
        path = scratch_path(store.spark, "withdrawal")
        change = F.when(F.col("new.batch_id").isNull(), "removed").when(differs, "restated")
        joined.select(*restated, F.col("new.batch_id").alias("__owner"), change.alias("__change")).write.parquet(path)
        kept[name] = store.spark.read.parquet(path)
        changes.append(kept[name].where("__change IS NOT NULL").select(F.lit(name), id_column, "__change"))
    draft.add("withdrawals", reduce(DataFrame.union, changes))
    for name, rows in kept.items():
        draft.drop(name, label)
        # A row now counts as added by the batch that it took its attributes from.
        draft.add_loads(name, rows.where("__owner IS NOT NULL").drop("__change"), "__owner")
    draft.drop("fact_sales", label)
    rebuild_reports(draft)
    draft.publish()


def withdrawn_rows(store: VersionedTables, batch: int | None) -> DataFrame:
    """(table_name, row_id, change) of a batch's withdrawal; none if it was never withdrawn."""
    tables = store.snapshot()
    if "withdrawals" not in tables.folders:
        return store.spark.createDataFrame([], "table_name string, row_id long, change string")
    return tables.read("withdrawals", {f"without-{batch}"})


def merge_accounts(store: VersionedTables) -> DataFrame:
    """Make one customer of those whose emails differ only in letter case or outer white space.

    The one with most sales stays, then the smallest id; the others' sales
    move to it.  Returns every merged customer (customer_id, email,
    merged_id, sales, revenue), also those of earlier merges.
    """
    draft = store.draft(f"merge-{len(store.labels())}")
    customers = draft.read("dim_customer").select("customer_id", "email", normalized_email("email").alias("person")).where("email IS NOT NULL")
    sales = draft.read("fact_sales").groupBy("customer_id").agg(F.count(F.lit(1)).alias("sales"), revenue_sum("sale_total_price").alias("revenue"))
    shared = customers.groupBy("person").count().where("count > 1").select("person")
    accounts = customers.join(shared, "person").join(sales, "customer_id", "left").fillna(0, ["sales"]).withColumn(
        "revenue", F.coalesce("revenue", F.lit(0)).cast("decimal(22,2)"))
    stays = accounts.groupBy("person").agg(F.min(F.struct(-F.col("sales"), F.col("customer_id").alias("id")))["id"].alias("merged_id"))
    path = scratch_path(store.spark, "accounts")
    accounts.join(stays, "person").select("customer_id", "email", "merged_id", "sales", "revenue").write.parquet(path)
    merged = store.spark.read.parquet(path)
    if merged.isEmpty() and "merged_accounts" in draft.folders:
        return draft.read("merged_accounts")
    gone = merged.where("customer_id <> merged_id").select("customer_id", "merged_id")
    for name in ("dim_customer", "fact_sales"):
        for label in draft.labels(name):
            rows = draft.read(name, {label})
            if name == "dim_customer":
                changed = rows.join(gone, "customer_id", "left_anti")
            else:
                changed = rows.join(gone, "customer_id", "left").withColumn("customer_id", F.coalesce("merged_id", "customer_id"))
            changed = changed.select(*rows.columns)
            draft.drop(name, label)
            draft.add(name, changed, label)
    draft.add("merged_accounts", merged)
    draft.publish()
    return store.snapshot().read("merged_accounts")
