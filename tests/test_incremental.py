"""Merging new batches: ids stay, new keys continue, reruns change nothing."""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType
from salesmart.plans import lookups as lu
from salesmart.plans import star_corrections as sc
from salesmart.plans import warehouse as wh
from salesmart.schemas import FACT_COLUMNS, STAGING_SCHEMA

from .fixtures import d, row, staging


def contents(store, version=None):
    tables = store.snapshot(version)
    return {name: sorted(map(tuple, tables.read(name).collect()), key=repr) for name in tables.folders}


# Made-up batches: 1 brings new keys, of which 2 and 3 repeat some with other attributes.
BATCHES = {
    1: [row(id=1, customer_email="k@x", product_name="Rope", supplier_email="v@x"), row(id=2, customer_email="a@x", sale_date=d("2025-01-01")),
        row(id=3, customer_email="p@x", product_name="Kennel", supplier_email="w@x", supplier_name="Late")],
    2: [row(id=1, customer_email="k@x", customer_last_name="Other", product_name="Rope", supplier_email="v@x"), row(id=1, customer_email=None)],
    3: [row(id=1, customer_email="k@x", customer_last_name="Third"), row(id=1, customer_email="z@x", supplier_email="w@x", supplier_name="Late")],
}


def batch_rows(spark, wanted=(1, 2, 3)):
    rows = [(batch, *values) for batch in wanted for values in BATCHES[batch]]
    return spark.createDataFrame(rows, StructType([StructField("batch_id", LongType()), *STAGING_SCHEMA.fields]))


def jobs_for(spark, action):
    """How many Spark jobs ``action`` takes."""
    scheduler = spark._jsc.sc().dagScheduler()
    before = scheduler.numTotalJobs()
    action()
    return scheduler.numTotalJobs() - before


def test_lookups_by_any_id_skip_most_row_groups(spark, tmp_path):
    """2,000 made-up sales whose ids have nothing to do with each other, in files of about 60."""
    ids = [((F.xxhash64("id", F.lit(i)) % 500 + 500)).alias(name) for i, name in enumerate(wh.ALL_IDS)]
    names = [c for c in FACT_COLUMNS if c not in (*wh.ALL_IDS, "fact_sale_id")]
    fact = spark.range(2000).select(F.col("id").alias("fact_sale_id"), *ids, *[F.lit(1).alias(c) for c in names]).select(*FACT_COLUMNS)
    lu.store_for_lookups(fact, str(tmp_path / "fact"), rows_per_file=60)
    stored = spark.read.parquet(str(tmp_path / "fact"))
    for name in wh.ALL_IDS:
        read = 0
        for value in range(500, 1000, 50):
            rows = stored.where(F.col(name) == value)
            rows.collect()
            read += rows._jdf.queryExecution().executedPlan().collectLeaves().head().metrics().get("numOutputRows").get().value()
        assert read < 0.3 * 10 * 2000, name
    found = lu.look_up_like(stored, 7).collect()
    given = next(r for r in fact.collect() if r.fact_sale_id == 7)
    assert sum(r.lookup == "store_id" for r in found) == fact.where(F.col("store_id") == given.store_id).count()
    assert lu.look_up_like(stored, -5).count() == 0
