"""Checks of new loads against stored keys, and loads that reach a database once."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from salesmart.operators.key_sets import build_key_sets, mark_known
from salesmart.plans import load_checks as lc
from salesmart.plans import warehouse as wh

from .fixtures import EDGE_ROWS, row, staging

DERBY = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}


def test_key_sets_hold_exactly_their_numbers(spark):
    numbers = [0, 1, -1, 32768, 32769, -32768, 2**40, 7]
    frame = lambda values: spark.createDataFrame([("a", v) for v in values], "key_set string, position long")
    sets = build_key_sets(frame([*numbers[:4], None])).unionByName(build_key_sets(frame(numbers[4:])))  # stored by two loads
    asked = [*numbers, 2, -2, 32767, 32770, 2**40 + 1, None]
    got = {r.position: r.known for r in mark_known(frame(asked), sets).collect()}
    assert got == {v: v in numbers for v in asked}
    assert not mark_known(frame(numbers).withColumn("key_set", F.lit("b")), sets).where("known").count()


def _findings(df):
    return {tuple(r)[-4:-1]: r.violations for r in df.collect()}


def test_loads_checked_together_also_see_each_other(spark):
    """Two made-up loads of one table: the second repeats an email of the first, whose supplier it may use, but not the other way round."""
    star = wh.build_star(staging(spark, EDGE_ROWS)).tables()
    new = {name: rows.limit(0).withColumn("load", F.lit("1")) for name, rows in star.items()}
    seller = star["dim_seller"].limit(1)
    new["dim_seller"] = seller.selectExpr("*", "explode(array('2', '1')) AS load").withColumn("seller_id", F.col("load").cast("long") + 70)
    new["dim_supplier"] = star["dim_supplier"].where("supplier_email IS NOT NULL").limit(1).withColumn("supplier_id", F.lit(80).cast("long")).withColumn("load", F.lit("2"))
    new["dim_product"] = star["dim_product"].limit(1).withColumn("supplier_id", F.lit(80).cast("long")).selectExpr("*", "explode(array('2', '1', '3')) AS load").withColumn(
        "product_id", F.col("load").cast("long") + 90)
    stored = {name: rows.limit(0) for name, rows in star.items()}
    nothing = build_key_sets(spark.createDataFrame([], "key_set string, position long"))
    found = lc.load_findings(new, ["1", "2", "3"], stored, nothing).where("rule <> 'not_null'")
    assert {(r.load, r.column_names): r.violations for r in found.where("violations > 0").collect()} == {("2", "email"): 1, ("1", "supplier_id"): 1}
    assert found.groupBy("load").count().select("count").distinct().count() == 1
