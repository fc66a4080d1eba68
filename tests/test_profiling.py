"""Column profile of the staging table, against plain Python counts."""

from __future__ import annotations

from salesmart.plans import profiling as pf
from salesmart.schemas import STAGING_NAMES

from .fixtures import EDGE_ROWS, row, staging


def moved_rows(spark, df):
    """The rows that each shuffle of ``df`` moves."""
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        df = df.select("*")
        df.collect()
        plans, moved = [df._jdf.queryExecution().executedPlan()], []
        while plans:
            plan = plans.pop()
            if plan.nodeName() == "Exchange":
                moved.append(plan.metrics().get("shuffleRecordsWritten").get().value())
            plans += [plan.children().apply(i) for i in range(plan.children().size())]
        return moved
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")


def test_only_repeated_sales_are_compared_in_full(spark):
    rows = staging(spark, [*[row(id=i) for i in range(200)], row(id=7), row(id=8, customer_email=None), row(id=8, customer_email=None)])
    copies = pf.exact_duplicate_sales(rows)
    assert sorted((r.id, r.customer_email, r.copies) for r in copies.collect()) == [(7, "a@x", 2), (8, None, 2)]
    assert sum(moved_rows(spark, copies)) <= 4


def test_column_profile_matches_plain_counts(spark):
    rows = staging(spark, EDGE_ROWS)
    values = {name: [r[name] for r in rows.collect()] for name in STAGING_NAMES}
    got = {r.column_name: r for r in pf.staging_column_profile(rows).collect()}
    assert set(got) == set(STAGING_NAMES)
    for name, column in values.items():
        known = [v for v in column if v is not None]
        assert got[name].null_count == len(column) - len(known)
        assert got[name].distinct_count == len(set(known))
