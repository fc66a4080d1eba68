"""Jobs without reference SQL run on tables without rows, and some on tables stored in other ways."""

from __future__ import annotations

import inspect

import pytest

from salesmart import jobs
from salesmart.plans import exploration as xp
from salesmart.reference_sql import oracle_queries
from salesmart.sources.tables import read_staging

from .fixtures import staging

JOBS = sorted(name for name, f in inspect.getmembers(jobs, inspect.isfunction) if f.__module__ == jobs.__name__ and not name.startswith("_"))
# These publish one star after the other, and are tested on small stars elsewhere.
SLOW = {"star_reload_incremental_batches", "report_refresh_after_batches", "star_version_history", "star_batch_admission", "star_batch_withdrawal", "star_load_findings"}


@pytest.fixture(scope="module")
def empty_dir(spark, small_dir, tmp_path_factory):
    folder = tmp_path_factory.mktemp("empty")
    for table in ("pet_sales_flat", "sales_export_records", "pos_events", "pet_sales_batches"):
        spark.read.parquet(f"{small_dir}/{table}.parquet").limit(0).coalesce(1).write.parquet(f"{folder}/{table}.parquet")
    return str(folder)


@pytest.mark.parametrize("name", sorted(set(JOBS) - SLOW - set(oracle_queries())))
def test_tables_without_rows(spark, empty_dir, name):
    getattr(jobs, name)(spark, empty_dir).collect()


def test_a_sample_does_not_depend_on_how_the_table_is_split(spark, small_dir):
    rows = read_staging(spark, small_dir)
    drawn = [sorted(map(repr, xp.sample_sales_by_month(rows.repartition(n), 0.2).collect())) for n in (1, 2, 5)]
    assert drawn[0] == drawn[1] == drawn[2] and drawn[0]


def test_streams_resume_from_their_folder(spark, small_dir, tmp_path):
    for name in ("stream_event_dedup", "stream_customer_spend", "stream_customer_sessions", "stream_daily_top_products"):
        first, again = (sorted(map(repr, getattr(jobs, name)(spark, small_dir, root=str(tmp_path)).collect())) for _ in range(2))
        assert first == again and first
