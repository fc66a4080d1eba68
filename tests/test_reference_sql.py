"""Each query with reference SQL returns the same rows as that SQL in DuckDB."""

from __future__ import annotations

import os

import pytest

from salesmart import jobs
from salesmart.reference_sql import oracle_queries, query_sql

from .compare import as_multiset, duckdb_rows, spark_rows

NAMES = sorted(oracle_queries())
# These read one star with all batches, which the first of them publishes.
ON_ONE_STAR = {"star_reload_incremental_batches", "report_refresh_after_batches", "star_version_history"}


@pytest.fixture(scope="module")
def stars(tmp_path_factory):
    return tmp_path_factory.mktemp("stars")


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_sql(spark, data_root, stars, name, folder):
    data_dir = os.path.join(data_root, folder)
    options = {"target": str(stars / folder)} if name in ON_ONE_STAR else {}
    got = as_multiset(spark_rows(getattr(jobs, name)(spark, data_dir, **options)))
    want = as_multiset(duckdb_rows(data_dir, query_sql(name)))
    assert len(got) == len(want)
    assert got == want
