"""Versions of tables: what their lists hold, and that every version stays readable."""

from __future__ import annotations

from pyspark.sql import functions as F

from salesmart.sources.versions import VersionedTables


def ids(tables) -> list[int]:
    return sorted(r.id for r in tables.read("sales").collect())


def test_many_versions_list_each_folder_once(spark, tmp_path):
    store = VersionedTables(spark, str(tmp_path))
    for start in (0, 20):
        loads = [str(i) for i in range(start, start + 20)]
        draft = store.draft(loads[0])
        draft.add_loads("sales", spark.range(start, start + 20).withColumn("load", F.col("id")), "load")
        draft.publish(loads)
    assert store.labels() == [str(i) for i in range(40)]
    assert [ids(store.snapshot(version)) for version in (0, 19, 20, 39)] == [list(range(n)) for n in (1, 20, 21, 40)]
    lists = spark.read.parquet(f"{tmp_path}/versions").collect()
    assert sum(str(row).count("origin=") for row in lists) == 40


def test_rows_left_out_stay_in_earlier_versions(spark, tmp_path):
    store = VersionedTables(spark, str(tmp_path))
    for label in ("a", "b"):
        draft = store.draft(label)
        draft.add("sales", spark.range(3))
        draft.publish()
    draft = store.draft("without-a")
    draft.drop("sales", "a")
    draft.add("sales", spark.range(7, 8))
    draft.publish()
    draft = store.draft("empty")
    draft.drop("sales")
    draft.publish()
    assert [ids(store.snapshot(version)) for version in range(4)] == [[0, 1, 2], [0, 0, 1, 1, 2, 2], [0, 1, 2, 7], []]


def test_versions_that_list_all_folders_can_be_continued(spark, tmp_path):
    store = VersionedTables(spark, str(tmp_path))
    draft = store.draft("a")
    draft.add("sales", spark.range(2))
    whole = [(0, "a", draft.folders, draft.schemas)]
    spark.createDataFrame(whole, "version int, label string, folders map<string, array<string>>, schemas map<string, string>").write.parquet(
        f"{tmp_path}/versions")
    draft = store.draft("b")
    draft.add("sales", spark.range(5, 6))
    draft.publish()
    assert (ids(store.snapshot(0)), ids(store.snapshot())) == ([0, 1], [0, 1, 5])
