"""Check each new load of a versioned star against stored keys instead of against the whole star.

Beside the star lie the sets of all its ids and unique texts, per load.  A new
load is checked before its version is published: only its own rows are read,
and of the stored tables only the text column of a dimension, where a new text
may be there already.  The findings are those a full check of the extended
star would add: for a star without faults, they are the same.  Rows that a
later correction takes out of the star still count as stored.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesmart.operators.key_sets import build_key_sets, mark_known, text_position
from salesmart.operators.quality import FINDING_COLUMNS, REQUIRED, star_not_null
from salesmart.plans.incremental import loaded_by, publish_batches
from salesmart.schemas import DIMENSIONS, FACT_FOREIGN_KEYS, STAR_TABLES
from salesmart.sources.versions import Draft, Snapshot, VersionedTables

KEYS, FINDINGS = "key_sets", "load_findings"
_RULE = "table_name string, rule string, column_names string"

PRIMARY_KEYS = {**{spec.table: spec.id_column for spec in DIMENSIONS}, "dim_date": "date_id", "fact_sales": "fact_sale_id"}
# Unique columns beside the ids, and how a value becomes a bit; days count from 1970.
UNIQUE_TEXTS = [(spec.table, column) for spec in DIMENSIONS for column in spec.unique]
UNIQUE_DATES = [("dim_date", "full_date")]
FOREIGN_KEYS = [("dim_product", "supplier_id", "dim_supplier", "supplier_id"), *(("fact_sales", *key) for key in FACT_FOREIGN_KEYS)]


# Every rule by the set of keys it is about: (table_name, rule, column_names).
UNIQUE_RULES = {
    **{f"{table}.{column}": (table, "primary_key", column) for table, column in PRIMARY_KEYS.items()},
    **{f"{table}.{column}": (table, "unique", column) for table, column in UNIQUE_DATES + UNIQUE_TEXTS},
}
RULES = [
    *((table, "not_null", column) for table, columns in REQUIRED.items() for column in columns), *UNIQUE_RULES.values(),
    *((table, "foreign_key", column) for table, column, _, _ in FOREIGN_KEYS),
]


def _keys(rows: dict[str, DataFrame]) -> DataFrame:
    """(load, key_set, position, value) of every unique column; ``value`` only for texts."""

    def part(table: str, column: str, position, value=None) -> DataFrame:
        return rows[table].select(
            "load", F.lit(f"{table}.{column}").alias("key_set"), position.cast("long").alias("position"),
            (F.lit(None) if value is None else value).cast("string").alias("value"))

    return reduce(DataFrame.unionByName, [
        *(part(table, column, F.col(column)) for table, column in PRIMARY_KEYS.items()),
        *(part(table, column, F.unix_date(column)) for table, column in UNIQUE_DATES),
        *(part(table, column, text_position(F.col(column)), F.col(column)) for table, column in UNIQUE_TEXTS),
    ])


def _place(loads: Sequence[str]) -> F.Column:
    """Where a row's load stands in the order of ``loads``."""
    return F.array_position(F.array(*[F.lit(load) for load in loads]), F.col("load"))


def _repeated(keys: DataFrame, loads: Sequence[str], sets: DataFrame, stored: dict[str, DataFrame]) -> DataFrame:
    """Per load, values of unique columns that a new row shares with another row of the same or an earlier load."""
    distinct = keys.where("position IS NOT NULL").groupBy("load", "key_set", "position", "value").agg((F.count(F.lit(1)) > 1).alias("twice"))
    if len(loads) > 1:
        first = F.min(_place(loads)).over(Window.partitionBy("key_set", "position", "value"))
        distinct = distinct.withColumn("twice", F.col("twice") | (first < _place(loads)))
    marked = mark_known(distinct, sets)
    maybe = marked.where("known AND NOT twice AND value IS NOT NULL")
    texts = reduce(DataFrame.unionByName, [
        stored[table].select(F.lit(f"{table}.{column}").alias("key_set"), F.col(column).alias("value")) for table, column in UNIQUE_TEXTS
    ])
    sure = marked.where("twice OR (known AND value IS NULL)")
    repeated = sure.unionByName(maybe.join(texts, ["key_set", "value"], "left_semi").select(*sure.columns))
    rules = keys.sparkSession.createDataFrame([(name, *rule) for name, rule in UNIQUE_RULES.items()], f"key_set string, {_RULE}")
    counts = repeated.groupBy("load", "key_set").agg(F.count(F.lit(1)).alias("violations"))
    return counts.join(F.broadcast(rules), "key_set").select("load", *FINDING_COLUMNS)


def _orphans(rows: dict[str, DataFrame], keys: DataFrame, loads: Sequence[str], sets: DataFrame) -> DataFrame:
    """Per load, new rows that refer to a parent which neither the star nor that load or an earlier one has."""
    references = reduce(DataFrame.unionByName, [
        rows[table].groupBy("load", F.col(column).cast("long").alias("position")).agg(F.count(F.lit(1)).alias("n")).select(
            "load", F.lit(table).alias("table_name"), F.lit("foreign_key").alias("rule"), F.lit(column).alias("column_names"),
            F.lit(f"{parent}.{parent_column}").alias("key_set"), "position", "n")
        for table, column, parent, parent_column in FOREIGN_KEYS
    ]).where("position IS NOT NULL")
    parents = keys.where(F.col("key_set").isin([f"{parent}.{column}" for _, _, parent, column in FOREIGN_KEYS])).groupBy("key_set", "position").agg(
        F.min(_place(loads)).alias("since"))
    missing = mark_known(references, sets).where("NOT known").join(parents, ["key_set", "position"], "left").where(
        F.col("since").isNull() | (F.col("since") > _place(loads)))
    return missing.groupBy("load", *FINDING_COLUMNS[:3]).agg(F.sum("n").alias("violations"))


def load_findings(rows: dict[str, DataFrame], loads: Sequence[str], stored: dict[str, DataFrame], stored_sets: DataFrame) -> DataFrame:
    """What each of the new ``loads``, added in this order, breaks in the ``stored`` star.

    ``rows`` are the new rows of the seven tables with their ``load``.
    Returns load, table_name, rule, column_names and violations, with a row for every rule.
    """
    keys, spark = _keys(rows), stored_sets.sparkSession
    counts = reduce(DataFrame.unionByName, [
        star_not_null(rows, ["load"]), _repeated(keys, loads, stored_sets, stored), _orphans(rows, keys, loads, stored_sets)])
    every = spark.createDataFrame([(load, *rule) for load in loads for rule in RULES], f"load string, {_RULE}")
    return every.join(counts, every.columns, "left").select("load", *FINDING_COLUMNS[:3], F.coalesce("violations", F.lit(0)).alias("violations"))


def check_load(draft: Draft, loads: Sequence[str] = ()) -> None:
    """Store the keys of the rows that ``draft`` adds to the star by its new ``loads``, and what each load breaks.

    Loads that were published without keys get theirs first.
    """
    loads = loads or [draft.label]
    every = draft.labels("fact_sales")
    keys = _keys({name: draft.read(name, every - draft.labels(KEYS), "load") for name in STAR_TABLES})
    draft.add_loads(KEYS, build_key_sets(keys, "load"), "load")
    before = every - set(loads)
    rows = {name: draft.read(name, set(loads), "load") for name in STAR_TABLES}
    stored = {name: draft.read(name, before) for name in STAR_TABLES}
    draft.add_loads(FINDINGS, load_findings(rows, loads, stored, draft.read(KEYS, before)), "load")


def publish_checked_batches(store: VersionedTables, staging: DataFrame, batches: DataFrame) -> None:
    """Publish the star of ``staging`` and every batch after it, each once and with its findings."""
    publish_batches(store, staging, batches, check_load)


def stored_findings(tables: Snapshot) -> DataFrame:
    """The findings of every load: batch_id (NULL for the first), table_name, rule, column_names, violations."""
    return tables.read(FINDINGS, with_label="label").select(loaded_by("label").alias("batch_id"), *FINDING_COLUMNS)
