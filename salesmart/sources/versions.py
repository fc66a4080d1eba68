"""Tables that are published together, one whole version after another.

A version is a set of folders for each table.  New rows go to new folders, and
a version is published by writing which folders it adds to the version before
and which it leaves out, one row in one file: readers see all of it or none.
So the lists grow with the folders, however many versions there are.  Folders
are never changed afterwards, so every published version stays readable, and
what a stopped run left behind belongs to no version.

Each folder carries a label that says which load its rows came from.  One
writer at a time may publish; any number may read.

    root/tables/<table>/origin=<label>.<random>/*.parquet
    root/versions/*.parquet     (version, label, added, dropped, schemas)
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from salesmart.sources.storage import clustered_write

_FOLDERS = "map<string, array<string>>"
_MANIFEST = f"version int, label string, added {_FOLDERS}, dropped {_FOLDERS}, schemas map<string, string>"
_STORED = f"{_MANIFEST}, folders {_FOLDERS}"  # stores may begin with versions that list all their folders
_ORIGIN = "origin"


class Snapshot:
    """The tables of one version."""

    def __init__(self, spark: SparkSession, root: str, folders: dict[str, list[str]], schemas: dict[str, str]):
        self.spark, self.root, self.schemas = spark, root, dict(schemas)
        self.folders = {table: list(each) for table, each in folders.items()}

    def labels(self, table: str) -> set[str]:
        """The loads that rows of ``table`` came from."""
        return {_label(folder) for folder in self.folders.get(table, [])}

    def read(self, table: str, labels: set[str] | None = None, with_label: str | None = None) -> DataFrame:
        """A table, or only its rows from some loads; ``with_label`` names a column for each row's load."""
        wanted = [f for f in self.folders[table] if labels is None or _label(f) in labels]
        schema = StructType.fromJson(json.loads(self.schemas[table])).add(_ORIGIN, "string")
        if wanted:
            paths = [f"{self.root}/tables/{table}/{folder}" for folder in wanted]
            rows = self.spark.read.schema(schema).option("basePath", f"{self.root}/tables/{table}").parquet(*paths)
        else:
            rows = self.spark.createDataFrame([], schema)
        if with_label:
            rows = rows.withColumn(with_label, F.substring_index(_ORIGIN, ".", 1))
        return rows.drop(_ORIGIN)


class Draft(Snapshot):
    """A version in the making; it can be read like any other, but only by its writer."""

    def __init__(self, spark: SparkSession, root: str, folders: dict[str, list[str]], schemas: dict[str, str], version: int, label: str):
        super().__init__(spark, root, folders, schemas)
        self.version, self.label = version, label
        self._before = Snapshot(spark, root, folders, schemas)

    def add(self, table: str, rows: DataFrame, label: str | None = None, cluster_by: Sequence[str] = ()) -> None:
        """Store more rows of ``table``, laid out for lookups by ``cluster_by`` if given."""
        folder = f"{_ORIGIN}={label or self.label}.x{uuid.uuid4().hex}"  # the x keeps it from looking like a number
        path = f"{self.root}/tables/{table}/{folder}"
        if cluster_by:
            clustered_write(rows, path, cluster_by)
        else:
            rows.write.parquet(path)
        self.folders.setdefault(table, []).append(folder)
        self.schemas[table] = rows.schema.json()

    def add_loads(self, table: str, rows: DataFrame, load: str, cluster_by: Sequence[str] = ()) -> None:
        """Store more rows of ``table`` from several loads in one go; column ``load`` holds the label of each row's."""
        suffix = f".x{uuid.uuid4().hex}"
        origin = F.concat(F.coalesce(F.col(load).cast("string"), F.lit("")), F.lit(suffix))
        path = f"{self.root}/tables/{table}"
        stored = rows.drop(load)
        clustered_write(rows.select(*stored.columns, origin.alias(_ORIGIN)), path, [_ORIGIN, *cluster_by], "append", partition_by=_ORIGIN)
        self.schemas[table] = stored.schema.json()
        try:
            found = self.spark.read.schema(stored.schema.add(_ORIGIN, "string")).option("basePath", path).parquet(f"{path}/{_ORIGIN}=*{suffix}")
            origins = sorted(r[0] for r in found.select(_ORIGIN).distinct().collect())
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            origins = []  # no load had any rows
        self.folders.setdefault(table, []).extend(f"{_ORIGIN}={name}" for name in origins)

    def drop(self, table: str, label: str | None = None) -> None:
        """Leave out the rows of ``table`` that came from one load, or all."""
        self.folders[table] = [f for f in self.folders.get(table, []) if label is not None and _label(f) != label]

    def publish(self, loads: Sequence[str] = ()) -> None:
        """Make this the version that readers see.

        A draft of several new ``loads`` becomes one version after each of
        them, in the given order; readers see these versions all at once.
        """
        loads = loads or [self.label]
        place = {label: i for i, label in enumerate(loads)}
        added: list[dict[str, list[str]]] = [{} for _ in loads]
        dropped = {}
        for table, folders in self.folders.items():
            before = set(self._before.folders.get(table, []))
            if not folders:
                added[0][table] = []  # a table without rows is a table, too
            for folder in folders:
                if folder not in before:
                    added[place.get(_label(folder), 0)].setdefault(table, []).append(folder)
            dropped[table] = sorted(before.difference(folders))
        schemas = {table: schema for table, schema in self.schemas.items() if self._before.schemas.get(table) != schema}
        rows = [(self.version + i, label, added[i], {} if i else dropped, {} if i else schemas) for i, label in enumerate(loads)]
        self.spark.createDataFrame(rows, _MANIFEST).coalesce(1).write.mode("append").parquet(f"{self.root}/versions")


def _label(folder: str) -> str:
    return folder.removeprefix(f"{_ORIGIN}=").split(".")[0]


def _put_together(manifests: Iterable[Row]) -> tuple[dict[str, list[str]], dict[str, str]]:
    """The folders and schemas of the last of these versions, which are all up to it, oldest first."""
    tables: dict[str, dict[str, None]] = {}
    schemas: dict[str, str] = {}
    for row in manifests:
        if row.folders is not None:
            tables = {table: dict.fromkeys(folders) for table, folders in row.folders.items()}
        for table, folders in (row.dropped or {}).items():
            for folder in folders:
                del tables[table][folder]
        for table, folders in (row.added or {}).items():
            tables.setdefault(table, {}).update(dict.fromkeys(folders))
        schemas |= row.schemas
    return {table: list(folders) for table, folders in tables.items()}, schemas


class VersionedTables:
    """All versions of the tables below ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")

    def _manifests(self) -> DataFrame | None:
        try:
            return self.spark.read.schema(_STORED).parquet(f"{self.root}/versions")
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return None

    def labels(self) -> list[str]:
        """The label of every version, oldest first."""
        manifests = self._manifests()
        return [] if manifests is None else [r.label for r in manifests.select("version", "label").orderBy("version").collect()]

    def snapshot(self, version: int | None = None) -> Snapshot:
        """The given version, or the latest."""
        manifests = self._manifests()
        if manifests is None:
            raise ValueError(f"nothing is published below {self.root}")
        rows = (manifests if version is None else manifests.where(F.col("version") <= version)).orderBy("version").collect()
        if version is not None and (not rows or rows[-1].version != version):
            raise ValueError(f"there is no version {version} below {self.root}")
        return Snapshot(self.spark, self.root, *_put_together(rows))

    def draft(self, label: str) -> Draft | None:
        """A new version that starts from the latest, or None if one with this label was published before."""
        if not label or set(label) & set("./=% "):
            raise ValueError(f"a label must not be empty or hold any of './=% ': {label!r}")
        labels = self.labels()
        if label in labels:
            return None
        latest = self.snapshot() if labels else Snapshot(self.spark, self.root, {}, {})
        return Draft(self.spark, self.root, latest.folders, latest.schemas, len(labels), label)
