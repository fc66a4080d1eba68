"""Load comma-separated sales exports into typed staging rows.

An export file holds a header record and then one record per sale, with the
50 staging columns in order.  Quoting is standard CSV: a field holding a
comma, quote or newline is quoted and quotes inside are doubled.  An empty
unquoted field is NULL; ``""`` is an empty string.

Records are split into fields with one regular expression evaluated in the
JVM (``regexp_extract_all``); a record whose fields do not join back to the
exact record text is malformed and counts as having a wrong field count.
Values are converted with ``try_cast``/``try_to_date`` behind strict format
checks, so a bad value becomes a finding instead of a failed job.  A file
with any bad record loads no rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salesmart.schemas import STAGING_COLUMNS, STAGING_NAMES
from salesmart.session import checkpoint_root

# One CSV field: a quoted field (doubled quotes inside) or a run without
# commas and quotes, starting at the record start or right after a comma.
# Possessive quantifiers keep the JVM matcher from recursing per character.
FIELD_PATTERN = r'(?<![^,])("(?:[^"]++|"")*+"|[^,"]*+)'
INTEGER_PATTERN = r"^[+-]?[0-9]+\z"
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"
# Patterns end in \z: "$" would also match before a final line break.
# Accepted date layouts: ISO and US month/day/year.
DATE_FORMATS = (
    (r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z", "yyyy-MM-dd"),
    (r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}\z", "M/d/yyyy"),
)

FIELD_COUNT = len(STAGING_COLUMNS)
LINES_A_RECORD = 10_000


def file_path_name() -> Column:
    """The path of the file a row was read from, with spaces and other characters as they are on disk."""
    return F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))


def read_export_files(spark: SparkSession, paths: Sequence[str], most_lines: int = LINES_A_RECORD) -> DataFrame:
    """Raw records of CSV files: (file_name, record_no, record).

    A line starts a record unless a quote is still open before it; lines that
    belong together are joined again by newlines, and ``\\r\\n`` endings are
    accepted.  Files are read in blocks, many tasks to a large file: open
    quotes, lines and records are counted inside each block, then carried over
    from block to block.

    A record of more than ``most_lines`` lines comes from a stray quote, which
    can take in the rest of its file.  Its lines are never put together: the
    record is its first line alone, whose quote stays open, so it is malformed
    and only its own file is rejected.
    """
    text = F.regexp_replace("value", r"\r\z", "")
    lines = spark.read.text(list(paths), lineSep="\n").select(
        file_path_name().alias("file_name"), F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("line"), text.alias("text"),
        F.regexp_count("value", F.lit('"')).alias("quotes"))
    in_block = Window.partitionBy("file_name", "block").orderBy("line")
    lines = lines.withColumns({"odd": (F.sum("quotes").over(in_block) - F.col("quotes")) % 2, "row": F.row_number().over(in_block)})
    # One row per block of a file.
    earlier = Window.partitionBy("file_name").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    even, odd = F.col("odd") == 0, F.col("odd") == 1
    blocks = lines.groupBy("file_name", "block").agg(
        F.sum("quotes").alias("quotes"), F.count(F.lit(1)).alias("lines"), F.count_if(even).alias("even_lines"), F.count_if(odd).alias("odd_lines"),
        F.max(F.when(even, F.col("row"))).alias("last_even"), F.max(F.when(odd, F.col("row"))).alias("last_odd"))
    blocks = blocks.withColumns({
        "open": F.coalesce(F.sum("quotes").over(earlier), F.lit(0)) % 2, "lines_before": F.coalesce(F.sum("lines").over(earlier), F.lit(0))})
    closed = F.col("open") == 0
    starts = F.when(closed, F.col("even_lines")).otherwise(F.col("odd_lines"))
    last_start = F.col("lines_before") + F.when(closed, F.col("last_even")).otherwise(F.col("last_odd"))
    blocks = blocks.select("file_name", "block", "open", "lines_before", F.coalesce(F.sum(starts).over(earlier), F.lit(0)).alias("before"),
                           F.max(last_start).over(earlier).alias("open_since"))
    is_start, place = F.col("odd") == F.col("open"), F.col("lines_before") + F.col("row")
    begun = F.coalesce(F.max(F.when(is_start, place)).over(in_block), F.col("open_since"))
    numbered = lines.join(blocks, ["file_name", "block"]).withColumns({
        "record_no": F.col("before") + F.count_if(is_start).over(in_block), "further": place - begun}).where(F.col("further") <= most_lines)
    parts = F.sort_array(F.collect_list(F.struct("further", "text")))["text"]
    record = F.when(F.max("further") < most_lines, F.array_join(parts, "\n")).otherwise(parts[0])
    return numbered.groupBy("file_name", "record_no").agg(record.alias("record"))


def _unquote(raw: Column) -> Column:
    """Field text: quotes removed and doubled quotes undone; unquoted empty is NULL."""
    quoted = raw.startswith('"')
    body = F.regexp_replace(raw.substr(F.lit(2), F.length(raw) - 2), '""', '"')
    return F.when(quoted, body).when(raw == "", F.lit(None).cast("string")).otherwise(raw)


def _convert(value: Column, dtype: T.DataType) -> tuple[Column, str | None]:
    """(typed value, problem label) for one field; text never fails."""
    if isinstance(dtype, T.StringType):
        return value, None
    if isinstance(dtype, T.IntegerType):
        return F.when(value.rlike(INTEGER_PATTERN), value.try_cast("int")), "integer"
    if isinstance(dtype, T.DecimalType):
        # Further digits never decide how two places are rounded, but rounding them first could.
        digits = F.regexp_replace(value, r"(\.[0-9]{18})[0-9]+\z", "$1")
        exact = F.when(value.rlike(DECIMAL_PATTERN), digits.try_cast("decimal(38,18)"))
        return F.round(exact, 2).try_cast(dtype), "decimal"
    if isinstance(dtype, T.DateType):
        typed = F.lit(None).cast("date")
        for pattern, fmt in reversed(DATE_FORMATS):
            typed = F.when(value.rlike(pattern), F.try_to_date(value, fmt)).otherwise(typed)
        return typed, "date"
    raise TypeError(f"no conversion for {dtype}")


def parse_records(records: DataFrame) -> DataFrame:
    """Data records split and converted.

    Output: file_name, record_no, the 50 typed staging columns, ``field_count``
    (NULL when the quoting is malformed), ``errors`` (array of
    (column_name, raw_value, problem)) and ``bad`` (wrong field count or any
    error).  Header records, the lowest record_no of each file, are dropped.

    The work is staged in three projections (split, convert, collect
    findings) so each stays small enough for generated code.
    """
    # One small row per file finds the headers; records are parsed where they lie, however large a file is.
    headers = records.groupBy(F.col("file_name").alias("__file")).agg(F.min("record_no").alias("__first"))
    is_header = F.col("file_name").eqNullSafe(F.col("__file")) & (F.col("record_no") == F.col("__first"))
    data = records.where(F.col("record_no").isNotNull()).join(headers, is_header, "left_anti")
    fields = F.regexp_extract_all(F.col("record"), F.lit(FIELD_PATTERN), 1)
    split = data.select("file_name", "record_no", "record", fields.alias("__f"))
    well_formed = F.array_join("__f", ",") == F.col("record")
    split = split.select(
        "file_name", "record_no",
        F.when(well_formed, F.size("__f")).alias("field_count"),
        F.transform("__f", _unquote).alias("__v"),
    )
    shaped = F.coalesce(F.col("field_count") == FIELD_COUNT, F.lit(False))
    typed_cols, labels = [], {}
    for pos, (name, dtype) in enumerate(STAGING_COLUMNS):
        typed, label = _convert(F.get(F.col("__v"), pos), dtype)
        typed_cols.append(F.when(shaped, typed).alias(name))
        if label:
            labels[name] = (pos, label)
    converted = split.select("file_name", "record_no", "field_count", "__v", shaped.alias("__shaped"), *typed_cols)
    problems = [
        F.when(F.col("__shaped") & F.get(F.col("__v"), pos).isNotNull() & F.col(name).isNull(), F.struct(
            F.lit(name).alias("column_name"), F.get(F.col("__v"), pos).alias("raw_value"),
            F.lit(label).alias("problem")))
        for name, (pos, label) in labels.items()
    ]
    errors = F.filter(F.array(*problems), lambda e: e.isNotNull())
    out = converted.select("file_name", "record_no", "field_count", *STAGING_NAMES, errors.alias("errors"),
                           "__shaped")
    return out.withColumn("bad", ~F.col("__shaped") | (F.size("errors") > 0)).drop("__shaped")


def export_file_summary(records: DataFrame) -> DataFrame:
    """Per file: data records, bad records and whether the file loads."""
    files = records.groupBy("file_name").agg(F.count(F.lit(1)).alias("__records"))
    bad = parse_records(records).groupBy("file_name").agg(F.count_if("bad").alias("bad_records"))
    return (
        files.join(bad, "file_name", "left")
        .select(
            "file_name",
            (F.col("__records") - 1).cast("bigint").alias("data_records"),
            F.coalesce("bad_records", F.lit(0)).cast("bigint").alias("bad_records"),
        )
        .withColumn("loaded", F.col("bad_records") == 0)
    )


def export_value_errors(records: DataFrame) -> DataFrame:
    """Every unconvertible field, and every record with a wrong field count.

    Both come out of one list per record, so records are parsed once.
    """
    nothing = F.lit(None).cast("string")
    wrong_shape = F.array(F.struct(
        nothing.alias("column_name"), nothing.alias("raw_value"), F.lit("field_count").alias("problem")))
    # Given as an expression: from a plain array column Spark derives a filter that parses each record many times over.
    findings = F.when(F.col("field_count") == FIELD_COUNT, F.col("errors")).otherwise(wrong_shape)
    return parse_records(records).select("file_name", "record_no", F.inline(findings))


def load_export_files(records: DataFrame) -> DataFrame:
    """Typed staging rows of every file whose records are all valid.

    Rows keep ``file_name`` and ``record_no``; repeated records are kept.
    Parsed rows are stored once, since both the bad files and the rows to
    keep are read from them.
    """
    checkpoint_root(records.sparkSession)
    parsed = parse_records(records).select(*STAGING_NAMES, "file_name", "record_no", "bad").checkpoint()
    bad_files = parsed.where("bad").select(F.col("file_name").alias("__file")).distinct()
    return parsed.join(bad_files, F.col("file_name").eqNullSafe(F.col("__file")), "left_anti").drop("bad")


def reload_staging(records: DataFrame, target: str) -> DataFrame:
    """Empty and refill the staging table at ``target`` from export records.

    The table is replaced as a whole on every run.  Returns the rows as read
    back from ``target``.
    """
    load_export_files(records).write.mode("overwrite").parquet(target)
    return records.sparkSession.read.parquet(target)
