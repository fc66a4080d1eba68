"""Readers for the input tables stored as Parquet."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.schemas import POS_EVENT_COLUMNS, STAGING_COLUMNS


def _typed(df: DataFrame, columns) -> DataFrame:
    return df.select(*[F.col(name).cast(dtype).alias(name) for name, dtype in columns])


def read_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """The flat sales staging table, 50 typed columns in load order."""
    return _typed(spark.read.parquet(f"{data_dir}/pet_sales_flat.parquet"), STAGING_COLUMNS)


def read_export_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw CSV export records: (file_name, record_no, record)."""
    return spark.read.parquet(f"{data_dir}/sales_export_records.parquet").select(
        "file_name", F.col("record_no").cast("bigint").alias("record_no"), "record"
    )


def read_pos_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Point-of-sale events as a bounded table."""
    return _typed(spark.read.parquet(f"{data_dir}/pos_events.parquet"), POS_EVENT_COLUMNS)


def read_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staging rows of later export batches, with their batch_id."""
    return _typed(spark.read.parquet(f"{data_dir}/pet_sales_batches.parquet"), [("batch_id", "bigint"), *STAGING_COLUMNS])
