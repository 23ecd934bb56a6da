"""Reading the rating tables from a folder of parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TRAIN = "train_ratings"
HOLDOUT = "holdout_ratings"
LINES = "rating_lines"
FEED = "rating_feed"
TWINS = "twin_labels"


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One parquet table of the folder; Catalyst prunes columns and pushes filters into the scan."""
    return spark.read.parquet(table_path(tables_dir, name))
