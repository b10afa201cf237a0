"""Stored tables: creators, maps, the CCU series and the placement state."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ludex.functions.values import blank_to_null

# The storefront regions in the order the tracker scans them; the order decides
# which region a map is credited to when several list it.
REGIONS = ["NAE", "NAW", "NAC", "EU", "ME", "OCE", "BR", "ASIA"]


def table_path(folder: str, name: str) -> str:
    """Path of table ``name`` in ``folder``: ``name.parquet`` if present, else ``name``."""
    candidate = f"{folder.rstrip('/')}/{name}.parquet"
    if "://" in folder or os.path.exists(candidate):
        return candidate
    return f"{folder.rstrip('/')}/{name}"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one stored or landed table from ``folder``."""
    return spark.read.parquet(table_path(folder, name))


def scan_creators(creators: DataFrame) -> DataFrame:
    """Creator roster: id is ``account_id`` unless blank, else ``id``; name falls back to that id.

    Text is kept exactly; nothing is trimmed.
    """
    creator_id = F.coalesce(blank_to_null(F.col("account_id")), F.col("id"))
    return creators.select(
        creator_id.alias("creator_id"),
        F.coalesce(blank_to_null(F.col("display_name")), creator_id).alias("display_name"),
    )


def scan_monthly_readings(spark: SparkSession, path: str, months=None) -> DataFrame:
    """CCU readings of the given ``yyyy-MM`` months; all months when ``months`` is None.

    On a month-partitioned table the filter prunes partitions; on a flat file it is
    pushed to the Parquet reader as a row-group filter.
    """
    readings = spark.read.parquet(path)
    if months is None:
        return readings
    return readings.where(F.col("month").isin(list(months)))


def scan_current_snapshot(spark: SparkSession, path: str) -> DataFrame:
    """Stored placement state, every row (no cap on its size)."""
    return spark.read.parquet(path).select(
        "id", "surface", "panel", "map_id", "region", F.col("position").cast("int").alias("position"), "last_updated"
    )
