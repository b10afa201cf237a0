"""Small hand-built tables in the layout of the landed and stored tables."""

from __future__ import annotations

import datetime as dt
import json
import os
import tempfile

from pyspark.sql import DataFrame, SparkSession

ENVELOPE = (
    "seq BIGINT, cycle_ts TIMESTAMP, status INT, creator_id STRING, map_id STRING, link_type STRING, "
    "surface STRING, surface_ord INT, panel STRING, region STRING, page INT, body STRING"
)
PLACEMENTS = "id STRING, surface STRING, panel STRING, map_id STRING, region STRING, position INT, last_updated TIMESTAMP"
REGIONS = ["NAE", "NAW", "NAC", "EU", "ME", "OCE", "BR", "ASIA"]


def ts(text: str) -> dt.datetime:
    """UTC timestamp from ``YYYY-MM-DD HH:MM[:SS]`` text."""
    fmt = "%Y-%m-%d %H:%M:%S" if text.count(":") == 2 else "%Y-%m-%d %H:%M"
    return dt.datetime.strptime(text, fmt).replace(tzinfo=dt.timezone.utc)


class Responses:
    """Builder of landed response rows sharing one envelope, numbered in landing order."""

    def __init__(self):
        self.rows = []

    def add(self, cycle: str, status: int = 200, body=None, **request) -> "Responses":
        text = body if body is None or isinstance(body, str) else json.dumps(body)
        row = {"seq": len(self.rows) + 1, "cycle_ts": ts(cycle), "status": status, "body": text}
        for name in ("creator_id", "map_id", "link_type", "surface", "surface_ord", "panel", "region", "page"):
            row[name] = request.get(name)
        self.rows.append(row)
        return self

    def frame(self, spark: SparkSession) -> DataFrame:
        return spark.createDataFrame(self.rows, ENVELOPE)


def folder_of(spark: SparkSession, **tables: DataFrame) -> str:
    """Write each table as ``<name>.parquet`` into a new folder and return it."""
    root = tempfile.mkdtemp(prefix="ludex-tables-")
    for name, df in tables.items():
        df.coalesce(1).write.parquet(os.path.join(root, f"{name}.parquet"))
    return root


def duck_of(folder: str):
    """DuckDB connection with a view per table file in ``folder``."""
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in os.listdir(folder):
        if name.endswith(".parquet"):
            con.execute(f"CREATE VIEW {name[:-8]} AS SELECT * FROM read_parquet('{folder}/{name}/*.parquet')")
    return con


def like(spark: SparkSession, template: DataFrame, rows: list[dict]) -> DataFrame:
    """Rows (dicts, nested dicts for structs, missing fields NULL) in the schema of ``template``."""
    names = template.schema.fieldNames()
    return spark.createDataFrame([{n: r.get(n) for n in names} for r in rows], template.schema)
