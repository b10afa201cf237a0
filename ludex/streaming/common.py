"""Landed-response streams and batch-keyed storage shared by the streaming jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from ludex.functions.timegrid import MICROS_PER_MINUTE, floor_to_minutes

MINUTES_PER_DAY = 1440

# Envelope shared by every landed response table.
ENVELOPE_SCHEMA = (
    "seq BIGINT, cycle_ts TIMESTAMP, status INT, creator_id STRING, map_id STRING, link_type STRING, "
    "surface STRING, surface_ord INT, panel STRING, region STRING, page INT, body STRING"
)


def landed_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None,
                  observe_as: str = "landed") -> DataFrame:
    """Stream of landed response files (Parquet) arriving under ``path``.

    Each micro-batch reports, as observed metrics named ``observe_as`` in the query's
    progress, how many responses landed and how many of them failed (status not 200).
    """
    reader = spark.readStream.schema(ENVELOPE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path).observe(
        observe_as, F.count(F.lit(1)).alias("responses"), F.count_if(F.col("status") != 200).alias("failed"))


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def latest_version(spark: SparkSession, root: str, before: int) -> str | None:
    """Path of the newest committed ``v=<n>`` folder under ``root`` with ``n < before``."""
    fs, p = _fs(spark, root)
    if not fs.exists(p):
        return None
    best = None
    for status in fs.listStatus(p):
        name = status.getPath().getName()
        if not name.startswith("v="):
            continue
        n = int(name[2:])
        if n < before and fs.exists(status.getPath().suffix("/_SUCCESS")) and (best is None or n > best):
            best = n
    return None if best is None else f"{root}/v={best}"


def read_latest(spark: SparkSession, root: str, before: int, fallback: DataFrame | None = None) -> DataFrame | None:
    """The newest committed version of a table before batch ``before``, else ``fallback``."""
    path = latest_version(spark, root, before)
    return spark.read.parquet(path) if path else fallback


def write_version(df: DataFrame, root: str, batch_id: int) -> str:
    """Write a full table version for one batch (a rerun of the batch overwrites it)."""
    path = f"{root}/v={batch_id}"
    df.write.mode("overwrite").parquet(path)
    return path


def write_batch_rows(spark: SparkSession, df: DataFrame, root: str, batch_id: int, partition_by=()) -> None:
    """Append-log write keyed by batch id: replaces only this batch's partitions."""
    (df.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_by, "batch_id").parquet(root))


def read_batch_rows(spark: SparkSession, root: str, up_to: int | None = None) -> DataFrame | None:
    """Rows of an append log written by batches ``<= up_to`` (all batches when None)."""
    if not exists(spark, root):
        return None
    try:
        df = spark.read.parquet(root)
    except AnalysisException as e:
        if "UNABLE_TO_INFER_SCHEMA" in str(e):
            return None  # only empty batches so far: no data files yet
        raise
    return df if up_to is None else df.where(F.col("batch_id") <= up_to)


def store_batch(spark: SparkSession, responses: DataFrame, root: str, batch_id: int) -> DataFrame | None:
    """Store a micro-batch in a folder of its own and read it back; None for an empty one.

    Later steps start from the stored rows, so they don't rerun the streaming plan.
    """
    mine = spark.read.schema(responses.schema).parquet(write_version(responses, root, batch_id))
    return None if mine.isEmpty() else mine


def read_slots(spark: SparkSession, root: str, slots: list[int], up_to: int) -> DataFrame:
    """Responses of ``slots`` stored by batches ``<= up_to``; the folders of other days are not even listed."""
    days = sorted({slot // MINUTES_PER_DAY for slot in slots})
    rows = spark.read.option("basePath", root).parquet(*[f"{root}/day={day}" for day in days])
    return rows.where(F.col("slot_min").isin(slots) & (F.col("batch_id") <= up_to)).drop("batch_id", "slot_min", "day")


def store_batch_by_slot(spark: SparkSession, responses: DataFrame, root: str, batch_id: int, minutes: int = 10):
    """Store a micro-batch of responses, also partitioned by UTC day under ``root`` for :func:`read_slots`.

    A folder per slot would leave a long backlog in thousands of tiny files, each opened by every later step.
    Returns ``(rows, slots)``: this batch's stored rows and its slots as epoch minutes, or None for a
    batch without a slot.  The slot list is small: responses land at most a few slots late.
    """
    slot_min = (F.unix_micros(floor_to_minutes("cycle_ts", minutes)) / F.lit(MICROS_PER_MINUTE)).cast("bigint")
    mine = store_batch(spark, responses.withColumn("slot_min", slot_min).where("slot_min IS NOT NULL"), f"{root}_by_batch", batch_id)
    if mine is None:
        return None
    day = F.floor(F.col("slot_min") / MINUTES_PER_DAY)
    write_batch_rows(spark, mine.withColumn("day", day), root, batch_id, partition_by=["day"])
    return mine.drop("slot_min"), [r[0] for r in mine.select("slot_min").distinct().collect()]
