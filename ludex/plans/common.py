"""Parameters and output locations shared by the jobs."""

from __future__ import annotations

import tempfile
import uuid
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ludex.functions.timegrid import utc_timestamp

# Close of the landed window the jobs replay; pass the run time of your own window.
DEFAULT_AS_OF = "2026-01-04T00:00:00Z"
# Last complete CCU slot before DEFAULT_AS_OF, the "as of" of the rolling metrics.
DEFAULT_METRICS_AS_OF = "2026-01-03T23:50:00Z"


def as_of_column(as_of: str):
    """Timestamp literal of an ISO-8601 ``as_of`` with an explicit zone."""
    return utc_timestamp(as_of)


def shared_root(spark: SparkSession) -> str:
    """Shared folder for job outputs: the session's checkpoint folder.

    The folder named by ``spark.checkpoint.dir`` (or set on the SparkContext) is
    used as given.  Only a local-mode session without one gets a fresh folder of its
    own, which is then registered as its checkpoint folder.
    """
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        current = sc._jsc.sc().getCheckpointDir()
        configured = current.get() if current.isDefined() else None
    if configured:
        return configured.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    root = tempfile.mkdtemp(prefix="ludex-")
    sc.setCheckpointDir(root)
    return root


def output_dir(spark: SparkSession, name: str) -> str:
    """A new folder under the shared root for one run of job output ``name``."""
    return f"{shared_root(spark)}/ludex/{name}/{uuid.uuid4().hex}"


def write_and_read(spark: SparkSession, df: DataFrame, path: str, partition_by=None, mode: str = "overwrite",
                   written_partitions_only: bool = False) -> DataFrame:
    """Write ``df`` as Parquet and return the table read back from storage.

    With ``written_partitions_only`` an overwrite replaces only the partitions the
    data writes (dynamic partition overwrite), so replaying a cycle or a month
    leaves the others in place.
    """
    writer = df.write.mode(mode)
    if written_partitions_only:
        writer = writer.option("partitionOverwriteMode", "dynamic")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    # The written schema is given, so an empty partitioned table (no data files) reads back empty.
    return spark.read.schema(df.schema).parquet(path).select(*df.columns)


@contextmanager
def open_partitions(df: DataFrame, most: int = 16):
    """Writes of ``df`` inside this block keep a file open per partition instead of sorting all rows by partition.

    For tables with a few partitions, such as months.  A task that meets more than ``most`` of them sorts
    the rest of its rows.  A setting of the session's own stays.
    """
    conf, name = df.sparkSession.conf, "spark.sql.maxConcurrentOutputFileWriters"
    before = conf.get(name)
    if int(before) == 0:
        conf.set(name, str(most))
    try:
        yield
    finally:
        conf.set(name, before)


def append_log(spark: SparkSession, rows: DataFrame, path: str, time_col: str = "timestamp",
               minutes: int = 10) -> DataFrame:
    """Append log rows that are not stored yet, partitioned by the slot of ``time_col``; return the whole log.

    A row counts as stored when its slot holds an equal one, so a replay adds nothing
    and several runs can add to the same slot.  Only the stored slots between the batch's
    first and last are read; the batch is staged for that, so it is computed once.
    """
    from ludex.functions.timegrid import floor_to_minutes

    batch = rows.withColumn("cycle", floor_to_minutes(time_col, minutes))
    schema = batch.schema
    if path_exists(spark, path):
        batch = stage(spark, batch, output_dir(spark, "log_batch"), "rows")
        key = F.xxhash64(*rows.columns).alias("row_hash")
        stored = touched_slots(spark.read.schema(schema).parquet(path), batch).select("cycle", key)
        batch = batch.select("*", key).join(stored, ["cycle", "row_hash"], "left_anti").select(*schema.names)
    # Rebalancing gathers small cycles and splits large ones.
    batch.hint("rebalance", "cycle").write.mode("append").partitionBy("cycle").parquet(path)
    return spark.read.schema(schema).parquet(path).select(*rows.columns)


def touched_slots(log: DataFrame, batch: DataFrame) -> DataFrame:
    """The part of a log partitioned by ``cycle`` that lies between the first and last cycle of ``batch``."""
    first, last = batch.agg(F.unix_micros(F.min("cycle")), F.unix_micros(F.max("cycle"))).first()
    begin, end = (F.timestamp_micros(F.lit(t).cast("bigint")) for t in (first, last))
    return log.where(F.col("cycle").between(begin, end))


def stage(spark: SparkSession, df: DataFrame, base: str, name: str) -> DataFrame:
    """Write an intermediate table under ``base/staging`` and return it read back.

    Later steps of a job then start from stored files instead of recomputing the
    lineage, and a lost executor costs at most the step being written.
    """
    return write_and_read(spark, df, f"{base}/staging/{name}")


def store_placeholders(spark: SparkSession, name: str, current: DataFrame, placeholders: DataFrame, insert,
                       base: str) -> DataFrame:
    """Write ``placeholders`` and the next version of table ``name`` with them inserted; return the placeholders.

    ``insert(current, placeholders)`` adds only keys not stored yet, so a run over the written table adds nothing.
    """
    stored = write_and_read(spark, placeholders, f"{base}/{name.rstrip('s')}_placeholders")
    write_and_read(spark, insert(current, stored), f"{base}/{name}")
    return stored


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists on its file system (local, HDFS or object store)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))
