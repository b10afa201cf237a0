"""CCU snapshot stream: landed creator pages to the month-partitioned readings table.

Pages of one chain may land in different micro-batches (responses arrive up to
90 minutes late) and some land twice.  Each batch stores its responses, rebuilds
the chains it touched from every stored response of those chains, and appends
only readings whose (creator_id, map_id, timestamp) key is not stored yet.
Chains only grow as pages land and the lowest seq always wins, so readings that
were written never change and the final table equals the batch job's.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ludex.functions.timegrid import MICROS_PER_MINUTE
from ludex.operators.timeseries import READING_COLUMNS, snapshot_readings
from ludex.sources.responses import creator_page_chains
from ludex.streaming.common import landed_stream, read_batch_rows, read_slots, store_batch_by_slot, write_batch_rows

KEY = ["creator_id", "map_id", "timestamp"]


def ccu_batch(spark: SparkSession, out: str):
    """``foreachBatch`` function writing under ``out``: ``responses/`` and ``readings/``.

    Stored responses are partitioned by day and stored readings by
    month, so a batch reads back only the slots it touched, however long the stream
    has run.  The slot list is small: responses land at most a few slots late.
    """

    def run(batch: DataFrame, batch_id: int) -> None:
        stored_rows = store_batch_by_slot(spark, batch.dropDuplicates(["seq"]), f"{out}/responses", batch_id)
        if stored_rows is None:
            return
        mine, slots = stored_rows
        touched = mine.select("cycle_ts", "creator_id").distinct()
        seen = read_slots(spark, f"{out}/responses", slots, batch_id)
        chains = creator_page_chains(seen.join(touched, ["cycle_ts", "creator_id"], "left_semi"))
        readings = snapshot_readings(chains).select(*READING_COLUMNS)
        stored = read_batch_rows(spark, f"{out}/readings", batch_id - 1)
        if stored is not None:
            times = [dt.datetime(1970, 1, 1) + dt.timedelta(minutes=m) for m in slots]
            months = sorted({t.strftime("%Y-%m") for t in times})
            stamps = F.timestamp_micros(F.col("_m") * F.lit(MICROS_PER_MINUTE))
            slot_times = spark.createDataFrame([(m,) for m in slots], "_m bigint").select(stamps.alias("timestamp"))
            recent = (stored.where(F.col("month").isin(months))
                      .join(F.broadcast(slot_times), "timestamp", "left_semi").select(*KEY))
            readings = readings.join(recent, KEY, "left_anti")
        write_batch_rows(spark, readings, f"{out}/readings", batch_id, partition_by=["month"])

    return run


def start_ccu_snapshot_stream(spark: SparkSession, landing: str, out: str, checkpoint: str,
                              max_files_per_trigger: int | None = None, late: str = "2 hours"):
    """Start the stream over ``landing``; repeated responses are dropped within ``late``.

    Runs with ``availableNow``: processes what has landed and stops; start it again to
    pick up newer files from the checkpoint.
    """
    stream = (
        landed_stream(spark, landing, max_files_per_trigger)
        .withWatermark("cycle_ts", late)
        .dropDuplicatesWithinWatermark(["seq"])
    )
    return (stream.writeStream.foreachBatch(ccu_batch(spark, out)).option("checkpointLocation", checkpoint)
            .trigger(availableNow=True).start())


def read_stream_readings(spark: SparkSession, out: str) -> DataFrame:
    """The readings written by the stream so far."""
    return spark.read.parquet(f"{out}/readings").select(*READING_COLUMNS)
