"""Size-bounded shards by extendible hashing.

Rows are hashed, and a directory maps hash prefixes to shards.  It starts as one shard for everything;
a shard that is over the byte limit splits on one more bit, others stay as they are, until all fit.
The splits are worked out on sums per prefix, not on the rows: one pass gives the sizes of all prefixes
down to some depth, and only prefixes that are still too large are read again and refined.

Every row has a hash of its own, taken from its place and not its content, so repeated rows and repeated keys split like any others.

Defined cases: a row over the limit gets a shard for itself; null sizes count as 0; an empty table gives
no shards; a single shard has the name "" (no bits).
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ludex.llm.frames import free_name
from ludex.plans.common import output_dir, write_and_read

SHARD_BYTES = 64 << 20
SPARE_BITS = 4  # depth of one pass beyond what evenly filled shards would need


def assign_shards(spark: SparkSession, rows: DataFrame, size: Column, limit: int = SHARD_BYTES, place: Column | None = None) -> DataFrame:
    """``rows`` with a struct ``shard``: name (its hash prefix in binary digits), bytes and rows.

    ``place`` tells rows apart and is the same whenever ``rows`` is read, like the file and number of a stored
    row.  Without it, rows are stored once with a number of their own.
    """
    name = free_name(rows, "shard")
    number = F.monotonically_increasing_id() if place is None else place
    hashed = rows.select(F.struct(*rows.columns).alias("own"), F.coalesce(size.cast("long"), F.lit(0)).alias("weight"),
                         F.shiftrightunsigned(F.xxhash64(number), 4).alias("bits"))
    if place is None:
        hashed = write_and_read(spark, hashed, output_dir(spark, "sharding"))
    total = hashed.agg(F.sum("weight")).first()[0] or 0
    top, depth, rest, placed = 0, min(60, SPARE_BITS + max(0, math.ceil(math.log2(max(total, 1) / limit)))), hashed, []
    while True:
        cells = rest.groupBy(F.shiftright("bits", 60 - depth).alias("cell")).agg(F.sum("weight").alias("bytes"), F.count("*").alias("rows"))
        above = cells.select("cell", "bytes", "rows", F.explode(F.sequence(F.lit(top), F.lit(depth))).alias("depth")).withColumn(
            "prefix", F.expr(f"shiftright(cell, {depth} - depth)"))
        fits = above.groupBy("depth", "prefix").agg(F.sum("bytes").alias("bytes"), F.sum("rows").alias("rows")).where(
            (F.col("bytes") <= limit) | (F.col("rows") == 1) | (F.col("depth") == 60))
        found = above.select("cell", "depth", "prefix").join(fits, ["depth", "prefix"]).groupBy("cell").agg(
            F.min(F.struct("depth", "prefix", "bytes", "rows")).alias("found"))
        directory = write_and_read(spark, cells.select("cell").join(found, "cell", "left"), output_dir(spark, "shard_directory"))
        cell = F.shiftright("bits", 60 - depth) == F.col("cell")
        label = F.expr("CASE WHEN found.depth = 0 THEN '' ELSE lpad(bin(found.prefix), found.depth, '0') END")
        placed.append(rest.join(directory.where("found IS NOT NULL"), cell).select(
            "own.*", F.struct(label.alias("name"), F.col("found.bytes").alias("bytes"), F.col("found.rows").alias("rows")).alias(name)))
        if directory.where("found IS NULL").isEmpty():
            break
        rest = rest.join(directory.where("found IS NULL"), cell, "left_semi")
        top, depth = depth + 1, min(60, depth + SPARE_BITS)
    result = placed[0]
    for more in placed[1:]:
        result = result.unionByName(more)
    return result


def write_shards(spark: SparkSession, sharded: DataFrame, path: str, shard_col: str = "shard") -> DataFrame:
    """Write every shard as a folder of its own with one file; return the rows read back, with ``shard_col`` as the shard's name.

    There are as many writing tasks as shards, so each task writes about one, whatever the size of the table.
    """
    part = free_name(sharded, "part")
    named = sharded.withColumn(part, F.concat(F.lit("s"), F.col(shard_col)["name"])).drop(shard_col)
    shards = max(1, named.select(part).distinct().count())
    stored = write_and_read(spark, named.repartition(shards, part), path, partition_by=[part], mode="errorifexists")
    return stored.withColumn(shard_col, F.substring(part, 2, 60)).drop(part)


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents in shards; return the shard of every stored document, with the shard's size."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    place = F.struct("_metadata.file_path", "_metadata.row_index")
    sharded = assign_shards(spark, docs, F.octet_length("text"), place=place)
    stored = write_shards(spark, sharded, output_dir(spark, "document_shards"), sharded.columns[-1])
    rows = stored.select("doc_id", F.octet_length("text").alias("n_bytes"), F.col(sharded.columns[-1]).alias("shard"))
    sizes = rows.groupBy("shard").agg(F.coalesce(F.sum(F.col("n_bytes").cast("long")), F.lit(0)).alias("shard_bytes"), F.count("*").alias("shard_rows"))
    return rows.join(sizes, "shard").select("doc_id", "n_bytes", "shard", "shard_bytes", "shard_rows")
