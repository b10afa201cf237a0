"""Exact deduplication against a persistent digest index.

The index is a table bucketed and sorted by SHA-256 digest, one row per distinct text
ever admitted.  A new batch is reduced to digests, anti-joined with the index by sort-merge
(the index side needs no shuffle), and its new digests are appended.

Defined cases: a null text counts as empty; texts are compared as they are, without
normalisation.  Of equal texts within a batch the row with the largest id stays (a null id is
smallest), and exactly one row stays even when rows repeat an id.  A text that the index
already holds keeps no row of the batch.  An empty batch gives no rows and leaves the index
as it was.  Other columns are ignored by :func:`dedup_batch` and kept by :func:`keep_new_texts`.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ludex.llm.frames import free_name
from ludex.plans.common import output_dir, write_and_read

EXACT_DEDUP_SQL = """
SELECT doc_id, max(doc_id) OVER w AS keep_id, count(*) OVER w AS group_size,
       doc_id = max(doc_id) OVER w AS kept, sha256(coalesce(text, '')) AS text_sha256
FROM documents WINDOW w AS (PARTITION BY coalesce(text, ''))
"""


def create_index(spark: SparkSession, table: str, id_type: str = "bigint", buckets: int | None = None) -> None:
    """Create an empty digest index unless the table exists; by default with a bucket per shuffle partition."""
    buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    spark.sql(f"CREATE TABLE IF NOT EXISTS {table} (digest BINARY, keep_id {id_type}) USING parquet "
              f"CLUSTERED BY (digest) SORTED BY (digest) INTO {buckets} BUCKETS")


def dedup_batch(spark: SparkSession, docs: DataFrame, table: str, id_col: str = "doc_id", text_col: str = "text",
                row_col: str | None = None) -> DataFrame:
    """Decide for every row of ``docs`` whether its text is new, and append new texts to the index.

    Returns one row per input row: id, keep_id (the row that stands for the text), group_size
    (rows of the batch with that text), kept, text_sha256 and row (``row_col``, or a number
    given here).  Only digests are shuffled, and equal ones are combined before the shuffle.
    """
    create_index(spark, table, docs.schema[id_col].dataType.simpleString())
    base = output_dir(spark, "exact_dedup")
    digests = write_and_read(spark, docs.select(
        F.col(id_col).alias("id"), F.unhex(F.sha2(F.coalesce(F.col(text_col), F.lit("")), 256)).alias("digest"),
        (F.col(row_col) if row_col else F.monotonically_increasing_id()).alias("row")), f"{base}/digests")
    groups = digests.groupBy("digest").agg(F.max(F.struct("id", "row")).alias("best"), F.count("*").alias("group_size"))
    known = spark.table(table).withColumnsRenamed({"digest": "known_digest", "keep_id": "known_id"})
    # One row per distinct text, written before the index grows, so that it says what was new.
    found = write_and_read(spark, groups.join(known.hint("merge"), F.col("digest") == F.col("known_digest"), "left").select(
        "digest", "best", "group_size", F.col("known_digest").isNull().alias("new"), "known_id"), f"{base}/found")
    fresh = found.join(spark.table(table).hint("merge"), "digest", "left_anti").select("digest", F.col("best.id").alias("keep_id"))
    buckets = int(spark.sql(f"DESCRIBE EXTENDED {table}").where("col_name = 'Num Buckets'").first()["data_type"])
    (fresh.repartition(buckets, "digest").write.mode("append").format("parquet")
     .bucketBy(buckets, "digest").sortBy("digest").saveAsTable(table))
    return digests.join(found, "digest").select(
        "id", F.when(F.col("new"), F.col("best.id")).otherwise(F.col("known_id")).alias("keep_id"), "group_size",
        (F.col("new") & (F.col("row") == F.col("best.row"))).alias("kept"), F.lower(F.hex("digest")).alias("text_sha256"), "row")


def keep_new_texts(spark: SparkSession, docs: DataFrame, table: str, id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that :func:`dedup_batch` keeps, with all their columns."""
    row = free_name(docs, "row")
    numbered = write_and_read(spark, docs.withColumn(row, F.monotonically_increasing_id()), output_dir(spark, "exact_dedup_rows"))
    kept = dedup_batch(spark, numbered, table, id_col, text_col, row).where("kept").select(F.col("row").alias(row))
    return numbered.join(kept, row, "left_semi").select(*docs.columns)


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Group all documents with identical texts, through an index started for this run."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    decided = dedup_batch(spark, docs, f"text_digests_{uuid.uuid4().hex}")
    return decided.select(F.col("id").alias("doc_id"), "keep_id", "group_size", "kept", "text_sha256")
