"""Benchmark decontamination: find and remove benchmark passages in training texts.

Benchmark items are cut into windows of ten consecutive words (a shorter item is one window).
The windows form a broadcast hash table; every window of every document is hashed and looked
up in it, and each hit is verified word by word.  Everything runs as DataFrame functions.

Words are runs of ASCII digits, ASCII letters (lower-cased) and non-ASCII characters.

Defined cases: a null or empty text has no words and is clean; an item without words matches
nothing; repeated items count once per item id, repeated documents each get their own row; an
item without an id can still mark words, but isn't counted; empty tables give clean or no rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ludex.llm.frames import free_name

WINDOW = 10
#: Largest set of benchmark windows, in bytes of text, that is sent to every executor at once.
BROADCAST_BYTES = 64 << 20
_NOT_WORD = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words_of(text: Column) -> Column:
    """Array of the words of a text; null and wordless texts give an empty array."""
    lowered = F.translate(F.coalesce(text, F.lit("")), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.array_remove(F.split(lowered, _NOT_WORD), "")


def item_windows(benchmark: DataFrame, size: int = WINDOW, id_col: str = "item_id", text_col: str = "text") -> DataFrame:
    """Distinct windows of the items: length, key (hash), words, and the ids of the items that hold them."""
    items = benchmark.select(F.col(id_col).alias("item"), words_of(F.col(text_col)).alias("w")).where(F.size("w") > 0)
    length = F.least(F.size("w"), F.lit(size))
    cut = items.select("item", length.alias("length"), F.explode(F.transform(
        F.sequence(F.lit(1), F.size("w") - length + 1), lambda i: F.slice("w", i, length))).alias("words"))
    return cut.groupBy("length", "words").agg(F.collect_set("item").alias("items")).withColumn("key", F.xxhash64("words"))


def _covered(hits: Column) -> Column:
    """Number of positions inside any of the spans (at, length), which may overlap."""
    start = F.struct(F.lit(0).alias("end"), F.lit(0).cast("long").alias("n"))

    def add(acc, hit):
        end = F.greatest(acc["end"], hit["at"] + hit["length"])
        return F.struct(end.alias("end"), (acc["n"] + end - F.greatest(acc["end"], hit["at"])).alias("n"))

    return F.aggregate(F.array_sort(hits), start, add, lambda acc: acc["n"])


def find_contamination(docs: DataFrame, benchmark: DataFrame, size: int = WINDOW, text_col: str = "text",
                       broadcast_bytes: int = BROADCAST_BYTES) -> DataFrame:
    """All columns of ``docs`` but the text, one row per document, with a struct ``found``.

    ``found`` has n_words, hits (spans of word positions, from 1) and items (ids found).
    A benchmark over ``broadcast_bytes`` is looked up in blocks of that size, each with its own
    pass over the texts.
    """
    grams = item_windows(benchmark, size)
    stats = grams.agg(F.sum(F.octet_length(F.array_join("words", " ")) + 64 + 16 * F.size("items")).alias("bytes"),
                      F.collect_set("length").alias("lengths")).first()
    lengths = sorted(stats["lengths"]) or [size]  # at most ``size`` values
    blocks = -(-(stats["bytes"] or 1) // broadcast_bytes)
    return _merge([_scan(docs, grams.where(F.pmod("key", F.lit(blocks)) == k) if blocks > 1 else grams, lengths, text_col)
                   for k in range(blocks)], docs, text_col)


def _scan(docs: DataFrame, grams: DataFrame, lengths: list[int], text_col: str) -> DataFrame:
    """One row per hit and one (at = 0) per document, numbered by the order in which rows were read."""
    keep = [c for c in docs.columns if c != text_col]
    texts = docs.select(F.monotonically_increasing_id().alias("row"), F.struct(*keep).alias("doc"), words_of(F.col(text_col)).alias("w"))

    # Spots are exploded as numbers and hashed afterwards, inside generated code; position 0 stands for the document.
    spots = texts.select("row", "doc", "w", F.explode(F.sequence(F.lit(0), F.size("w"))).alias("at"))
    spots = spots.withColumn("length", F.explode(F.array(*map(F.lit, lengths))) if len(lengths) > 1 else F.lit(lengths[0]))
    spots = spots.where((F.col("at") + F.col("length") <= F.size("w") + 1) | (F.col("at") == 0))
    key = F.when(F.col("at") > 0, F.xxhash64(F.slice("w", F.greatest("at", F.lit(1)), F.col("length"))))
    grams = F.broadcast(grams.select(F.col("key").alias("gram_key"), F.col("length").alias("gram_length"), F.col("words").alias("gram"), "items"))
    same = ((key == F.col("gram_key")) & (F.col("length") == F.col("gram_length"))
            & (F.slice("w", F.greatest("at", F.lit(1)), F.col("length")) == F.col("gram")))
    return (spots.join(grams, same, "left").where(F.col("items").isNotNull() | (F.col("at") == 0))
            .select("row", F.when(F.col("at") == 0, F.col("doc")).alias("doc"), F.when(F.col("at") == 0, F.size("w")).alias("n_words"),
                    F.when(F.col("at") > 0, F.struct("at", "length")).alias("hit"), "items"))


def _merge(scans: list[DataFrame], docs: DataFrame, text_col: str) -> DataFrame:
    rows = scans[0]
    for more in scans[1:]:
        rows = rows.unionByName(more)
    found = rows.groupBy("row").agg(
        F.max("n_words").alias("n_words"), F.first("doc", ignorenulls=True).alias("doc"), F.collect_set("hit").alias("hits"),
        F.array_distinct(F.flatten(F.collect_set("items"))).alias("items"))
    name = free_name(docs, "found")
    return found.select("doc.*", F.struct(F.col("n_words").cast("long").alias("n_words"), "hits", "items", _covered(F.col("hits")).alias("n_hit")).alias(name))


def clean_documents(docs: DataFrame, benchmark: DataFrame, size: int = WINDOW) -> DataFrame:
    """The documents without any benchmark window, with all their columns."""
    text = free_name(docs, "whole_text")
    found = find_contamination(docs.withColumn(text, F.col("text")), benchmark, size, text)
    return found.where(F.col(found.columns[-1])["n_hit"] == 0).select(*docs.columns)


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Words of every document that lie inside benchmark passages, and the items they come from."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    found = find_contamination(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))
    items = F.array_join(F.array_sort(F.transform("found.items", lambda i: i.cast("string"))), ",")
    return found.select("doc_id", "found.n_words", "found.n_hit", F.size("found.items").cast("long").alias("n_items"),
                        F.sha2(items, 256).alias("items_sha256"), (F.col("found.n_hit") > 0).alias("contaminated"))
