"""Near-duplicate detection with MinHash signatures in an LSH forest.

Every distinct shingle set gets a MinHash signature.  A forest of sorted orders of the signatures
brings similar sets together: each tree sorts by another rotation of the signature, and sets whose
longest common prefix reaches the base depth are compared.  Where more sets share a prefix than fit a
window, windows of neighbours in the sorted order come first and join most copies.  The sets of such
dense regions are then compared once more by their rarest shingles: two sets that are similar enough
share at least one of those, so no link depends on the order.
Signatures merely nominate groups; links are confirmed on the full shingle sets, and linked sets are
joined into components.

Texts with equal shingle sets are reduced to one before any comparison.  Orders are range-partitioned,
so even a region with a third of all rows spreads over many tasks, while one that fits a window stays whole.

Defined cases: a text without words, or null, has an empty set and is linked with nothing; one with
fewer words than a shingle has the whole sequence as its set; rows that repeat an id or a text each
get a row in the result; an empty table gives no rows.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ludex.llm.components import connected_components
from ludex.llm.frames import free_name, slices
from ludex.llm.words import mix, shingle_hashes, split_words
from ludex.plans.common import output_dir, write_and_read

SHINGLE = 5
SIMILARITY = 0.8
TREES = 16
STEP = 6  # signature values between the starts of two orders
DEPTH = 3  # values that neighbours must share at least
VALUES = TREES * STEP
#: Signatures that agree in so much less than the similarity sought are not confirmed: 5 standard deviations.
MARGIN = 0.2
WINDOW = 2048  # sets compared at once
WINDOW_SHINGLES = 4_000_000
COUNTERS = 1 << 20  # for the frequencies of shingles in dense regions
_FACTORS = np.random.default_rng(11).integers(1, 1 << 63, VALUES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def shingle_sets(texts: pa.Array, size: int):
    """Sorted distinct shingle hashes of each text."""
    words = split_words(texts)
    ends = np.cumsum(words.counts)
    for end, n in zip(ends, words.counts):
        own = words.hash[end - n : end]
        yield np.unique(shingle_hashes(own, min(size, n))) if n else own


def signature(shingles: np.ndarray) -> np.ndarray:
    """Minimum of every permutation over a non-empty set."""
    least = np.full(VALUES, np.uint64(2**64 - 1))
    for at in range(0, len(shingles), 4096):
        np.minimum(least, (shingles[at : at + 4096, None] * _FACTORS).min(axis=0), out=least)
    return mix(least)


def _digest(shingles: np.ndarray) -> bytes:
    return hashlib.blake2b(shingles.tobytes(), digest_size=16).digest()


def _signatures(size: int):
    def sign(batches):
        for part in slices(batches, "text"):
            n, digests, keys, values = [], [], [], []
            for own in shingle_sets(part.column("text"), size):
                n.append(len(own))
                if not len(own):
                    digests.append(None), keys.append(None), values.append(None)
                    continue
                least = signature(own)
                digests.append(_digest(own))
                keys.append([int(x) for x in np.array([shingle_hashes(least[t * STEP : t * STEP + DEPTH], DEPTH)[0] for t in range(TREES)]).view(np.int64)])
                values.append(least.astype(np.uint8).tobytes())
            yield pa.RecordBatch.from_arrays(
                [part.column("id"), pa.array(n, pa.int64()), pa.array(digests, pa.binary()), pa.array(keys, pa.list_(pa.int64())), pa.array(values, pa.binary())],
                ["id", "n", "digest", "keys", "signature"])

    return sign


class _Sets:
    """Disjoint sets over 0..n-1."""

    def __init__(self, n: int):
        self.root = np.arange(n)

    def join(self, a: int, others: np.ndarray) -> None:
        roots = np.unique(np.r_[self.root[a], self.root[others]])
        self.root[np.isin(self.root, roots)] = roots[0]


def _nominate(least_agreement: float, region_cols: list[str], known: str, window: float, window_shingles: float):
    """From rows sorted by region: groups of sets whose signatures agree enough and that differ in ``known``.

    A region with more sets or shingles than a window holds is compared in overlapping windows.
    """

    def compare(rows: list) -> pa.RecordBatch | None:
        values = np.frombuffer(b"".join(r[3] for r in rows), np.uint8).reshape(len(rows), VALUES)
        names: dict = {}
        own = np.array([names.setdefault(r[5], len(names)) for r in rows])
        sets = _Sets(len(rows))
        for i in range(len(rows) - 1):
            near = np.flatnonzero((np.count_nonzero(values[i + 1 :] == values[i], axis=1) >= least_agreement * VALUES) & (own[i + 1 :] != own[i]))
            if len(near):
                sets.join(i, near + i + 1)
        roots, size = np.unique(sets.root, return_counts=True)
        groups, members = [], []
        for root in roots[size > 1]:
            own = np.flatnonzero(sets.root == root)
            digests = sorted(rows[i][2] for i in own)
            groups += [int.from_bytes(hashlib.blake2b(b"".join(digests), digest_size=8).digest(), "little", signed=True)] * len(own)
            members += own.tolist()
        return pa.RecordBatch.from_arrays([pa.array(groups, pa.int64()), pa.array([rows[i][4] for i in members], pa.int64()),
                                           pa.array([rows[i][2] for i in members], pa.binary())], ["group", "row", "digest"]) if groups else None

    def scan(batches):
        region, rows, shingles = None, [], 0
        for batch in batches:
            regions = zip(*[batch.column(c).to_pylist() for c in region_cols])
            columns = [batch.column(c).to_pylist() for c in ("n", "digest", "ordered", "row", known)]
            for r in zip(regions, *columns):
                full = len(rows) >= window or shingles + r[1] > window_shingles
                if r[0] != region or full:
                    if len(rows) > 1 and (found := compare(rows)):
                        yield found
                    rows = rows[len(rows) // 2 :] if r[0] == region else []  # a dense region's windows overlap
                    shingles = sum(x[1] for x in rows)
                region = r[0]
                rows.append(r)
                shingles += r[1]
        if len(rows) > 1 and (found := compare(rows)):
            yield found

    return scan


def _counters(shingles: np.ndarray) -> np.ndarray:
    return (mix(shingles) % np.uint64(COUNTERS)).astype(np.int64)


def _frequencies(size: int):
    """Partial counts of the shingles of all sets, one row per counter and task."""

    def count(batches):
        seen = np.zeros(COUNTERS, np.int64)
        for part in slices(batches, "text"):
            for own in shingle_sets(part.column("text"), size):
                np.add.at(seen, _counters(own), 1)
        held = np.flatnonzero(seen)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(seen[held])], ["counter", "n"])

    return count


def _rarest(size: int, similarity: float, frequency: np.ndarray):
    """So many of each set's rarest shingles that two sets which are similar enough share one of them."""
    percent = round(similarity * 100)

    def pick(batches):
        for part in slices(batches, "text"):
            shingles, rows, roots, sizes = [np.zeros(0, np.uint64)], [], [], []
            for own, wanted in zip(shingle_sets(part.column("text"), size), part.column("wanted").to_pylist()):
                digest = _digest(own)
                for w in wanted:
                    if w["digest"] == digest:
                        least = -(-percent * len(own) // 100)  # shingles in common with any set that is similar enough
                        shingles.append(own[np.lexsort((own, frequency[_counters(own)]))[: len(own) - least + 1]])
                        n = len(shingles[-1])
                        rows += [w["row"]] * n
                        roots += [w["root"]] * n
                        sizes += [len(own)] * n
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(shingles).view(np.int64)), pa.array(rows, pa.int64()), pa.array(roots, pa.binary()), pa.array(sizes, pa.int64())],
                                             ["shingle", "row", "root", "n"])

    return pick


def _cells(held: DataFrame, window: int, window_shingles: int) -> DataFrame:
    """Rows that share a shingle, dealt to cells (shingle, i, j) in which any two of different roots meet.

    The sets of a shingle are cut into blocks of half a window, those of its commonest root apart from the
    others; every two blocks make a cell, except two of the commonest root.  Shingles of one root alone go.
    """
    blocks = lambda n, shingles: F.greatest(F.ceil(n * 2 / window), F.ceil(shingles * 2 / window_shingles), F.lit(1)).cast("int")
    roots = held.groupBy("shingle", "root").agg(F.count("*").alias("sets"), F.sum("n").alias("size"))
    most = F.struct("sets", "size", "root")
    regions = (roots.groupBy("shingle").agg(F.max(most).alias("main"), F.sum("sets").alias("sets"), F.sum("size").alias("size"), F.count("*").alias("roots"))
               .where("roots > 1").select("shingle", F.col("main.root").alias("main"), blocks(F.col("main.sets"), F.col("main.size")).alias("inner"),
                                          blocks(F.col("sets") - F.col("main.sets"), F.col("size") - F.col("main.size")).alias("outer")))
    draw, is_main = F.xxhash64("row"), F.col("root") == F.col("main")
    block = F.when(is_main, F.col("outer") + F.pmod(draw, "inner")).otherwise(F.pmod(draw, "outer")).cast("int")
    others = F.sequence(F.lit(0), F.when(is_main, F.col("outer")).otherwise(F.col("outer") + F.col("inner")) - 1)
    return (held.join(regions, "shingle").select("shingle", "row", "root", block.alias("block"), F.explode(others).alias("other")).where("block <> other")
            .select("shingle", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"), "row", "root"))


def _confirm(similarity: float):
    """Links between the sets of one group that join all that are similar enough."""
    percent = round(similarity * 100)

    def confirm(rows: pa.Table) -> pa.Table:
        own = dict(zip(rows["digest"].to_pylist(), rows["shingles"].to_pylist()))
        digests = sorted(own, key=lambda d: (len(own[d]), d))
        size = np.array([len(own[d]) // 8 for d in digests])
        codes = np.unique(np.frombuffer(b"".join(own[d] for d in digests), np.uint64), return_inverse=True)[1]
        ends, sets, links = np.cumsum(size), _Sets(len(digests)), []
        held = np.zeros(codes.max() + 1, bool)
        for i in range(len(digests) - 1):
            mine = codes[ends[i] - size[i] : ends[i]]
            held[mine] = True
            last = np.searchsorted(size, size[i] * 100 // percent, side="right")  # larger sets can't be similar enough
            at = i + 1
            while at < last:  # in runs of bounded size
                upto = max(at + 1, int(np.searchsorted(ends, ends[at] + 500_000)))
                upto = min(upto, last)
                common = np.add.reduceat(held[codes[ends[at] - size[at] : ends[upto - 1]]].astype(np.int64), ends[at:upto] - size[at:upto] - (ends[at] - size[at]))
                near = np.flatnonzero(100 * common >= percent * (size[i] + size[at:upto] - common)) + at
                near = near[sets.root[near] != sets.root[i]]
                for j in near:
                    if sets.root[j] != sets.root[i]:
                        links.append((digests[i], digests[j]))
                        sets.join(i, np.array([j]))
                at = upto
            held[mine] = False
        return pa.table({"a": pa.array([a for a, _ in links], pa.binary()), "b": pa.array([b for _, b in links], pa.binary())})

    return confirm


def near_duplicates(spark: SparkSession, docs: DataFrame, size: int = SHINGLE, similarity: float = SIMILARITY,
                    id_col: str = "doc_id", text_col: str = "text", window: int = WINDOW, window_shingles: int = WINDOW_SHINGLES) -> DataFrame:
    """One row per document: id, n_shingles and component, the smallest id linked with it.

    ``window`` and ``window_shingles`` bound what a task compares at once, not what is found.
    """
    base = output_dir(spark, "near_dedup")
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    id_type = docs.schema["id"].dataType.simpleString()
    signed = write_and_read(spark, docs.mapInArrow(_signatures(size), f"id {id_type}, n long, digest binary, keys array<long>, signature binary"), f"{base}/signed")
    # One row per distinct set; ``row`` numbers them for the steps below.
    distinct = write_and_read(spark, signed.where("n > 0").groupBy("digest").agg(
        F.min("id").alias("id"), F.first("n").alias("n"), F.first("keys").alias("keys"), F.first("signature").alias("signature"))
        .withColumn("row", F.monotonically_increasing_id()), f"{base}/distinct")
    cut = F.expr(f"concat(substring(signature, tree * {STEP} + {DEPTH + 1}), substring(signature, 1, tree * {STEP} + {DEPTH}))")
    orders = distinct.select("digest", "row", "n", "signature", F.posexplode("keys").alias("tree", "key")).select(
        F.col("tree").cast("int"), "key", cut.alias("ordered"), "digest", "row", "n")
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    dense = write_and_read(spark, orders.groupBy("tree", "key").agg(F.count("*").alias("sets"), F.sum("n").alias("size"))
                           .where((F.col("sets") > window) | (F.col("size") > window_shingles)).select("tree", "key"), f"{base}/dense")
    # Only dense regions are spread over partitions; the sets of any other have one range key, so they stay together.
    spread = F.when(F.col("dense"), F.col("ordered"))
    ranged = (orders.join(dense.withColumn("dense", F.lit(True)), ["tree", "key"], "left")
              .repartitionByRange(partitions, "tree", "key", spread).sortWithinPartitions("tree", "key", "ordered"))
    pairs, found_in = similarity - MARGIN, "group long, row long, digest binary"
    near = ranged.mapInArrow(_nominate(pairs, ["tree", "key"], "row", window, window_shingles), found_in)

    def texts_of(wanted: DataFrame) -> DataFrame:
        """Texts with what is wanted of them; equal ids can bring other texts along."""
        return docs.join(wanted.withColumnRenamed("id", "wanted_id"), F.col("id").eqNullSafe(F.col("wanted_id"))).select("text", "wanted")

    def cut_sets(batches):
        for part in slices(batches, "text"):
            found = [(w["group"], w["digest"], own.tobytes()) for own, wanted in zip(shingle_sets(part.column("text"), size), part.column("wanted").to_pylist())
                     for digest in [_digest(own)] for w in wanted if w["digest"] == digest]
            group, digest, own = zip(*found) if found else ((), (), ())
            yield pa.RecordBatch.from_arrays([pa.array(group, pa.int64()), pa.array(digest, pa.binary()), pa.array(own, pa.binary())], ["group", "digest", "shingles"])

    def links_in(nominated: DataFrame, name: str) -> DataFrame:
        groups = write_and_read(spark, nominated.distinct(), f"{base}/{name}_groups")
        wanted = groups.join(distinct.select("row", "id"), "row").groupBy("id").agg(F.collect_set(F.struct("digest", "group")).alias("wanted"))
        sets = texts_of(wanted).mapInArrow(cut_sets, "group long, digest binary, shingles binary")
        return write_and_read(spark, sets.groupBy("group").applyInArrow(_confirm(similarity), "a binary, b binary"), f"{base}/{name}_links")

    links = links_in(near, "near")
    roots = connected_components(spark, links)
    if not dense.isEmpty():
        rows = orders.join(dense, ["tree", "key"], "left_semi").select("row").distinct()
        members = distinct.join(rows, "row", "left_semi").join(roots.withColumnRenamed("node", "digest"), "digest", "left")
        texts = texts_of(write_and_read(spark, members.groupBy("id").agg(F.collect_list(F.struct("digest", "row", F.coalesce("root", "digest").alias("root"))).alias("wanted")), f"{base}/members"))
        counted = texts.select("text").mapInArrow(_frequencies(size), "counter long, n long").groupBy("counter").agg(F.sum("n").alias("n")).toArrow()  # at most COUNTERS rows
        frequency = np.zeros(COUNTERS, np.int64)
        frequency[counted["counter"].to_numpy()] = counted["n"].to_numpy()
        held = write_and_read(spark, texts.mapInArrow(_rarest(size, similarity, frequency), "shingle long, row long, root binary, n long"), f"{base}/rarest")
        cells = _cells(held, window, window_shingles).join(distinct.select("row", "digest", "n", F.col("signature").alias("ordered")), "row")
        cell = ["shingle", "i", "j"]
        rest = cells.repartition(partitions, *cell).sortWithinPartitions(*cell).mapInArrow(_nominate(pairs, cell, "root", float("inf"), float("inf")), found_in)
        roots = connected_components(spark, links.union(links_in(rest, "rest")))
    linked = distinct.select("digest", "id").join(roots.withColumnRenamed("node", "digest"), "digest", "left")
    linked = linked.select("digest", "id", F.coalesce("root", "digest").alias("root"))
    least = linked.groupBy("root").agg(F.min("id").alias("component"))
    found = write_and_read(spark, linked.join(least, "root").select("digest", "component"), f"{base}/found")
    return signed.join(found, "digest", "left").select("id", F.col("n").alias("n_shingles"), F.when(F.col("n") > 0, F.col("component")).otherwise(F.col("id")).alias("component"))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, size: int = SHINGLE, similarity: float = SIMILARITY) -> DataFrame:
    """One document of every component, with all its columns."""
    row = free_name(docs, "row")
    numbered = write_and_read(spark, docs.withColumn(row, F.monotonically_increasing_id()), output_dir(spark, "near_dedup_rows"))
    kept = near_duplicates(spark, numbered, size, similarity, row).where("id = component").select(F.col("id").alias(row))
    return numbered.join(kept, row, "left_semi").select(*docs.columns)


def near_duplicate_components(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate components of all documents, on shingles of four words."""
    found = near_duplicates(spark, spark.read.parquet(f"{folder}/documents.parquet"), size=4)
    return found.select(F.col("id").alias("doc_id"), "n_shingles", F.col("component").alias("component_id"), F.col("id").eqNullSafe(F.col("component")).alias("kept"))
