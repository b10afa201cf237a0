"""Hard negatives for contrastive training: the closest rows of other labels, just below each positive.

Scores are inner products of whole numbers, so they are exact.  Anchors are searched in groups, each
joined up by a minimum spanning tree.  The score of a row at one anchor bounds its score at the next:
it can't differ by more than the edge's length times the row's norm.  Only rows whose bounds overlap
an anchor's window are scored again.  An anchor for which most rows overlap, as happens where vectors
point everywhere, is scored against the whole block by one matrix product, which makes the bounds of
the anchors below it tight again.  Rows are shuffled once, into blocks of bounded size; anchors, which are
few, visit every block group by group, and only each block's best rows leave it.

Rows with a null label, a null vector or a null or non-finite component take no part.  A vector
shorter than others counts as filled up with zeros.  Rows that repeat an id are rows of their own:
each can be a positive of its copy.  An empty table gives an empty result, and so does an anchor
without rows of its label or of others.  Scores must stay below 2^63.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ludex.plans.common import output_dir, write_and_read

POSITIVES = 5
NEGATIVES = 5
#: Least share, in hundredths, of its positive's score that a hard negative has.
LEAST_SHARE = 80
GROUP_ANCHORS = 1024
BLOCK_ROWS = 1 << 17  # rows that a task holds while all anchors pass by
LEAST_BLOCKS = 32
CHUNK_ROWS = 1024  # rows searched at once
#: Share of a chunk from which on an anchor is scored against all of it.
DENSE = 1 / 16


def whole_vectors(rows: DataFrame, id_col: str, vector_col: str, label: Column, scale: int) -> DataFrame:
    """Columns id, label and vector (components times ``scale``, rounded down) of the rows that take part."""
    as_doubles = F.transform(vector_col, lambda x: x.cast("double"))
    finite = F.forall(as_doubles, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))  # not a number compares as larger
    return (rows.select(F.col(id_col).alias("id"), label.cast("long").alias("label"), as_doubles.alias("vector"))
            .where(F.col("id").isNotNull() & F.col("label").isNotNull() & F.col("vector").isNotNull() & finite)
            .select("id", "label", F.transform("vector", lambda x: F.floor(x * scale)).alias("vector")))


def matrix(vectors: pa.ChunkedArray, width: int = 0) -> np.ndarray:
    """A list column as the rows of a matrix of at least ``width`` columns, short rows filled up with zeros."""
    vectors = vectors.combine_chunks()
    size = np.diff(vectors.offsets.to_numpy())
    out = np.zeros((len(size), max(width, int(size.max(initial=0)))), np.int64)
    out[np.arange(out.shape[1]) < size[:, None]] = vectors.flatten().to_numpy(zero_copy_only=False)
    return out


def spanning_tree(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Order in which a minimum spanning tree takes up the rows, each one's parent (its place in that order) and distance."""
    n = len(vectors)
    order, parent, length = np.zeros(n, np.int64), np.zeros(n, np.int64), np.zeros(n)
    nearest, at, open_ = np.full(n, np.inf), np.zeros(n, np.int64), np.ones(n, bool)
    points, last = vectors.astype(np.float64), 0
    for k in range(1, n):
        open_[last] = False
        away = np.sqrt(((points - points[last]) ** 2).sum(axis=1))
        closer = away < nearest
        nearest[closer], at[closer] = away[closer], k - 1
        last = int(np.argmin(np.where(open_, nearest, np.inf)))
        order[k], parent[k], length[k] = last, at[last], nearest[last]
    return order, parent, length


def _plant(anchors: pa.Table) -> pa.Table:
    """Put a group's anchors in the order of their tree."""
    order, parent, length = spanning_tree(matrix(anchors["vector"]))
    grown = anchors.take(pa.array(order))
    for name, column in (("place", np.arange(len(order))), ("parent", parent), ("length", length)):
        grown = grown.append_column(name, pa.array(column))
    return grown


class Hits(NamedTuple):
    """Pairs of an anchor (its place in the group) and a row (its place in the block), with the score."""

    anchor: np.ndarray
    row: np.ndarray
    score: np.ndarray

    def take(self, which: np.ndarray) -> Hits:
        return Hits(*(x[which] for x in self))

    def best(self, k: int, ids: np.ndarray) -> Hits:
        """The first ``k`` pairs of each anchor: higher scores first, then smaller ids."""
        ranked = self.take(np.lexsort((ids[self.row], -self.score, self.anchor)))
        return ranked.take(np.arange(len(ranked.anchor)) - np.searchsorted(ranked.anchor, ranked.anchor) < k)


def _joined(parts: list[Hits]) -> Hits:
    return Hits(*(np.concatenate([np.zeros(0, np.int64), *x]) for x in zip(*parts))) if parts else Hits(*[np.zeros(0, np.int64)] * 3)


def products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products of all rows of two whole-number matrices; fast where no sum can reach 2^53."""
    reach = float(np.abs(a).max(initial=0)) * float(np.abs(b).max(initial=0)) * a.shape[1]
    return (a.astype(np.float64) @ b.T.astype(np.float64)).astype(np.int64) if reach < 2**53 else a @ b.T


def scored_overlaps(anchors: np.ndarray, parent: np.ndarray, length: np.ndarray, rows: np.ndarray, wanted) -> Hits:
    """All pairs of an anchor and one of ``rows`` that ``wanted`` marks for their bounds, with exact scores.

    ``wanted(places, low, high)`` gets some anchors' places and bounds of their scores with all rows.  A
    level of the tree is searched at once; an anchor comes after its parent.
    """
    norm = np.sqrt((rows.astype(np.float64) ** 2).sum(axis=1))
    level = np.zeros(len(anchors), np.int64)
    for k in range(1, len(anchors)):
        level[k] = level[parent[k]] + 1
    low, high = np.full((1, len(norm)), -np.inf), np.full((1, len(norm)), np.inf)
    above, found = np.zeros(len(anchors), np.int64), []  # above: where a parent's bounds are
    for places in np.split(np.argsort(level, kind="stable"), np.cumsum(np.bincount(level))[:-1]):
        reach = length[places, None] * norm * (1 + 1e-9) + 1  # more than any rounding
        low, high = low[above[parent[places]]] - reach, high[above[parent[places]]] + reach
        marked = wanted(places, low, high)
        full = marked.mean(axis=1) > DENSE
        if full.any():
            score = products(anchors[places[full]], rows)
            low[full] = high[full] = score
            at, row = np.nonzero(wanted(places[full], score, score))
            found.append(Hits(places[full][at], row, score[at, row]))
        at, row = np.nonzero(marked & ~full[:, None])
        score = np.einsum("ij,ij->i", anchors[places[at]], rows[row])
        low[at, row] = high[at, row] = score
        found.append(Hits(places[at], row, score))
        above[places] = np.arange(len(places))
    return _joined(found)


class Side(NamedTuple):
    """Anchors or rows as arrays."""

    row: np.ndarray
    id: np.ndarray
    label: np.ndarray
    vector: np.ndarray

    @classmethod
    def of(cls, table: pa.Table, width: int = 0) -> Side:
        return cls(*(table[c].to_numpy() for c in ("row", "id", "label")), matrix(table["vector"], width))


def _search(anchors: pa.Table, table: pa.Table, windows: np.ndarray | None, count: int) -> Iterator[tuple[int, Side, Side, Hits]]:
    """The best rows of a block for each anchor: of its own label, or of others within each of its windows.

    Yields the window's number, the anchors, the rows and the pairs found.  ``windows`` has the scores of each
    anchor's positives, not a number where there are fewer.
    """
    rows = Side.of(table)
    own = Side.of(anchors, rows.vector.shape[1])
    vectors = np.pad(rows.vector, ((0, 0), (0, own.vector.shape[1] - rows.vector.shape[1])))
    parent, length = anchors["parent"].to_numpy(), anchors["length"].to_numpy()
    if windows is None:
        least, most, rounds = np.full(len(own.row), -np.inf), np.full(len(own.row), np.inf), [None]
    else:
        some = np.where(windows >= 0, windows, np.nan)  # below zero, the window's ends have changed places
        least, most, rounds = np.fmin.reduce(some, axis=1) * LEAST_SHARE / 100, np.fmax.reduce(some, axis=1), list(some.T)
    best = [_joined([])] * len(rounds)
    for at in range(0, len(vectors), CHUNK_ROWS):
        part = slice(at, at + CHUNK_ROWS)

        def wanted(places, low, high):
            same = own.label[places, None] == rows.label[part]
            fits = (high >= least[places, None] - 1e-6 * np.abs(least[places, None])) & (low <= most[places, None])
            return fits & (same & (own.row[places, None] != rows.row[part]) if windows is None else ~same)

        new = scored_overlaps(own.vector, parent, length, vectors[part], wanted)
        new = new._replace(row=new.row + at)
        for k, positive in enumerate(rounds):
            inside = new
            if positive is not None:
                top = np.nan_to_num(positive, nan=-1).astype(np.int64)[new.anchor]
                inside = new.take((top >= 0) & (LEAST_SHARE * top <= 100 * new.score) & (new.score <= top))
            best[k] = _joined([best[k], inside]).best(count, rows.id)
        if windows is None:
            last = np.searchsorted(best[0].anchor, np.arange(len(own.row)), "right") - 1
            full = np.bincount(best[0].anchor, minlength=len(own.row)) >= count
            least[full] = best[0].score[last[full]]
    for k, hits in enumerate(best):
        yield k, own, rows, hits


def _runs(batches: Iterator[pa.RecordBatch], names: list[str]) -> Iterator[pa.Table]:
    """Consecutive rows that are equal in the columns ``names``, as one table each."""
    held, key = [], None
    for batch in batches:
        keys = np.stack([batch.column(n).to_numpy() for n in names], axis=1)
        edges = np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1
        for start, end in zip([0, *edges], [*edges, len(keys)]):
            if held and tuple(keys[start]) != key:
                yield pa.Table.from_batches(held)
                held = []
            held.append(batch.slice(start, end - start))
            key = tuple(keys[start])
    if held:
        yield pa.Table.from_batches(held)


def _visit(count: int, with_windows: bool):
    """Let the anchor groups of every block pass by its rows, which are sorted before them."""

    def visit(batches):
        rows = None
        for part in _runs(batches, ["block", "group"]):
            if part["group"][0].as_py() < 0:
                rows = part
            elif rows is not None and rows["block"][0] == part["block"][0]:
                windows = matrix(part["scores"], count).astype(float) if with_windows else None
                if with_windows:
                    windows[np.arange(windows.shape[1]) >= np.diff(part["scores"].combine_chunks().offsets.to_numpy())[:, None]] = np.nan
                for k, own, found, hits in _search(part, rows, windows, count):
                    columns = [own.row[hits.anchor], found.row[hits.row], found.id[hits.row], hits.score]
                    yield pa.RecordBatch.from_arrays([*map(pa.array, columns), pa.array(np.full(len(hits.row), k + 1, np.int32))],
                                                     ["anchor", "row", "id", "score", "window"])

    return visit


def _best_of_blocks(rows: DataFrame, anchors: DataFrame, blocks: int, count: int, with_windows: bool) -> DataFrame:
    """Search all rows for all anchors: columns anchor, window, rank (from 1), row, id and score."""
    visits = anchors.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    dealt = rows.withColumn("block", F.pmod(F.xxhash64("row"), F.lit(blocks)).cast("int")).withColumn("group", F.lit(-1))
    both = dealt.unionByName(visits, allowMissingColumns=True).repartition(blocks, "block").sortWithinPartitions("block", "group", "place")
    found = both.mapInArrow(_visit(count, with_windows), "anchor long, row long, id long, score long, window int")
    order = Window.partitionBy("anchor", "window").orderBy(F.desc("score"), "id", "row")
    return found.select("*", F.row_number().over(order).alias("rank")).where(F.col("rank") <= count)


def mine_hard_negatives(spark: SparkSession, vectors: DataFrame, is_anchor: Column, positives: int = POSITIVES, negatives: int = NEGATIVES) -> DataFrame:
    """The first negatives below each of the first positives of every anchor.

    ``vectors`` has columns id, label and vector (whole numbers), and ``is_anchor`` is a condition on them.
    Columns: anchor_id, positive_id, rank (from 1), negative_id, positive_score and negative_score.  A
    negative has another label and a score of LEAST_SHARE hundredths of the positive's to all of it.
    """
    base = output_dir(spark, "hard_negatives")
    rows = write_and_read(spark, vectors.select(F.monotonically_increasing_id().alias("row"), "*"), f"{base}/rows")
    n_rows, n_anchors = rows.agg(F.count("*"), F.count_if(is_anchor)).first()
    blocks, groups = max(LEAST_BLOCKS, -(-n_rows // BLOCK_ROWS)), max(1, -(-n_anchors // GROUP_ANCHORS))
    grouped = rows.where(is_anchor).withColumn("group", F.pmod(F.xxhash64("row"), F.lit(groups)).cast("int"))
    grown = grouped.groupBy("group").applyInArrow(_plant, "row long, id long, label long, vector array<long>, group int, place long, parent long, length double")
    anchors = write_and_read(spark, grown, f"{base}/anchors")
    near = write_and_read(spark, _best_of_blocks(rows, anchors, blocks, positives, False), f"{base}/positives")
    scores = near.groupBy("anchor").agg(F.transform(F.sort_array(F.collect_list(F.struct("rank", "score"))), lambda x: x["score"]).alias("scores"))  # a few each
    with_scores = anchors.join(scores.withColumnRenamed("anchor", "row"), "row")
    found = _best_of_blocks(rows, with_scores, blocks, negatives, True)
    told = near.select("anchor", F.col("rank").alias("window"), F.col("id").alias("positive_id"), F.col("score").alias("positive_score"))
    return found.join(told, ["anchor", "window"]).join(anchors.select(F.col("row").alias("anchor"), F.col("id").alias("anchor_id")), "anchor").select(
        "anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))


def embedding_hard_negatives(spark: SparkSession, folder: str) -> DataFrame:
    """Hard negatives for one in a hundred of all embeddings, with the label of every seventh moved on by one."""
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    rows = whole_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"), "vec_id", "embedding", label, 256)
    return mine_hard_negatives(spark, rows, F.col("id") % 100 == 0)
