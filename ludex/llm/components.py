"""Connected components of a graph held as a DataFrame of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ludex.plans.common import output_dir, write_and_read


def _largest_to_smallest(edges: DataFrame) -> DataFrame:
    """Hang every larger neighbour of a node on the smallest node it knows."""
    both = edges.union(edges.select("b", "a"))
    least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    return both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()


def _smaller_to_smallest(edges: DataFrame) -> DataFrame:
    """Hang a node and its smaller neighbours on the smallest of them."""
    down = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    least = down.groupBy("a").agg(F.min("b").alias("m"))
    return (down.join(least, "a").select("b", "m").union(least.select("a", "m"))
            .toDF("a", "b").where("a <> b").distinct())


def connected_components(spark: SparkSession, edges: DataFrame) -> DataFrame:
    """Columns node and root (the smallest node reachable) for every node of ``edges`` (a, b).

    Alternates two star contractions, which need about log(n) steps whatever the shape of the
    graph.  No node's neighbours are ever gathered in one place: each step takes minima, combined
    before the shuffle, and joins them back.  Steps are written to the shared folder, so a lost
    executor costs one step.
    """
    base, state = output_dir(spark, "components"), None
    edges = write_and_read(spark, edges.toDF("a", "b").where("a <> b").distinct(), f"{base}/0")
    for step in range(1, 1000):
        edges = write_and_read(spark, _smaller_to_smallest(_largest_to_smallest(edges)), f"{base}/{step}")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).union(edges.select("b", "b").distinct())
