"""Boilerplate removal by site-relative line frequency.

For every host, the share of its pages that contain a line is taken; lines on more than a given share
of the pages are boilerplate and are dropped from all of them.  A host can have at most (lines per page /
share) such lines, however many pages it has, so they travel as one short array per host.

Defined cases: a page without html has no lines; a page without a host in its URL belongs to the site
""; a line counts once per page however often it repeats there; lines on fewer than LEAST_PAGES pages
are always kept, so small sites keep their texts; repeated pages each count and each get a row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ludex.plans.common import output_dir, write_and_read

SHARE = 0.1
LEAST_PAGES = 3
#: Largest set of boilerplate lines, in bytes, that is sent to every executor at once.
BROADCAST_BYTES = 32 << 20
#: All white space that can stand inside a line.
_BLANKS = " \t\x0b\f\x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"
_HIDDEN = r"(?is)<(script|style)\b.*?</\1\s*>|<!--.*?-->"
_BREAK = r"(?i)</?(?:p|div|li|ul|ol|br|hr|h[1-6]|tr|td|th|table|article|section|nav|header|footer|title|body|blockquote|pre)\b[^>]*>|[\r\n]+"


def page_lines(html: Column) -> Column:
    """Visible lines of a page: block elements and line breaks end a line, other tags vanish."""
    text = F.regexp_replace(F.regexp_replace(F.coalesce(html, F.lit("")), _HIDDEN, " "), _BREAK, "\n")
    return F.filter(F.transform(F.split(F.regexp_replace(text, "<[^>]*>", ""), "\n"), lambda x: F.trim(x, F.lit(_BLANKS))), lambda x: x != "")


def host_of(url: Column) -> Column:
    """Lower-case host of a URL without user or port; "" where there is none."""
    return F.lower(F.coalesce(F.regexp_extract(url, r"^\w[\w+.-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1), F.lit("")))


def drop_boilerplate(spark: SparkSession, pages: DataFrame, share: float = SHARE, least_pages: int = LEAST_PAGES,
                     id_col: str = "page_id") -> DataFrame:
    """One row per page: id, host, n_lines, n_dropped and the text that is left, a line per line."""
    lines = write_and_read(spark, pages.select(F.col(id_col).alias("id"), host_of(F.col("url")).alias("host"), page_lines(F.col("html")).alias("lines")),
                           output_dir(spark, "page_lines"))
    totals = lines.groupBy("host").agg(F.count("*").alias("pages"))
    held = lines.select("host", F.explode(F.array_distinct("lines")).alias("line")).groupBy("host", "line").agg(F.count("*").alias("n"))
    common = held.where(F.col("n") >= least_pages).join(totals, "host").where(F.col("n") > share * F.col("pages"))
    common = write_and_read(spark, common.groupBy("host").agg(F.collect_list("line").alias("common")), output_dir(spark, "boilerplate"))
    size = common.agg(F.sum(F.octet_length(F.array_join("common", " ")) + 32 * F.size("common"))).first()[0] or 0
    joined = lines.join(F.broadcast(common) if size <= BROADCAST_BYTES else common, "host", "left")
    left = F.when(F.col("common").isNull(), F.col("lines")).otherwise(F.filter("lines", lambda x: ~F.array_contains("common", x)))
    return joined.withColumn("left", left).select("id", "host", F.size("lines").alias("n_lines"), (F.size("lines") - F.size("left")).alias("n_dropped"),
                                                  F.array_join("left", "\n").alias("text"))


def site_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Texts of all crawled pages without their sites' boilerplate."""
    return drop_boilerplate(spark, spark.read.parquet(f"{folder}/pages.parquet")).withColumnRenamed("id", "page_id")
