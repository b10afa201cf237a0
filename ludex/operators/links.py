"""Link-type resolution over a log of single-map lookup attempts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ludex.functions.values import blank_to_null


def resolve_link_types(attempts: DataFrame) -> DataFrame:
    """Per map: resolved at the first 200 attempt with a mnemonic unless an earlier attempt
    failed with a status other than 200 and 400.

    ``hint`` is the type named by the first 400 attempt whose message contains
    ``wrong_link_type`` (the text after ``has type `` up to the next comma).
    """
    msg = F.col("b.errorMessage")
    resolving = (F.col("status") == 200) & blank_to_null(F.col("b.mnemonic")).isNotNull()
    blocking = ~F.col("status").isin(200, 400)
    hinted = (F.col("status") == 400) & F.coalesce(msg.contains("wrong_link_type"), F.lit(False))
    hint_text = F.when(msg.contains("has type "), F.regexp_extract(msg, r"has type ([^,]*)", 1))
    per_map = attempts.groupBy("map_id").agg(
        F.min(F.when(resolving, F.struct("seq", "link_type", F.col("b.version").alias("version")))).alias("ok"),
        F.min(F.when(blocking, F.col("seq"))).alias("blocked_at"),
        F.min(F.when(hinted, F.struct("seq", hint_text.alias("hint")))).alias("h"),
    )
    resolved = F.col("ok").isNotNull() & (F.col("blocked_at").isNull() | (F.col("blocked_at") > F.col("ok.seq")))
    return per_map.select(
        "map_id", resolved.alias("resolved"), F.when(resolved, F.col("ok.link_type")).alias("link_type"),
        F.col("h.hint").alias("hint"), F.when(resolved, F.col("ok.version")).alias("payload_version"))
