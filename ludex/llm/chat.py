"""Chat formatting with the perspective rotated through all participants.

A dialogue is rendered once per participant.  That speaker's turns are the assistant's and are to be
learned; everybody else's are turns of named users; system turns stay system turns.  The spans of
characters to learn come with each rendering.

Long dialogues are cut into parts of PART_TURNS turn numbers, so no conversation has to fit one task.
Every part is rendered for all participants of the conversation, also those silent in it, and opens with
the system turns of the parts before, which still hold.

Defined cases: a null role is the speaker "unknown", a null text is empty; turns are ordered by number,
then speaker and text, those without a number last; repeated turns each count; a conversation with
system turns only has no participant and gives no row; chat marks inside texts and names are broken up with
a space, and line breaks in names become spaces, so neither can open a turn of its own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

PART_TURNS = 256
SYSTEM = "system"
_OPEN, _CLOSE = "<|im_start|>", "<|im_end|>"


def _render(turns: Column, speaker: Column) -> Column:
    """Text and learned spans of sorted turns, seen by ``speaker``."""

    def head(turn: Column) -> Column:
        return (F.when(turn["role"] == speaker, F.lit(f"{_OPEN}assistant\n")).when(turn["role"] == SYSTEM, F.lit(f"{_OPEN}system\n"))
                .otherwise(F.concat(F.lit(f"{_OPEN}user name="), turn["role"], F.lit("\n"))))

    def add(acc: Column, turn: Column) -> Column:
        start = acc["at"] + F.length(head(turn))
        end = start + F.length(turn["text"]) + len(_CLOSE)
        spans = F.when(turn["role"] == speaker, F.concat(acc["spans"], F.array(F.struct(start.alias("start"), end.alias("end"))))).otherwise(acc["spans"])
        return F.struct((end + 1).alias("at"), spans.alias("spans"))

    text = F.array_join(F.transform(turns, lambda t: F.concat(head(t), t["text"], F.lit(f"{_CLOSE}\n"))), "")
    none = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int>>").alias("spans"))
    return F.struct(text.alias("text"), F.aggregate(turns, none, add, lambda acc: acc["spans"]).alias("learn"))


def rotate_perspectives(conversations: DataFrame, part_turns: int = PART_TURNS) -> DataFrame:
    """One row per conversation, part and participant: conv_id, part, speaker, n_turns, text and learn."""
    unmarked = lambda c: F.replace(c, F.lit("<|"), F.lit("< |"))
    safe = unmarked(F.coalesce("text", F.lit("")))
    role = unmarked(F.regexp_replace(F.coalesce("role", F.lit("unknown")), r"\R+", " "))
    turn = F.struct(F.col("turn").isNull().alias("last"), F.col("turn").alias("turn"), role.alias("role"), safe.alias("text"))
    part_of = lambda number: F.floor(number / part_turns)
    turns = conversations.select("conv_id", part_of(F.col("turn")).alias("part"), role.alias("role"), turn.alias("said"))
    whole = turns.groupBy(F.col("conv_id").alias("whole_id")).agg(
        F.collect_set(F.when(F.col("role") != SYSTEM, F.col("role"))).alias("speakers"), F.array_sort(F.collect_list(F.when(F.col("role") == SYSTEM, F.col("said")))).alias("system"))
    before = F.filter("system", lambda t: t["turn"].isNotNull() & (F.col("part").isNull() | (part_of(t["turn"]) < F.col("part"))))
    # What a part takes from the whole conversation comes as one more row of it, so the turns are shuffled once.
    heads = (turns.select("conv_id", "part").distinct().join(whole, F.col("conv_id").eqNullSafe(F.col("whole_id")))
             .select("conv_id", "part", F.struct("speakers", before.alias("before")).alias("head")))
    parts = turns.select("conv_id", "part", "said").unionByName(heads, allowMissingColumns=True).groupBy("conv_id", "part").agg(
        F.array_sort(F.collect_list("said")).alias("own"), F.first("head", ignorenulls=True).alias("head"))
    seen = (parts.select("conv_id", "part", F.concat("head.before", "own").alias("turns"), F.explode("head.speakers").alias("speaker"))
            .withColumn("seen", _render(F.col("turns"), F.col("speaker"))))
    return seen.select("conv_id", "part", "speaker", F.size("turns").alias("n_turns"), "seen.text", "seen.learn")


def chat_perspectives(spark: SparkSession, folder: str) -> DataFrame:
    """All conversations, rendered for each of their participants."""
    return rotate_perspectives(spark.read.parquet(f"{folder}/conversations.parquet"))
