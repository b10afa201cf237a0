"""From raw documents to token sequences: the corpus pipeline, stage by stage.

Each stage takes (spark, docs, folder) and returns what it keeps of ``docs``, with the same columns;
the last returns sampled segmentations.  :func:`run` writes every stage's result as Parquet to the
shared folder and reads it back for the next, so a stage starts from stored rows.

Null, empty, repeated and very long texts follow the operators' own rules: texts without a letter have
no language and go first, and an empty table passes through every stage.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

from ludex.llm.decontaminate import clean_documents
from ludex.llm.exact_dedup import keep_new_texts
from ludex.llm.language_id import UNKNOWN, fit_languages, predict_languages
from ludex.llm.near_dedup import keep_one_of_each
from ludex.llm.subword_sampling import MODEL, load_pieces, sample_segmentations
from ludex.plans.common import output_dir, write_and_read


def with_known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that can have a language: all but texts without a letter and those told to be like ones labelled ``und``.

    A low score rejects nothing, as clean short texts have one too; without any label every text with a letter stays.
    """
    found = predict_languages(docs, fit_languages(docs), carry=docs.columns)
    language = found[found.columns[-1]]
    return found.where((language["name"] != UNKNOWN) | (language["score"] == 0)).select(*docs.columns)


def without_exact_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each text."""
    return keep_new_texts(spark, docs, f"corpus_texts_{uuid.uuid4().hex}")


def without_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return keep_one_of_each(spark, docs)


def without_benchmark_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no passage of the benchmark."""
    return clean_documents(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def as_pieces(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Sampled segmentations of every document: doc_id, rank, pieces, log_probability, inclusion."""
    pieces = load_pieces(os.path.join(os.environ["TOKENIZER_DIR"], MODEL))
    return sample_segmentations(docs, pieces).withColumnRenamed("key", "doc_id")


STAGES = [
    ("language", with_known_language),
    ("exact_dedup", without_exact_copies),
    ("near_dedup", without_near_copies),
    ("decontaminate", without_benchmark_passages),
    ("encode", as_pieces),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of a folder of tables."""
    docs, base = spark.read.parquet(f"{folder}/documents.parquet"), output_dir(spark, "corpus_pipeline")
    for name, stage in STAGES:
        docs = write_and_read(spark, stage(spark, docs, folder), f"{base}/{name}")
    return docs
