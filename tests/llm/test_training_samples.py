"""Training samples stay small whatever repeats; the texts are made up."""

from __future__ import annotations

from pyspark.sql import functions as F

from ludex.llm import language_id, text_quality


def test_a_text_repeated_30000_times_is_learned_once(spark):
    copies = spark.range(30_000).select(F.lit("the same words again").alias("text"), F.lit("en").alias("lang"), F.lit(1).alias("grade"))
    others = spark.createDataFrame([(f"ein Satz {i}", "de", 0) for i in range(20)], "text string, lang string, grade int")
    rows = copies.union(others)
    # A limit above the number of rows draws every text.
    languages = language_id.training_sample(rows.select("text", "lang"), {"en": 30_000, "de": 20}, 40_000)
    grades = text_quality.training_sample(rows.select("text", "grade"), 30_020, 40_000)
    assert languages.count() == grades.count() == 21
    model = language_id.fit_languages(rows, fit_rows=40_000)
    assert model.languages == ["de", "en"]
