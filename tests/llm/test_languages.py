"""Language identification: held-out accuracy, mixtures and odd rows."""

from pyspark.sql import functions as F

from meteolake.llm import queries
from meteolake.llm.languages import UNDETERMINED, LanguageModel, language_column, learn_languages

from .rows import documents


def test_held_out_accuracy(spark, sf001):
    truth = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "lang")
    rows = queries.document_languages(spark, sf001).join(truth, "doc_id").where("held_out").collect()
    assert len(rows) > 200
    assert sum(r["lang"] == r["lang_pred"] for r in rows) / len(rows) > 0.98


def test_mixture_finds_both_languages_and_their_shares(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    model = learn_languages(docs)
    words = {r["lang"]: r["words"] for r in docs.where("length(text) > 3000").groupBy("lang").agg(
        F.slice(F.split(F.first("text"), " "), 1, 300).alias("words")).collect()}
    mixed = " ".join(words["en"][:300] + words["de"][:100])
    share = dict(zip(model.languages, model.shares([mixed])[0], strict=True))
    assert abs(share["en"] - 0.75) < 0.08 and abs(share["de"] - 0.25) < 0.08
    assert share["fr"] == share["es"] == 0


def test_odd_rows_and_an_empty_model(spark, sf001):
    docs = documents(spark, [None, "", "123 !?", "the"], lang=None, score=9)
    model = learn_languages(spark.read.parquet(f"{sf001}/documents.parquet"))
    found = [r["x"] for r in docs.select(language_column(model, F.col("text")).alias("x")).collect()]
    assert [(x["lang_pred"], x["score"]) for x in found[:3]] == [(UNDETERMINED, 0.0)] * 3
    assert found[3]["lang_pred"] == "en" and 0 < found[3]["score"] <= 1
    nothing = learn_languages(docs.withColumn("lang", F.lit(None).cast("string")))
    assert nothing.languages == () and isinstance(nothing, LanguageModel)
    assert docs.select(language_column(nothing, F.col("text"))["lang_pred"]).distinct().collect()[0][0] == UNDETERMINED
