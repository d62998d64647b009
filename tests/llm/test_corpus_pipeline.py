"""The stages in order over the small tables."""

from pyspark.sql import functions as F

import corpus_pipeline
from meteolake.llm.queries import is_held_out

from .rows import documents, prose


def test_stages_keep_columns_and_clean_documents(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    columns, before = docs.columns, docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, sf0001)
        assert kept.columns == columns, name
        docs = kept.cache()
        assert 0 < docs.count() <= before, name
        before = docs.count()
    tokens = corpus_pipeline.encode_tokens(spark, docs, sf0001)
    assert tokens.join(docs, "doc_id").where("decoded_sha256 = sha2(text, 256)").count() == before


def test_unlabelled_documents_stay(spark):
    docs = documents(spark, [*(prose(i, 20) for i in range(9)), None, "", "12 + 3", "né"])
    for lang in (F.lit(None).cast("string"), F.when(is_held_out(F.col("doc_id")), "en")):
        kept = corpus_pipeline.keep_identified_languages(spark, docs.withColumn("lang", lang), "").collect()
        assert sorted(r["doc_id"] for r in kept) == [*range(9), 12]
