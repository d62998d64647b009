"""Turn raw documents into training tokens: one call runs every stage over the whole table.

Each stage takes ``(spark, docs, sf_dir)`` and returns a DataFrame that is written as
Parquet and read again as the next stage's ``docs``. All stages but the last keep the
columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meteolake.llm import byte_bpe, decontamination, languages, personal_data, simhash
from meteolake.llm.queries import BYTE_BPE_RANKS, is_held_out, tokenizer_file
from meteolake.llm.shared import read_table, use_small_batches, written


def keep_identified_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in no language at all; fill in the language where it is missing.

    Where no document teaches a language, every text with a letter stays and missing languages stay missing.
    """
    use_small_batches(spark)
    model = languages.learn_languages(docs.where(~is_held_out(F.col("doc_id")) & F.col("doc_id").isNotNull()))
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = docs.withColumn("__lang", languages.language_column(model, F.col("text"))["lang_pred"])
    return (found.where(F.col("__lang") != languages.UNDETERMINED)
            .withColumn("lang", F.coalesce("lang", "__lang")).select(docs.columns))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of every near-duplicate group."""
    use_small_batches(spark)
    return simhash.keep_one_of_each_group(docs)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a passage of ten benchmark words; shorter items may occur by chance. Null texts stay."""
    use_small_batches(spark)
    return decontamination.remove_contaminated(docs, read_table(spark, sf_dir, "benchmark"), least_words=decontamination.WINDOW)


def redact_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data by its kind and bring the character count up to date; null texts stay null, without a count."""
    return personal_data.redact_documents(docs).withColumn("n_chars", F.length("text").cast("long"))


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, with the digest of the text they decode to."""
    use_small_batches(spark)
    ranks = tokenizer_file(BYTE_BPE_RANKS)
    encoded = byte_bpe.encode_documents(docs.select("doc_id", "lang", "source", "text"), ranks)
    decoded = byte_bpe.decode_documents(encoded.drop("text"), ranks)
    return decoded.select("doc_id", "lang", "source", "n_tokens", "token_ids", F.sha2("decoded", 256).alias("decoded_sha256"))


STAGES = [
    ("language identification", keep_identified_languages),
    ("near-duplicate removal", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_passages),
    ("personal data redaction", redact_personal_data),
    ("token encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages in order over ``documents``; each result is written before the next stage reads it."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
