"""The text operators applied to the tables of a snapshot folder: ``(spark, folder) -> DataFrame``."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meteolake.llm import (
    byte_bpe,
    decontamination,
    fingerprints,
    languages,
    licenses,
    merkle,
    personal_data,
    ranked_search,
    sentence_pieces,
    simhash,
    token_files,
    warc,
)
from meteolake.llm.shared import read_table, use_small_batches
from meteolake.session import new_run_dir

BYTE_BPE_RANKS = "byte_bpe_50k.tiktoken"
BYTE_BPE_DEFINITION = "byte_bpe_50k.json"
PIECE_MODEL = "piece_bpe_32k.model"


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """A vocabulary file in ``folder`` or, by default, in the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Encode and decode every document; digests show that ids and bytes survive."""
    use_small_batches(spark)
    ranks = tokenizer_file(BYTE_BPE_RANKS)
    docs = byte_bpe.encode_documents(read_table(spark, folder, "documents").select("doc_id", "text"), ranks)
    docs = byte_bpe.decode_documents(docs.drop("text"), ranks)
    return docs.select("doc_id", "n_tokens", F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def is_held_out(key: Column) -> Column:
    """A fixed third of the documents never teaches a model."""
    return F.coalesce(F.crc32(key.cast("string")) % 3 == 1, F.lit(False))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the language of every document, learning only from labelled documents that are not held out."""
    use_small_batches(spark)
    docs = read_table(spark, folder, "documents")
    model = languages.learn_languages(docs.where(~is_held_out(F.col("doc_id")) & F.col("doc_id").isNotNull()))
    found = docs.select("doc_id", is_held_out(F.col("doc_id")).alias("held_out"),
                        languages.language_column(model, F.col("text")).alias("found"))
    return found.select("doc_id", "held_out", "found.*")


def benchmark_hits(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark passages in every document: hit words and the items they come from."""
    use_small_batches(spark)
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    hits = decontamination.with_passages(docs, read_table(spark, folder, "benchmark"))
    return hits.select("doc_id", "hits.n_words", "hits.n_hit", "hits.n_items", "hits.items_sha256",
                       (F.col("hits.n_hit") > 0).alias("contaminated"))


def personal_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: counts of certain cases and all spans that would be redacted."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    judge = personal_data.learn_spans(docs)
    spans = docs.select("doc_id", personal_data.chosen_spans(F.col("text"), judge).alias("spans"))
    certain = F.filter("spans", lambda s: s["certain"])
    return spans.select(
        "doc_id",
        *[F.size(personal_data.of_kind(certain, k)).cast("long").alias(f"n_{k}") for k in personal_data.KINDS],
        F.sha2(personal_data.spans_text(certain), 256).alias("base_sha256"),
        personal_data.spans_text(F.col("spans")).alias("spans"))


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all documents by SimHash fingerprints."""
    use_small_batches(spark)
    groups = simhash.near_duplicate_groups(read_table(spark, folder, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """The licence of every document (null if none) and all licences found with their lines."""
    docs = read_table(spark, folder, "documents")
    found = docs.select("doc_id", licenses.LicenseScanner(spark).scan(F.col("text")).alias("found"))
    best = licenses.best_license(F.col("found"))
    places = F.transform("found", lambda f: F.concat_ws(":", f["name"], f["first_line"], f["last_line"]))
    return found.select("doc_id", best["name"].alias("license"), best["score"].alias("score"), F.array_join(places, ",").alias("licenses"))


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of every document and of an edited copy, and how alike neighbours are.

    The edit replaces the last third of a text by the beginning of the next document.
    """
    docs = read_table(spark, folder, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    buckets = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    dealt, walk = fingerprints.with_next(docs, key="doc_id", buckets=buckets)
    n = F.length("text")
    third = F.floor(n / 3).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), n - third), F.substring(F.lead("text").over(walk), F.lit(1), third))
    rows = dealt.withColumns({"edited": edited, "n_chars": n.cast("long")}).withColumns({
        "fingerprint": fingerprints.fingerprint(F.col("text")), "edited_fingerprint": fingerprints.fingerprint(F.col("edited"))})
    rows = rows.withColumn("next", F.lead("fingerprint").over(walk)).where("not __carried")
    return rows.select(
        "doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"), "fingerprint", "edited_fingerprint",
        fingerprints.likeness(F.col("fingerprint"), F.col("edited_fingerprint")).alias("near_edited"),
        fingerprints.likeness(F.col("fingerprint"), F.col("next")).alias("near_next"))


def page_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Archive every page in WARC bundles, read the bundles back and report each record."""
    use_small_batches(spark)
    index = warc.write_archives(read_table(spark, folder, "pages"), new_run_dir(spark, "warc"))
    records = warc.read_archives(index, payloads=False)
    page = lambda name: F.expr(f"try_cast(regexp_extract({name}, ':([0-9-]*)>$', 1) as bigint)")
    return records.select(page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", page("refers_to").alias("refers_to"))


def token_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Write every document's token ids to compressed files, read the files back and report each document."""
    use_small_batches(spark)
    shards = token_files.write_token_files(read_table(spark, folder, "documents"), new_run_dir(spark, "tokens"), tokenizer_file(BYTE_BPE_DEFINITION))
    return token_files.read_token_files(shards).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def piece_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Encode every document with the SentencePiece model and decode the ids again; digests stand for ids and text."""
    use_small_batches(spark)
    model = tokenizer_file(PIECE_MODEL)
    docs = sentence_pieces.encode_pieces(read_table(spark, folder, "documents").select("doc_id", "text"), model)
    docs = sentence_pieces.decode_pieces(docs.drop("text"), model)
    return docs.select("doc_id", (F.octet_length("piece_ids") / 4).cast("long").alias("n_tokens"),
                       F.sha2("piece_ids", 256).alias("ids_sha256"), F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))


def benchmark_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The documents most like every benchmark item, to judge by eye what decontamination should catch."""
    use_small_batches(spark)
    return ranked_search.best_documents(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def dataset_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """The manifest of all documents, and a check of every document after a fifth of the texts were put in lower case."""
    docs = read_table(spark, folder, "documents")
    row = ("doc_id", "source", "lang", "n_chars")
    as_made = merkle.row_digest(*row, "text")
    tampered = merkle.row_digest(*row, F.translate("text", UPPER, UPPER.lower()))
    now = F.when(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, tampered).otherwise(as_made)
    found = merkle.manifest(docs, key="doc_id", group="source", leaf=as_made, replacement=now)
    return found.select("doc_id", "leaf", "subroot", "root", F.sha2("proof", 256).alias("proof_sha256"), "folded_root",
                        (F.col("folded_root") == F.col("root")).alias("verified"))
