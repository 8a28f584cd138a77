"""The corpus jobs: each takes a session and the folder that holds the tables.

A job reads whole tables, applies one operator with production settings and
returns the operator's full result as one row per document or page.
"""

from __future__ import annotations

import hashlib
import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabflow.llm import decontaminate, html_text, line_dedup, mixing, pseudonyms, quality_classifier, simhash, suffix_dedup, toxicity, vector_codes, warc
from tabflow.llm import quality_rules as rules
from tabflow.llm.common import landed, sent_if_small
from tabflow.sources.tables import read_table, run_folder


def quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measurements, failure bits and the corpus policy's verdict for every document."""
    docs = read_table(spark, tables_dir, "documents")
    ledger = rules.rule_ledger(docs, toxic=rules.toxic_stems(docs, read_table(spark, tables_dir, "labels")))
    return ledger.select(
        "doc_id", "ledger.n_words", "ledger.word_chars", "ledger.n_symbols", "ledger.n_dup_lines",
        "ledger.n_repeat_words",
        (~rules.passes(F.col("ledger"), "base-1")).alias("base_failed"),
        rules.passes(F.col("ledger"), "corpus-3").alias("kept"),
        F.col("ledger.failed").alias("failed_rules"))


def benchmark_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document are copied from benchmark items, from which, and which items it has nearly."""
    found = decontaminate.contamination(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"), near=True)
    return found.select(
        F.col("key.id").alias("doc_id"), "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated", "near_items")


def boilerplate_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the lines that at least ten sources carry in at least ten texts."""
    docs = read_table(spark, tables_dir, "documents")
    cleaned = line_dedup.remove_widespread_lines(docs, length="n_chars", n_removed="n_lines_removed")
    return cleaned.select("doc_id", "source", "n_lines_removed", "n_chars", "text")


#: Target weights of the training mixture; sources within a language weigh the same.
MIXTURE = {"crawl": 0.4, "curated": 0.6,
           "crawl/en": 0.6, "crawl/de": 0.15, "crawl/fr": 0.15, "crawl/es": 0.1,
           "curated/en": 0.5, "curated/de": 0.2, "curated/fr": 0.2, "curated/es": 0.1}


def mixture_levels() -> list[Column]:
    """Domain, language and source; `src0` is the general crawl, all other sources are curated."""
    return [F.when(F.col("source") == "src0", "crawl").otherwise("curated"), F.col("lang"), F.col("source")]


def training_mixture(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents that make up a mixture with the target weights, and how often each is used."""
    docs = read_table(spark, tables_dir, "documents")
    return mixing.mix(docs, mixture_levels(), MIXTURE).select("doc_id", "lang", "source", "copies")


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's SimHash fingerprint and its group of near duplicates."""
    groups = simhash.near_duplicate_groups(read_table(spark, tables_dir, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A quality score for every document, learnt from four fifths of the labelled ones."""
    docs = read_table(spark, tables_dir, "documents").withColumn(
        "held_out", F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % 5 == 0)
    described = landed(quality_classifier.document_statistics(docs).select("doc_id", "held_out", "statistics"), "statistics")
    labels = read_table(spark, tables_dir, "labels").select("doc_id", "quality")
    model = quality_classifier.fit(described.filter("NOT held_out").join(labels, "doc_id"), "quality")
    scored = described.withColumn("score", quality_classifier.score(model))
    return scored.select("doc_id", "held_out", "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def pseudonymous_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its personal numbers, dates, addresses and tokens replaced.

    The secret key is the session's `spark.tabflow.pseudonymKey`.  Without it
    each run draws a new key, so that pseudonyms are linked within the run only.
    """
    key = spark.conf.get("spark.tabflow.pseudonymKey", None)
    secret = hashlib.sha256(key.encode()).digest() if key else secrets.token_bytes(32)
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return pseudonyms.pseudonymize(docs, secret, n_values="n_values")


def page_captures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive every page, read the archives back and list the captures in order.

    The table has no capture times, so pages count as fetched one a second in
    the order of their ids.
    """
    path = run_folder(spark, "archives")
    fetched = F.timestamp_seconds(F.lit(1_700_000_000) + F.col("page_id"))
    warc.write_archives(read_table(spark, tables_dir, "pages"), path, record_id="page_id", url="url", payload="html", captured_at=fetched)
    return warc.capture_index(spark, path).select(
        F.col("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", "refers_to",
        "url_key", "captured_at", "archive", "position")


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page."""
    texts = read_table(spark, tables_dir, "pages").select("page_id", "url", html_text.extract_text(F.col("html")).alias("text"))
    return texts.withColumn("n_chars", F.char_length("text").cast("long"))


def repeated_strings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without strings of 400 bytes that occur again anywhere."""
    docs = suffix_dedup.remove_repeats(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    n_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    return docs.select("doc_id", n_bytes.alias("n_bytes"), (n_bytes - F.octet_length("kept")).alias("n_removed"),
                       "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def vector_codebook_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A code of four bytes for every embedding, with its error and that of all embeddings with its label."""
    vectors = read_table(spark, tables_dir, "embeddings").select("vec_id", "embedding", "label")
    coded, books = vector_codes.encode(vectors)
    digest = hashlib.sha256(",".join(map(str, books.reshape(-1).tolist())).encode()).hexdigest()
    per_label = coded.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    digits = F.transform("codes", lambda code: F.lower(F.lpad(F.hex(code), 2, "0")))
    return coded.join(sent_if_small(per_label), F.col("label").eqNullSafe(F.col("of"))).select(
        "vec_id", F.array_join(digits, "").alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256"))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The probability that a document is toxic, learnt from three quarters of the labelled ones."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text").withColumn(
        "held_out", F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % 4 == 2)
    labels = read_table(spark, tables_dir, "labels").select("doc_id", "toxic")
    model = toxicity.fit(docs.filter("NOT held_out").join(labels, "doc_id"), "toxic")
    scored = toxicity.score(docs, model)
    return scored.select("doc_id", "held_out", "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))
