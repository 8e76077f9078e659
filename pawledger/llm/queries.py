"""The operators of this package applied to whole tables, one job per operator.

Every job is a function of (spark, data_dir) that reads the tables as Parquet
from ``data_dir`` and returns one row per document, page or conversation.
"""

from __future__ import annotations

import zlib

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pawledger.llm import (bpe, exact_dedup, filter_audit, html_wrapper, ngram_join, packing, phrase_index, quality,
                           toxicity, url_trust, warc)
from pawledger.sources.tables import table_path


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, table))


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which document stays of each group of equal texts."""
    return exact_dedup.find_exact_duplicates(read(spark, data_dir, "documents"))


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts and digests of every document's ids and decoded bytes."""
    encoded = bpe.encode_documents(read(spark, data_dir, "documents"))
    return bpe.token_digests(bpe.decode_documents(encoded))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document occurs in benchmark items, and which items those are."""
    index = phrase_index.build_phrase_index(read(spark, data_dir, "documents"))
    spans = phrase_index.find_phrases(index, read(spark, data_dir, "benchmark"))
    return phrase_index.contamination_report(index, spans).select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items").cast("binary"), 256).alias("items_sha256"), "contaminated")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate class of every document: 3-word shingles, Jaccard similarity of at least 0.9."""
    return (ngram_join.near_duplicate_classes(read(spark, data_dir, "documents"), n=3, percent=90)
            .select("doc_id", "n_shingles", "component_id"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """A toxicity score for every document; the model learns from two thirds of the labels, the rest is held out."""
    docs = read(spark, data_dir, "documents")
    model = toxicity_model(spark, docs, data_dir)
    return toxicity.score_documents(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out("doc_id").alias("held_out"), "score",
        (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"))


# Documents scoring at least this much count as toxic.
TOXIC_FROM = 0.7


def held_out(doc_id: str) -> F.Column:
    """True for the third of the documents whose labels are kept for testing."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 3 == 1, F.lit(False))


def toxicity_model(spark: SparkSession, docs: DataFrame, data_dir: str):
    labels = read(spark, data_dir, "labels").filter(~held_out("doc_id"))
    return toxicity.train_model(*toxicity.training_sample(docs, labels))


def quality_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected quality grade of every document, the chance of the best grade, and whether it is selected."""
    docs = read(spark, data_dir, "documents")
    ratings = read(spark, data_dir, "labels").withColumnRenamed("quality", "grade")
    return quality.grade_documents(docs, quality.train_grades(docs, ratings))


# Rules by host suffix and path prefix.
URL_RULES = [url_trust.UrlRule("allow", "org/"), url_trust.UrlRule("block", "example.org/es/"),
             url_trust.UrlRule("block", "example.org/en/1"), url_trust.UrlRule("allow", "com/fr/"),
             url_trust.UrlRule("block", "com/de/")]


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each page is allowed or blocked, by rule or by the trust of its host."""
    return url_trust.judge_pages(read(spark, data_dir, "pages"), URL_RULES)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page and its length in code points."""
    return (html_wrapper.extract_main_text(read(spark, data_dir, "pages"))
            .withColumn("n_chars", F.length("text").cast("long")))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page as read back from compressed web archives."""
    return (warc.read_warc(warc.write_warc(read(spark, data_dir, "pages")))
            .select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"))


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """What five text filters remove in every order of application, per source."""
    return filter_audit.audit_filters(read(spark, data_dir, "documents"), read(spark, data_dir, "labels"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every piece of every document in its sequence of at most 4096 tokens, with a checksum of its ids."""
    def checksums(batches):
        for batch in batches:
            sums = [zlib.crc32(ids.astype("<u4")) for ids in bpe.list_slices(batch.column("token_ids"))]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), pa.array(sums, pa.int64())],
                                             [*kept, "ids_crc32"])

    kept = ["doc_id", "start", "length", "doc_tokens"]
    pieces = packing.token_pieces(read(spark, data_dir, "documents")).mapInArrow(
        checksums, ", ".join(f"{c} long" for c in [*kept, "ids_crc32"]))
    return packing.pack_pieces(pieces)
