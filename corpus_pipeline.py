"""From raw documents to tokens: toxicity filter, deduplication, decontamination and encoding.

``STAGES`` lists the stages in order. Each is a function of (spark, docs,
data_dir) whose result is written as Parquet and read again as the next one's
documents; ``run`` does this for the ``documents`` table of ``data_dir``. The
filtering stages return the rows they keep with all their columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pawledger.llm import bpe, exact_dedup, ngram_join, phrase_index, queries, toxicity
from pawledger.operators.joins import checked_broadcast
from pawledger.session import new_work_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents scoring below the toxicity threshold."""
    model = queries.toxicity_model(spark, docs, data_dir)
    scored = toxicity.score_documents(docs, model, "_toxicity")
    return scored.filter(F.col("_toxicity") < queries.TOXIC_FROM).drop("_toxicity")


def drop_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of texts that differ in white space at most."""
    return exact_dedup.drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each class whose five-word shingles agree to 80 % or more."""
    return ngram_join.drop_near_duplicates(docs, n=5, percent=80)


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents of which less than a twentieth of the words repeats benchmark passages."""
    # The verdict depends on the text alone, so a hash of the text stands for the document.
    keyed = docs.select(F.xxhash64("text").alias("doc_id"), "text")
    index = phrase_index.build_phrase_index(keyed)
    spans = phrase_index.find_phrases(index, queries.read(spark, data_dir, "benchmark"))
    flagged = checked_broadcast(phrase_index.contamination_report(index, spans).filter("contaminated")
                                .select(F.col("doc_id").alias("_text_key")).distinct(), materialize=True)
    return docs.join(flagged, F.xxhash64(docs["text"]) == F.col("_text_key"), "left_anti")


def tokenize(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """doc_id and token_ids of every document."""
    return bpe.encode_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("exact copies", drop_copies),
    ("near copies", drop_near_copies),
    ("benchmark passages", drop_contaminated),
    ("tokens", tokenize),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``data_dir`` and return the last one's result."""
    folder = new_work_dir(spark, "corpus")
    docs = queries.read(spark, data_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
