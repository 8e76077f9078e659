"""Exact deduplication of documents that splits off the most frequent texts.

Two texts are equal when they are identical after deleting ASCII white space.
Each text is reduced to the SHA-256 digest of that form. Digests of very common
texts would pile up in single tasks if all rows were shuffled by digest, so:

1. a frequent-items sketch (Spark's ``approx_top_k``, a Misra-Gries summary
   merged over all partitions) names the candidate heavy digests;
2. an exact, map-side combined aggregation verifies them and finds the winner
   of each; this table has at most ``heavy_items`` rows and is broadcast;
3. copies of heavy digests are settled on the map side against the broadcast
   winners, and only the remaining digests are shuffled. A digest that the
   sketch did not name covers at most about one row in ``tracked_items``.

Of equal texts the row with the most code points in its original text stays,
then the one with the smallest ``doc_id``. A NULL text counts as empty, so all
NULL, empty and white-space-only texts are copies of each other; a NULL
``doc_id`` loses every tie; of fully repeated rows exactly one stays. An empty
table gives an empty result. Columns besides ``doc_id`` and ``text`` may have
any name except the temporary ones, which start with ``_dedup_``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pawledger.session import checkpointed

# Digests broadcast as heavy at most, and counters of the frequent-items sketch.
HEAVY_ITEMS = 1_000
TRACKED_ITEMS = 20_000


def text_digest(text) -> F.Column:
    """Lower-case hex SHA-256 of a text without ASCII white space."""
    bare = F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", "")
    return F.sha2(bare.cast("binary"), 256)


def _rank_columns(doc_id: str, n_chars: str) -> list:
    """The order in which equal texts are preferred, as sortable columns."""
    return [-F.col(n_chars), F.col(doc_id).isNull(), F.col(doc_id)]


def read_digests(docs: DataFrame) -> DataFrame:
    """doc_id, n_chars, text_sha256 and a row number of every document, computed once."""
    return checkpointed(docs.select("doc_id", F.length(F.coalesce(F.col("text"), F.lit(""))).alias("n_chars"),
                                    text_digest(F.col("text")).alias("text_sha256"))
                        .withColumn("row", F.monotonically_increasing_id()))


def heavy_winners(digests: DataFrame, heavy_items: int = HEAVY_ITEMS, tracked_items: int = TRACKED_ITEMS) -> DataFrame:
    """Verified winners of the most frequent digests: text_sha256, keep_id, keep_row and the exact group_size.

    ``digests`` comes from ``read_digests``. The result has at most ``heavy_items`` rows.
    """
    named = (digests.agg(F.expr(f"approx_top_k(text_sha256, {heavy_items}, {tracked_items})").alias("top"))
             .select(F.explode("top").alias("top")).filter("top.count > 1")
             .select(F.col("top.item").alias("text_sha256")))
    rank = [column.alias(f"r{i}") for i, column in enumerate([*_rank_columns("doc_id", "n_chars"), F.col("row")])]
    return checkpointed(digests.join(F.broadcast(named), "text_sha256")
                        .groupBy("text_sha256")
                        .agg(F.min(F.struct(*rank)).alias("best"), F.count(F.lit(1)).alias("group_size"))
                        .select("text_sha256", F.col("best.r2").alias("keep_id"), F.col("best.r3").alias("keep_row"),
                                "group_size"))


def find_exact_duplicates(docs: DataFrame, heavy_items: int = HEAVY_ITEMS,
                          tracked_items: int = TRACKED_ITEMS) -> DataFrame:
    """One row per document: doc_id, keep_id, group_size, kept and text_sha256."""
    digests = read_digests(docs)
    winners = heavy_winners(digests, heavy_items, tracked_items)
    marked = digests.join(F.broadcast(winners), "text_sha256", "left")
    heavy = marked.filter("group_size IS NOT NULL").withColumn("kept", F.col("row") == F.col("keep_row"))
    group = Window.partitionBy("text_sha256")
    ranked = group.orderBy(*_rank_columns("doc_id", "n_chars"), "row")
    rest = (marked.filter("group_size IS NULL")
            .withColumn("rank", F.row_number().over(ranked))
            .withColumn("keep_id", F.first("doc_id").over(ranked))
            .withColumn("group_size", F.count(F.lit(1)).over(group))
            .withColumn("kept", F.col("rank") == 1))
    columns = ["doc_id", "keep_id", "group_size", "kept", "text_sha256"]
    return heavy.select(columns).unionByName(rest.select(columns))


def drop_exact_duplicates(docs: DataFrame, heavy_items: int = HEAVY_ITEMS,
                          tracked_items: int = TRACKED_ITEMS) -> DataFrame:
    """The documents without their exact copies, with all their columns.

    Copies of heavy texts are dropped before anything is shuffled; the other
    rows are shuffled once, by digest.
    """
    columns = docs.columns
    winners = heavy_winners(read_digests(docs), heavy_items, tracked_items).select(
        F.col("text_sha256").alias("_dedup_sha"), F.col("keep_id").alias("_dedup_keep"),
        F.lit(True).alias("_dedup_heavy"))
    left = (docs.withColumn("_dedup_sha", text_digest(F.col("text")))
            .withColumn("_dedup_chars", F.length(F.coalesce(F.col("text"), F.lit(""))))
            .join(F.broadcast(winners), "_dedup_sha", "left")
            .filter(F.col("_dedup_heavy").isNull() | F.col("doc_id").eqNullSafe(F.col("_dedup_keep"))))
    ranked = Window.partitionBy("_dedup_sha").orderBy(*_rank_columns("doc_id", "_dedup_chars"))
    return (left.withColumn("_dedup_rank", F.row_number().over(ranked)).filter("_dedup_rank = 1")
            .select(*[F.col(f"`{c}`") for c in columns]))
