"""A distributed positional inverted index over documents, and phrase search in it.

``build_phrase_index`` tokenises every document once and stores, shard by
shard, the postings of all its words: for each term the ascending positions at
which it occurs. A shard covers about ``SHARD_WORDS`` words of whole documents,
so the index is split by document, grows with the corpus and needs no shuffle.

``find_phrases`` looks up phrases of up to ``window`` consecutive words. In each
shard a phrase starts from the postings of its rarest term; the candidate start
positions are then intersected with the offset-adjusted postings of its other
terms, from rare to common. With ``slack`` above 0 each term may lie up to that
many words from its place, which gives proximity matches beside the exact ones.

Words are runs of ASCII letters and digits and of all non-ASCII characters, with
A-Z lower-cased. A NULL or empty text has no words and never matches. A phrase
longer than ``window`` words is searched as all its windows; a shorter one is a
single window. Repeated documents and repeated phrases each count for
themselves. An empty corpus gives an empty index, and an empty phrase table
gives no match. Only the named columns are read.
"""

from __future__ import annotations

from collections import defaultdict
from itertools import chain, count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pawledger.llm.batches import utf8_values
from pawledger.session import checkpointed, new_work_dir

# Words per index shard; a longer document has a shard of its own.
SHARD_WORDS = 250_000

# Shards written, and later read, at once. A shard takes a few megabytes, and Parquet
# would otherwise gather a hundred of them per task before it looks at their size.
GROUP_SHARDS = 4

# Phrases searched in one pass over the index; a larger table is searched in blocks.
BLOCK_PHRASES = 20_000

# Candidate positions examined at once.
CANDIDATE_BLOCK = 2_000_000

WINDOW_WORDS = 13

# A-Z to a-z; every other ASCII character that is neither letter nor digit to a blank.
WORD_BYTES = bytes((b + 32 if 65 <= b <= 90 else b) if b >= 128 or chr(b).isalnum() else 32 for b in range(256))

INDEX_SCHEMA = ("shard long, doc_ids array<long>, doc_words array<int>, terms array<binary>, "
                "first_posting array<int>, positions array<int>")


def words(text: bytes) -> list[bytes]:
    """The normalised words of a UTF-8 text."""
    return text.translate(WORD_BYTES).split()


def index_shard(shard: int, doc_ids: list, texts: list[list[bytes]]) -> pa.RecordBatch:
    """One index row: the positional postings of some documents' words."""
    numbering = defaultdict(count().__next__)
    lengths = [len(t) for t in texts]
    ids = np.fromiter(map(numbering.__getitem__, chain.from_iterable(texts)), np.int64, sum(lengths))
    # Sorting (term, position) pairs packed in one integer is much faster than a stable argsort.
    order = (np.sort(ids << 32 | np.arange(len(ids))) & 0xFFFFFFFF).astype(np.int32)
    first = np.concatenate([[0], np.cumsum(np.bincount(ids, minlength=len(numbering)))]).astype(np.int32)
    row = {"shard": pa.array([shard], pa.int64()), "doc_ids": _one_list(pa.array(doc_ids, pa.int64())),
           "doc_words": _one_list(pa.array(lengths, pa.int32())),
           "terms": _one_list(pa.array(list(numbering), pa.binary())), "first_posting": _one_list(pa.array(first)),
           "positions": _one_list(pa.array(order))}
    return pa.RecordBatch.from_arrays(list(row.values()), list(row))


def _one_list(values: pa.Array) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values)


def build_phrase_index(docs: DataFrame, path: str | None = None, shard_words: int = SHARD_WORDS) -> DataFrame:
    """Store the positional index of ``docs`` (doc_id, text) as Parquet and return it.

    ``path`` must be new; by default a fresh folder under the cluster's shared folder is taken.
    """
    def index(batches):
        from pyspark import TaskContext

        numbers = count(TaskContext.get().partitionId() << 32)
        ids, texts, held = [], [], 0
        for batch in batches:
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), utf8_values(batch.column("text")), strict=True):
                found = words(text)
                if held and held + len(found) > shard_words:
                    yield index_shard(next(numbers), ids, texts)
                    ids, texts, held = [], [], 0
                ids.append(doc_id)
                texts.append(found)
                held += len(found)
        if ids:
            yield index_shard(next(numbers), ids, texts)

    spark = docs.sparkSession
    path = path or new_work_dir(spark, "phrase-index")
    (docs.selectExpr("cast(doc_id as long) doc_id", "text").mapInArrow(index, INDEX_SCHEMA)
     .write.option("parquet.block.row.count.limit", GROUP_SHARDS).parquet(path))
    return spark.read.parquet(path)


class PhraseBlock:
    """The windows of a block of phrases, as term numbers."""

    def __init__(self, phrases: list[tuple[int, bytes]], window: int):
        numbering = defaultdict(count().__next__)
        owners, rows, lengths = [], [], []
        for item, (_, text) in enumerate(phrases):
            ids = [numbering[w] for w in words(text)]
            for start in range(max(1, len(ids) - window + 1) if ids else 0):
                part = ids[start:start + window]
                owners.append(item)
                lengths.append(len(part))
                rows.append(part + [-1] * (window - len(part)))
        self.item_ids = [item_id for item_id, _ in phrases]
        self.terms = pa.array(list(numbering), pa.binary())
        self.owner = np.array(owners, np.int64)
        self.length = np.array(lengths, np.int64)
        self.window = np.array(rows, np.int64).reshape(-1, window)

    def search(self, terms: pa.Array, first: np.ndarray, positions: np.ndarray, n_words: int, slack: int = 0):
        """Window numbers, start positions and total displacement of all matches in one shard."""
        known = pc.index_in(self.terms, value_set=terms).fill_null(-1).to_numpy(zero_copy_only=False).astype(np.int64)
        if not len(self.window) or not n_words:
            return np.empty((3, 0), np.int64)
        local = np.where(self.window >= 0, known[self.window], -2)
        possible = np.flatnonzero((local != -1).all(axis=1))
        local = local[possible]
        frequency = np.where(local >= 0, first[local + 1] - first[local], np.iinfo(np.int64).max)
        by_rarity = np.argsort(frequency, axis=1, kind="stable")
        # All postings as one ascending list of (term, position) keys.
        keys = np.repeat(np.arange(len(first) - 1, dtype=np.int64), np.diff(first)) * n_words + positions
        found = []
        seeds = frequency.min(axis=1) if len(local) else np.empty(0, np.int64)
        blocks = np.split(np.arange(len(possible)),
                          np.flatnonzero(np.diff(np.cumsum(seeds) // CANDIDATE_BLOCK)) + 1) if len(possible) else []
        for block in blocks:
            offset = by_rarity[block, 0]
            term = local[block, offset]
            per_window = seeds[block]
            row = np.repeat(np.arange(len(block)), per_window)
            within = np.arange(per_window.sum()) - np.repeat(np.cumsum(per_window) - per_window, per_window)
            start = positions[first[term][row] + within].astype(np.int64) - offset[row]
            moved = np.zeros(len(start), np.int64)
            for rank in range(1, self.window.shape[1]):
                offset = by_rarity[block, rank][row]
                term = local[block][row, offset]
                used = term >= 0
                away = np.zeros(len(start), np.int64)
                away[used] = distance(keys, term[used], start[used] + offset[used], n_words)
                fits = away <= slack
                row, start, moved = row[fits], start[fits], moved[fits] + away[fits]
            found.append(np.stack([possible[block[row]], start, moved]))
        return np.concatenate(found, axis=1) if found else np.empty((3, 0), np.int64)


def distance(keys: np.ndarray, term: np.ndarray, position: np.ndarray, n_words: int) -> np.ndarray:
    """How far the nearest posting of each term lies from the expected position."""
    far = np.int64(1) << 40
    wanted = term * n_words + position
    at = np.searchsorted(keys, wanted)
    result = np.full(len(wanted), far)
    for neighbour in (at - 1, at):
        inside = (neighbour >= 0) & (neighbour < len(keys))
        key = keys[np.clip(neighbour, 0, len(keys) - 1)]
        same = inside & (key // n_words == term)
        result = np.where(same, np.minimum(result, np.abs(key - wanted)), result)
    return np.where((position >= 0) & (position < n_words), result, far)


def find_phrases(index: DataFrame, phrases: DataFrame, window: int = WINDOW_WORDS, slack: int = 0,
                 block_phrases: int = BLOCK_PHRASES) -> DataFrame:
    """Spans of words in indexed documents that match a window of a phrase.

    ``phrases`` has the columns item_id and text. Returned are shard and doc
    (the document's place in the index), doc_id, item_id, first_word and
    last_word (positions in the document) and exact. Overlapping exact matches
    of one phrase are merged into one span.
    """
    spark = index.sparkSession
    result = None
    for block in phrase_blocks(phrases, block_phrases):
        shared = spark.sparkContext.broadcast(PhraseBlock(block, window))
        spans = (index.select("shard", "doc_ids", "doc_words", "terms", "first_posting", "positions")
                 .mapInArrow(lambda batches, shared=shared: search_batches(batches, shared.value, slack), SPAN_SCHEMA))
        result = spans if result is None else result.unionByName(spans)
    return result if result is not None else spark.createDataFrame([], SPAN_SCHEMA)


SPAN_SCHEMA = "shard long, doc int, doc_id long, item_id long, first_word int, last_word int, exact boolean"


def phrase_blocks(phrases: DataFrame, block_phrases: int):
    """Blocks of at most ``block_phrases`` (item_id, text) pairs; the driver holds one block at a time."""
    block = []
    for row in phrases.selectExpr("cast(item_id as long) item_id", "text").toLocalIterator():
        block.append((row[0], (row[1] or "").encode()))
        if len(block) == block_phrases:
            yield block
            block = []
    if block:
        yield block


def search_batches(batches, phrases: PhraseBlock, slack: int):
    for batch in batches:
        for row in range(batch.num_rows):
            shard, doc_ids, doc_words, terms, first, positions = (batch.column(c)[row] for c in range(6))
            ends = np.cumsum(doc_words.values.to_numpy().astype(np.int64))
            n_words = int(ends[-1]) if len(ends) else 0
            window, start, moved = phrases.search(terms.values, first.values.to_numpy().astype(np.int64),
                                                  positions.values.to_numpy(), n_words, slack)
            last = start + phrases.length[window] - 1
            doc = np.searchsorted(ends, start, side="right")
            inside = (start >= 0) & (last < n_words)
            inside[inside] = last[inside] < ends[doc[inside]]
            doc, start, last = doc[inside], start[inside], last[inside]
            owner, exact = phrases.owner[window[inside]], moved[inside] == 0
            doc, owner, start, last, exact = merged(doc, owner, start, last, exact)
            begins = np.concatenate([[0], ends])[doc]
            columns = [pa.array(np.full(len(doc), shard.as_py()), pa.int64()), pa.array(doc, pa.int32()),
                       doc_ids.values.take(pa.array(doc, pa.int64())), pa.array([phrases.item_ids[i] for i in owner], pa.int64()),
                       pa.array(start - begins, pa.int32()), pa.array(last - begins, pa.int32()), pa.array(exact, pa.bool_())]
            yield pa.RecordBatch.from_arrays(columns, ["shard", "doc", "doc_id", "item_id", "first_word", "last_word", "exact"])


def merged(doc, owner, start, last, exact):
    """Join overlapping or touching exact matches of one phrase in one document; proximity matches stay apart."""
    order = np.lexsort((start, exact, owner, doc))
    doc, owner, start, last, exact = (x[order] for x in (doc, owner, start, last, exact))
    if not len(doc):
        return doc, owner, start, last, exact
    # Windows of one phrase in a document mostly have the same length, so the running maximum of their ends is exact.
    new = np.ones(len(doc), bool)
    new[1:] = ((doc[1:] != doc[:-1]) | (owner[1:] != owner[:-1]) | ~exact[1:] | ~exact[:-1]
               | (start[1:] > last[:-1] + 1))
    first = np.flatnonzero(new)
    return doc[first], owner[first], start[first], np.maximum.reduceat(last, first), exact[first]


def contamination_report(index: DataFrame, spans: DataFrame, words_per_hit: int = 20) -> DataFrame:
    """Per indexed document: its words, the words inside exact matches, the matching items and a verdict.

    A document is contaminated when at least one word in ``words_per_hit``, and
    not none, lies inside a match. Overlapping spans count each word once.
    """
    key = ["shard", "doc"]
    exact = checkpointed(spans.filter("exact"))  # read for the words and for the items, searched once
    before = (Window.partitionBy(*key).orderBy("first_word", "last_word")
              .rowsBetween(Window.unboundedPreceding, -1))
    hit = (exact.groupBy(*key, "first_word").agg(F.max("last_word").alias("last_word"))
           .withColumn("seen", F.coalesce(F.max("last_word").over(before), F.lit(-1)))
           .groupBy(*key).agg(F.sum(F.greatest(F.lit(0), F.col("last_word") - F.greatest("first_word", F.col("seen") + 1) + 1))
                              .alias("n_hit")))
    items = (exact.select(*key, F.col("item_id").cast("string").alias("item")).distinct()
             .groupBy(*key).agg(F.array_sort(F.collect_list("item")).alias("items")))
    docs = (index.select("shard", F.posexplode(F.arrays_zip("doc_ids", "doc_words")).alias("doc", "d"))
            .select("shard", "doc", F.col("d.doc_ids").alias("doc_id"), F.col("d.doc_words").cast("long").alias("n_words")))
    n_hit = F.coalesce("n_hit", F.lit(0)).cast("long")
    return (docs.join(hit.join(items, key), key, "left")
            .select("doc_id", "n_words", n_hit.alias("n_hit"),
                    F.coalesce("items", F.array().cast("array<string>")).alias("items"),
                    ((n_hit > 0) & (n_hit * words_per_hit >= F.col("n_words"))).alias("contaminated")))
