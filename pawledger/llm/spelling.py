"""Spelling variants of frequent words, grouped through an index of variable-length grams.

Two words are near if they differ by one inserted, deleted or replaced letter.

1. *Dictionary.* Grams of one to three letters that are frequent in the
   vocabulary are too common to tell words apart; an index gram grows letter by
   letter until it is not among them.
2. *Decomposition.* Every letter of a word begins one gram. A gram depends on its
   own letters only, so one edit changes just the grams that contain its place.
   The largest number of grams that any single edit can change is the word's bound.
3. *Merging.* One edit leaves the first or the second half of the shorter word
   as it is. Words are dealt to tasks by these halves, and each task indexes the
   grams of the other half. A word with bound b reads the lists of its b + 1 rarest
   grams: one of them is unchanged in every near word.
4. *Verification.* Candidates are compared letter by letter.

A word's *form* is its commonest near word, if that is common enough; following
forms leads to the word's *root*. NULL and empty texts have no words, repeated
rows count each time, and an empty table gives an empty result. Only ``text`` is
read, so other columns may have any name.
"""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pawledger.llm.batches import utf8_values, whole_groups
from pawledger.llm.ngram_join import ODD, mix
from pawledger.session import checkpointed

# Runs of Latin letters (A-Z, a-z and U+00C0 to U+00FF) in UTF-8.
LETTER_RUNS = re.compile(rb"(?:[A-Za-z]|\xc3[\x80-\xbf])+")

# A form occurs at least this many times as often as its variant.
FORM_RATIO = 5

# Letters in an index gram, at most.
LONGEST_GRAM = 4

# A gram is frequent from this share of all grams of its length; so there are fewer than 1 / share of each length.
FREQUENT_SHARE = 1 / 20_000

# Stands behind the last letter of a word.
END = 1

# Pairs of words compared at once.
PAIRS_AT_ONCE = 1_000_000


def count_words(docs: DataFrame, min_length: int = 6, min_count: int = 5) -> DataFrame:
    """``word`` and its number of occurrences ``n`` for every word long and frequent enough; A-Z are lower-cased."""
    def count(batches):
        for batch in batches:
            found = Counter()
            for text in utf8_values(batch.column("text")):
                found.update(LETTER_RUNS.findall(text.lower()))
            words = [w for w in found if len(w) >= min_length]
            yield pa.RecordBatch.from_arrays([pa.array(words, pa.binary()).cast(pa.string()),
                                              pa.array([found[w] for w in words], pa.int64())], ["word", "n"])

    return (docs.select("text").mapInArrow(count, "word string, n long").filter(F.length("word") >= min_length)
            .groupBy("word").agg(F.sum("n").alias("n")).filter(F.col("n") >= min_count))


def letter_codes(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The words' code points, one row each, with END behind the last letter, and their lengths."""
    letters = np.array(words, dtype=str)
    width = letters.dtype.itemsize // 4
    codes = np.zeros((len(words), width + LONGEST_GRAM), np.uint64)
    codes[:, :width] = letters.view(np.uint32).reshape(len(words), width)
    lengths = (codes > 0).sum(axis=1)
    codes[np.arange(len(words)), lengths] = END
    return codes, lengths


def backwards(codes: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The same words from their last letter to their first."""
    places = np.arange(codes.shape[1])
    turned = np.take_along_axis(codes, np.maximum(lengths[:, None] - 1 - places, 0), axis=1)
    return np.where(places < lengths[:, None], turned, np.where(places == lengths[:, None], END, 0)).astype(np.uint64)


def grow(grams: np.ndarray, codes: np.ndarray, size: int) -> np.ndarray:
    """Hashes of the grams of ``size`` letters from those with one letter less."""
    return mix(grams * ODD[1] + codes[:, size - 1:size - 1 + grams.shape[1]] + np.uint64(size))


def frequent_grams(words: DataFrame, share: float = FREQUENT_SHARE) -> np.ndarray:
    """Hashes of the grams, in either reading direction, that begin at more than ``share`` of all letters."""
    def count(batches):
        for batch in batches:
            if not batch.num_rows:
                continue
            codes, lengths = letter_codes(batch.column("word").to_pylist())
            found = []
            for letters in (codes, backwards(codes, lengths)):
                inside = np.arange(codes.shape[1] - LONGEST_GRAM) < lengths[:, None]
                grams = np.zeros(inside.shape, np.uint64)
                for size in range(1, LONGEST_GRAM):
                    grams = grow(grams, letters, size)
                    found.append(grams[inside])
            values, n = np.unique(np.concatenate(found), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(values.view(np.int64)), pa.array(n)], ["gram", "n"])

    letters = words.agg(F.sum(F.length("word"))).first()[0] or 0
    rows = (words.select("word").mapInArrow(count, "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n"))
            .filter(F.col("n") > 2 * share * letters).select("gram").collect())
    return np.sort(np.array([r[0] for r in rows], np.int64).view(np.uint64))


def variable_grams(codes: np.ndarray, most: np.ndarray, frequent: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash and size of the gram that begins at each letter, of at most ``most`` letters in each row."""
    grams = np.zeros((len(codes), codes.shape[1] - LONGEST_GRAM), np.uint64)
    sizes, open_ = np.zeros(grams.shape, np.int64), np.ones(grams.shape, bool)
    for size in range(1, LONGEST_GRAM + 1):
        grams = np.where(open_, grow(grams, codes, size), grams)
        sizes += open_
        known = frequent[np.minimum(np.searchsorted(frequent, grams), len(frequent) - 1)] == grams \
            if len(frequent) else np.zeros(grams.shape, bool)
        open_ &= known & (codes[:, size - 1:size - 1 + grams.shape[1]] != END) & (size < most[:, None])
    return grams, sizes


def edit_bounds(sizes: np.ndarray, inside: np.ndarray) -> np.ndarray:
    """The largest number of a word's grams (those ``inside``) that contain one letter."""
    covering = np.zeros(sizes.shape, np.int64)
    for reach in range(min(LONGEST_GRAM, sizes.shape[1])):
        covering[:, reach:] += (inside & (sizes > reach))[:, :sizes.shape[1] - reach]
    return covering.max(axis=1, initial=0)


def shared_ends(codes: np.ndarray, lengths: np.ndarray, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Letters that words ``a`` share with words ``b``, as long or one longer, from the first and from the last on."""
    width = codes.shape[1] - 1
    places, size = np.arange(width), lengths[a][:, None]
    left, right = codes[a][:, :width], codes[b]
    differs = (left != right[:, :width]) & (places < size)
    before = np.where(differs.any(axis=1), differs.argmax(axis=1), size[:, 0])
    longer = (lengths[b] > lengths[a])[:, None]
    differs = (left != np.where(longer, right[:, 1:], right[:, :width])) & (places < size)
    last = width - 1 - differs[:, ::-1].argmax(axis=1)
    return before, np.where(differs.any(axis=1), size[:, 0] - 1 - last, size[:, 0])


def near_pairs(codes: np.ndarray, lengths: np.ndarray, group: np.ndarray, base: np.ndarray, mirrored: np.ndarray,
               frequent: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All near pairs within groups of words with a common first half, in both directions.

    ``base`` is the length of a group's shorter words; the others are one letter
    longer. Pairs in ``mirrored`` groups (words read backwards) whose other half
    is common too are left to the group of that half.
    """
    half = np.where(mirrored, base - base // 2, base // 2)
    rest = base - half
    grams, sizes = variable_grams(codes, np.minimum(LONGEST_GRAM, (rest + 1) // 2), frequent)
    places = np.arange(grams.shape[1])
    inside = (places >= half[:, None]) & (places < lengths[:, None])
    bounds = edit_bounds(sizes, inside)
    row, place = np.nonzero(inside)
    gram = mix(grams[row, place] + mix(group.view(np.uint64))[row])
    # A gram before the edit keeps its distance from the first letter, one behind it that from the last.
    from_first = mix(gram + place.astype(np.uint64) * ODD[2])
    from_last = mix(gram ^ (lengths[row] - place).astype(np.uint64) * ODD[3])
    longer = lengths > base
    index = np.concatenate([from_first, from_last[longer[row]]])
    owner = np.concatenate([row, row[longer[row]]])
    order = np.argsort(index, kind="stable")
    index, owner = index[order], owner[order]

    asking = ~longer[row]
    row, keys = row[asking], np.stack([from_first[asking], from_last[asking]])
    low, high = np.searchsorted(index, keys, "left"), np.searchsorted(index, keys, "right")
    # Each word reads its shortest lists, one more than an edit can change.
    by_size = np.lexsort(((high - low).sum(axis=0), row))
    rank = np.arange(len(row)) - np.searchsorted(row, row)
    read = by_size[rank <= bounds[row]]
    asker, low, size = row[read], low[:, read], (high - low)[:, read]
    found = [np.empty((2, 0), np.int64)]
    for part in chunks(asker, size.sum(axis=0)):
        n = size[:, part].ravel()
        first = np.repeat(low[:, part].ravel() - (np.cumsum(n) - n), n)
        b = owner[first + np.arange(n.sum())]
        a = np.repeat(np.tile(asker[part], 2), n)
        a, b = np.divmod(np.unique(a * len(codes) + b), len(codes))
        a, b = a[a != b], b[a != b]
        before, behind = shared_ends(codes, lengths, a, b)
        near = (before + behind >= lengths[b] - 1) & (~mirrored[a] | (behind < base[a] // 2))
        found.append(np.stack([a[near], b[near]]))
    a, b = np.concatenate(found, axis=1)
    one_way = longer[b]
    return np.concatenate([a, b[one_way]]), np.concatenate([b, a[one_way]])


def chunks(keys: np.ndarray, sizes: np.ndarray):
    """Slices of about PAIRS_AT_ONCE in all that never part equal keys."""
    ends, start = np.flatnonzero(np.append(keys[1:] != keys[:-1], True)) + 1 if len(keys) else np.empty(0, int), 0
    total = np.cumsum(sizes)
    while start < len(keys):
        done = total[start - 1] if start else 0
        at = np.searchsorted(total[ends - 1], done + PAIRS_AT_ONCE, "right")
        end = ends[max(at - 1, np.searchsorted(ends, start, "right"))]
        yield slice(start, end)
        start = end


def near_words(words: DataFrame, min_length: int = 6) -> DataFrame:
    """word, n, n_near (its near words) and ``best``: n and word of the commonest near word, NULL if there is none.

    ``words`` has one row per word of at least ``min_length`` letters, with its count ``n``.
    """
    frequent = words.sparkSession.sparkContext.broadcast(frequent_grams(words))

    def match(batches):
        for batch in whole_groups(batches, ["group"]):
            texts = batch.column("word").to_pylist()
            n, base = batch.column("n").to_numpy(), batch.column("base").to_numpy()
            mirrored = batch.column("mirrored").to_numpy(zero_copy_only=False)
            codes, lengths = letter_codes(texts)
            codes = np.where(mirrored[:, None], backwards(codes, lengths), codes)
            a, b = near_pairs(codes, lengths, batch.column("group").to_numpy(), base, mirrored, frequent.value)
            alphabetic = np.empty(len(texts), np.int64)
            alphabetic[np.argsort(np.array(texts, dtype=str), kind="stable")] = np.arange(len(texts))
            order = np.lexsort((alphabetic[b], -n[b], a))
            a, b = a[order], b[order]
            first = np.flatnonzero(np.append(True, a[1:] != a[:-1])) if len(a) else np.empty(0, np.int64)
            best = np.full(len(texts), -1)
            best[a[first]] = b[first]
            none = best < 0
            yield pa.RecordBatch.from_arrays(
                [batch.column("word"), batch.column("n"), pa.array(np.bincount(a, minlength=len(texts))),
                 pa.array(n[best], mask=none), batch.column("word").take(pa.array(best, mask=none))],
                ["word", "n", "n_near", "form_n", "form"])

    # A word meets words of its own length and one letter more, and those of one letter less.
    size = F.length("word")
    homes = F.explode(F.array(*[F.struct((size - shorter).alias("base"), F.lit(mirrored).alias("mirrored"))
                                for shorter in (0, 1) for mirrored in (False, True)]))
    half = F.expr("CASE WHEN home.mirrored THEN right(word, home.base - home.base div 2) "
                  "ELSE left(word, home.base div 2) END")
    dealt = (words.select("word", "n", homes.alias("home")).filter(F.col("home.base") >= min_length)
             .select("word", "n", F.col("home.base").cast("long").alias("base"), F.col("home.mirrored").alias("mirrored"),
                     F.xxhash64("home.base", "home.mirrored", half).alias("group")))
    partial = (dealt.repartition("group").sortWithinPartitions("group")
               .mapInArrow(match, "word string, n long, n_near long, form_n long, form string"))
    best = F.min(F.when(F.col("form").isNotNull(), F.struct((-F.col("form_n")).alias("minus_n"), "form")))
    return partial.groupBy("word", "n").agg(F.sum("n_near").alias("n_near"), best.alias("best"))


def with_roots(forms: DataFrame) -> DataFrame:
    """Add ``root`` to rows of (word, form): the word reached by following forms, the word itself without one.

    Every step joins the links with themselves and so doubles the way they lead.
    Forms grow commoner by FORM_RATIO from link to link, so few steps are needed.
    """
    links = checkpointed(forms.filter("form IS NOT NULL").select("word", F.col("form").alias("root")))
    while True:
        onward = links.select(F.col("word").alias("root"), F.col("root").alias("onward"))
        moved = checkpointed(links.join(onward, "root", "left")
                             .select("word", F.coalesce("onward", "root").alias("root"),
                                     F.col("onward").isNotNull().alias("moved")))
        links = moved.select("word", "root")
        if moved.filter("moved").isEmpty():
            return forms.join(links, "word", "left").withColumn("root", F.coalesce("root", "word"))


def spelling_groups(docs: DataFrame, min_length: int = 6, min_count: int = 5) -> DataFrame:
    """word, form, root, n, n_near and form_n of every word with enough letters and occurrences."""
    words = checkpointed(count_words(docs, min_length, min_count))
    found = near_words(words, min_length).withColumn("form_n", -F.col("best.minus_n"))
    common = F.col("form_n") >= FORM_RATIO * F.col("n")
    forms = checkpointed(found.select("word", F.when(common, F.col("best.form")).alias("form"), "n", "n_near",
                                      F.when(common, F.col("form_n")).alias("form_n")))
    return with_roots(forms).select("word", "form", "root", "n", "n_near", "form_n")
