"""How text filters interact: what each removes first, last, alone or in vain, in every order of application.

Five filters judge a document by its text (``FILTERS`` describes them). The
documents are counted once per part of the corpus and per set of filters that
they fail, so everything else follows from at most 32 counts a part:

1. *Coalitions.* For each of the 32 sets of filters, the documents it removes
   are those failing any of its members.
2. *Steps.* What a filter removes after others is the difference between two
   coalitions, so all 120 orders are read off without a pass over the documents.
3. *Shapley values.* A filter's fair share of all removals is the solution of a
   least-squares problem over the coalitions, weighted by the Shapley kernel and
   constrained to add up to all removals. It is solved in rational numbers, so
   the shares are exact.

A NULL text is empty. A NULL ``doc_id`` is no copy of another document and no
document is a copy of it; rows that repeat a doc_id with its text are not copies
of each other. A NULL part is the empty string. Documents without labels count
as neither good nor toxic, and of several labels the highest counts. An empty
table gives an empty result. Only the named columns are read, so others may have
any name.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from fractions import Fraction
from itertools import permutations
from math import comb, factorial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pawledger.llm.batches import utf8_values
from pawledger.session import checkpointed

# Each filter's letter and the documents that fail it.
FILTERS = {
    "A": "fewer than 200 words",
    "B": "fewer than half of the words are distinct",
    "C": "more than 2 % of the characters are capitals A-Z",
    "D": "holds one of # $ % & * |",
    "E": "has the same text as a document with a smaller doc_id",
}
COPY_BIT = 1 << 4

CAPITALS = bytes(range(ord("A"), ord("Z") + 1))
MARKS = b"#$%&*|"
CONTINUATION_BYTES = bytes(range(0x80, 0xC0))

COUNTS = ("documents", "good", "toxic")


def text_failures(text: bytes) -> int:
    """Bit set of the filters A to D that a UTF-8 text fails."""
    words = text.split()
    characters = len(text.translate(None, CONTINUATION_BYTES))
    capitals = len(text) - len(text.translate(None, CAPITALS))
    return ((len(words) < 200)
            | (100 * len(set(words)) < 50 * len(words)) << 1
            | (100 * capitals > 2 * characters) << 2
            | (len(text.translate(None, MARKS)) < len(text)) << 3)


def judge_texts(docs: DataFrame, part: str) -> DataFrame:
    """doc_id, part, digest of the text and ``failed`` (bits of A to D) of every document."""
    def judge(batches):
        for batch in batches:
            texts = list(utf8_values(batch.column("text")))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("part"),
                 pa.array([hashlib.sha256(t).digest() for t in texts], pa.binary()),
                 pa.array([text_failures(t) for t in texts], pa.int32())],
                ["doc_id", "part", "digest", "failed"])

    return (docs.select(F.col("doc_id").cast("long").alias("doc_id"),
                        F.coalesce(F.col(part).cast("string"), F.lit("")).alias("part"), "text")
            .mapInArrow(judge, "doc_id long, part string, digest binary, failed int"))


def failure_counts(docs: DataFrame, labels: DataFrame, part: str = "source") -> DataFrame:
    """Per part and set of failed filters (``failed``, bits in the order of FILTERS): documents, good and toxic.

    Rows are counted per text and id before anything is joined, so one text or
    part held by a large share of the corpus never gathers in a task.
    """
    keys = ["digest", "doc_id", "part", "failed"]
    rows = checkpointed(judge_texts(docs, part).groupBy(*keys).agg(F.count(F.lit(1)).alias("n")))
    firsts = rows.filter("doc_id IS NOT NULL").groupBy("digest").agg(F.min("doc_id").alias("doc_id"))
    marked = rows.join(firsts.withColumn("first", F.lit(True)), ["digest", "doc_id"], "left")
    known = (labels.filter("quality = 1 OR toxic = 1").groupBy(F.col("doc_id").cast("long").alias("doc_id"))
             .agg(F.max(F.coalesce(F.col("quality") == 1, F.lit(False))).cast("long").alias("good"),
                  F.max(F.coalesce(F.col("toxic") == 1, F.lit(False))).cast("long").alias("toxic")))
    copy = F.when(F.col("doc_id").isNull() | F.col("first"), 0).otherwise(COPY_BIT)
    return (marked.join(known, "doc_id", "left")
            .groupBy("part", F.col("failed").bitwiseOR(copy).alias("failed"))
            .agg(F.sum("n").alias("documents"),
                 F.sum(F.col("n") * F.coalesce("good", F.lit(0))).alias("good"),
                 F.sum(F.col("n") * F.coalesce("toxic", F.lit(0))).alias("toxic")))


def coalition_removals(counts: dict[int, int], n: int) -> list[int]:
    """For every set of ``n`` filters, the documents failing any of its members."""
    return [sum(c for failed, c in counts.items() if failed & coalition) for coalition in range(1 << n)]


def solve(matrix: list[list[Fraction]], right: list[Fraction]) -> list[Fraction]:
    """Solution of a regular linear system by elimination in rational numbers."""
    rows = [[*row, value] for row, value in zip(matrix, right, strict=True)]
    for i in range(len(rows)):
        pivot = next(j for j in range(i, len(rows)) if rows[j][i])
        rows[i], rows[pivot] = rows[pivot], rows[i]
        rows[i] = [x / rows[i][i] for x in rows[i]]
        for j, row in enumerate(rows):
            if j != i and row[i]:
                rows[j] = [x - row[i] * y for x, y in zip(row, rows[i], strict=True)]
    return [row[-1] for row in rows]


def shapley_values(removed: list[int], n: int) -> list[Fraction]:
    """Each filter's exact Shapley value, given what every coalition removes.

    The values x minimise the sum over coalitions S of w(S) * (removed(S) - x(S))^2,
    where x(S) adds the values of the members and w is the Shapley kernel, subject
    to x(all) = removed(all). A Lagrange multiplier holds the constraint.
    """
    matrix = [[Fraction(0)] * (n + 1) for _ in range(n + 1)]
    right = [Fraction(0)] * (n + 1)
    everyone = (1 << n) - 1
    for coalition in range(1, everyone):
        members = [i for i in range(n) if coalition >> i & 1]
        size = len(members)
        weight = Fraction(n - 1, comb(n, size) * size * (n - size))
        for i in members:
            right[i] += weight * removed[coalition]
            for j in members:
                matrix[i][j] += weight
    for i in range(n):
        matrix[i][n] = matrix[n][i] = Fraction(1)
    right[n] = Fraction(removed[everyone])
    return solve(matrix, right)[:n]


def order_steps(counts: dict[str, dict[int, int]], letters: str) -> Iterator[tuple]:
    """One row per order of the filters and step, from the counts per set of failed filters."""
    n = len(letters)
    removed, good, toxic = (coalition_removals(counts[name], n) for name in COUNTS)
    total, everyone = sum(counts["documents"].values()), (1 << n) - 1
    in_all_orders = [int(x * factorial(n)) for x in shapley_values(removed, n)]
    for order in permutations(range(n)):
        name, before = "".join(letters[i] for i in order), 0
        for step, i in enumerate(order, 1):
            after = before | 1 << i
            here = removed[after] - removed[before]
            yield (name, step, total - removed[after], here, removed[1 << i] - here,
                   removed[everyone] - removed[everyone ^ 1 << i], good[after] - good[before],
                   toxic[after] - toxic[before], in_all_orders[i])
            before = after


STEP_COLUMNS = ("filter_order string, step int, kept long, removed long, redundant long, unique_fails long, "
                "good_lost long, toxic_lost long, shapley long")


def interaction_report(counts: DataFrame) -> DataFrame:
    """Every order of the filters step by step, per part, from the result of ``failure_counts``.

    kept: documents left after the step; removed: those it removes; redundant:
    those failing its filter but removed earlier; unique_fails: those failing no
    other filter; good_lost and toxic_lost: removed documents so labelled;
    shapley: what its filter removes, summed over all orders.
    """
    letters = "".join(FILTERS)

    def report(batches):
        for batch in batches:
            for row in batch.to_pylist():
                tables = {name: {c["failed"]: c[name] for c in row["sets"]} for name in COUNTS}
                steps = list(zip(*order_steps(tables, letters), strict=True))
                yield pa.RecordBatch.from_pydict(
                    {"part": [row["part"]] * len(steps[0]),
                     **{field.split()[0]: pa.array(values, {"string": pa.string(), "int": pa.int32(),
                                                            "long": pa.int64()}[field.split()[1]])
                        for field, values in zip(STEP_COLUMNS.split(", "), steps, strict=True)}})

    # A part has one row per set of filters, 32 at most.
    sets = counts.groupBy("part").agg(F.collect_list(F.struct("failed", *COUNTS)).alias("sets"))
    return sets.mapInArrow(report, "part string, " + STEP_COLUMNS)


def audit_filters(docs: DataFrame, labels: DataFrame, part: str = "source") -> DataFrame:
    """``interaction_report`` over all documents, by the values of the column ``part``."""
    return interaction_report(failure_counts(docs, labels, part))


# The same report from the rows themselves: every order replayed over all documents.
FILTER_AUDIT_SQL = r"""
WITH docs AS (
    SELECT doc_id, coalesce(source, '') AS part, coalesce(text, '') AS text,
           regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents),
marked AS (
    SELECT d.part,
           coalesce(l.quality = 1, false) AS good, coalesce(l.toxic = 1, false) AS toxic,
           map {'A': len(words) < 200,
                'B': 100 * len(list_distinct(words)) < 50 * len(words),
                'C': 100 * length(regexp_replace(text, '[^A-Z]', '', 'g')) > 2 * length(text),
                'D': regexp_matches(text, '[#$%&*|]'),
                'E': d.doc_id > min(d.doc_id) OVER (PARTITION BY text)} AS fails
    FROM docs d LEFT JOIN labels l USING (doc_id)),
letters AS (SELECT unnest(['A', 'B', 'C', 'D', 'E']) AS f),
orders AS (
    SELECT a.f || b.f || c.f || d.f || e.f AS filter_order
    FROM letters a, letters b, letters c, letters d, letters e
    WHERE len(list_distinct([a.f, b.f, c.f, d.f, e.f])) = 5),
fates AS (
    SELECT part, good, toxic, filter_order, fails,
           coalesce(list_position([fails[f] for f in string_split(filter_order, '')], true), 6) AS gone,
           len([f for f in map_values(fails) if f]) AS n_fails
    FROM marked, orders),
steps AS (
    SELECT part, filter_order, step::INT AS step, filter_order[step] AS f,
           count(*) FILTER (gone > step) AS kept,
           count(*) FILTER (gone = step) AS removed,
           count(*) FILTER (gone < step AND fails[filter_order[step]]) AS redundant,
           count(*) FILTER (n_fails = 1 AND fails[filter_order[step]]) AS unique_fails,
           count(*) FILTER (gone = step AND good) AS good_lost,
           count(*) FILTER (gone = step AND toxic) AS toxic_lost
    FROM fates, range(1, 6) AS s(step)
    GROUP BY ALL)
SELECT part, filter_order, step, kept, removed, redundant, unique_fails, good_lost, toxic_lost,
       (sum(removed) OVER (PARTITION BY part, f))::BIGINT AS shapley
FROM steps
"""
