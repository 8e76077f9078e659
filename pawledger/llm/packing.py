"""Token sequences of one length packed from documents, planned on the histogram of their lengths.

Documents are encoded and cut only where they are longer than a window. Which
pieces share a window depends on their lengths alone, so the plan is made on the
histogram, whose size is that of a window whatever the corpus:

1. *Combinations.* All ways to fill a window with up to three pieces are listed
   on a coarse grid of lengths. Non-negative least squares finds how often each
   has to be repeated to use up the histogram; the numbers are rounded down.
2. *Rest.* The gaps left by the grid and all other pieces are packed greedily,
   longest pieces first, each into the tightest window with room for it.
3. *Places.* Pieces of one length are interchangeable. Each is numbered within
   its length from counts per partition, and its number gives its window and its
   place there.

NULL and empty texts are documents of one token, the end mark. Repeated rows and
NULL ids are packed like others. An empty table gives an empty result. Only
doc_id and text are read; ``pack_pieces`` keeps all columns of its input except
that ``sequence_id`` and ``offset`` are replaced.
"""

from __future__ import annotations

import os
import re
from array import array
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pawledger.llm.batches import utf8_values
from pawledger.session import checkpointed

WINDOW = 4096

# The token that ends every document.
END_ID = 2

# Grid steps in a window, and pieces in a combination, at most.
GRID = 32
DEPTH = 3

# Words, and parts of words, whose ids a worker remembers; beyond that it starts anew.
KNOWN_WORDS = 400_000

# The tokenizer's split pattern for lower-case ASCII text without white space.
ASCII_PARTS = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[a-z]+|[0-9]|[^a-z0-9]+")

_encoders: dict[int, WordEncoder] = {}


def default_tokenizer_file(folder: str | None = None) -> str:
    """The lower-case word vocabulary in ``folder``, or in the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


class WordEncoder(dict):
    """Encodes texts word by word with the tokenizers library and remembers the ids of every word.

    The vocabulary's split pattern never joins characters across white space and
    drops it, so the ids of a text are those of its words in order.
    """

    def __init__(self, definition: str):
        super().__init__()
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.encode_special_tokens = True  # their names in a text are ordinary text
        self.parts: dict[str, bytes] = {}
        self.ids, self.ends = array("i"), array("q", [0])

    def __missing__(self, word: bytes) -> int:
        """Add a word and return its number."""
        text = word.decode("utf-8", "replace")
        if text.isascii():
            for part in ASCII_PARTS.findall(text.lower()):
                self.ids.frombytes(self.parts.get(part) or self.part_ids(part))
        else:
            self.ids.extend(self.tokenizer.encode(text, add_special_tokens=False).ids)
        self.ends.append(len(self.ids))
        number = self[word] = len(self)
        return number

    def part_ids(self, part: str) -> bytes:
        """The ids of a part of a word, 32 bits each."""
        found = self.parts[part] = array("i", [token.id for token in self.tokenizer.model.tokenize(part)]).tobytes()
        return found

    def forget(self) -> None:
        """Start anew once enough words or parts are known, between texts only."""
        if len(self) > KNOWN_WORDS:
            self.clear()
            self.ids, self.ends = array("i"), array("q", [0])
        if len(self.parts) > KNOWN_WORDS:
            self.parts.clear()

    def encode(self, text: bytes) -> np.ndarray:
        words = text.split()
        numbers = np.fromiter(map(self.__getitem__, words), np.int64, len(words))
        ends = np.frombuffer(self.ends, np.int64)
        starts, lengths = ends[numbers], ends[numbers + 1] - ends[numbers]
        before = np.cumsum(lengths) - lengths
        return np.frombuffer(self.ids, np.int32)[np.repeat(starts - before, lengths) + np.arange(lengths.sum())] \
            if len(self.ids) else np.empty(0, np.int32)


def word_encoder(definition: str) -> WordEncoder:
    """The encoder of a tokenizer definition, built once per worker process."""
    key = hash(definition)
    if key not in _encoders:
        _encoders[key] = WordEncoder(definition)
    return _encoders[key]


def token_pieces(docs: DataFrame, tokenizer_file: str | None = None, window: int = WINDOW) -> DataFrame:
    """doc_id, start, length, doc_tokens and token_ids of every piece of every document.

    Each document ends with END_ID. One that is longer than a window is cut into
    whole windows and a rest; start counts the document's tokens before a piece.
    """
    with open(tokenizer_file or default_tokenizer_file(), encoding="utf-8") as file:
        definition = docs.sparkSession.sparkContext.broadcast(file.read())

    def cut(batches):
        encoder = word_encoder(definition.value)
        for batch in batches:
            encoder.forget()
            ids = [np.append(encoder.encode(t), np.int32(END_ID)) for t in utf8_values(batch.column("text"))]
            sizes = np.array([len(x) for x in ids], np.int64)
            pieces = -(-sizes // window)
            owner = np.repeat(np.arange(len(ids)), pieces)
            start = (np.arange(len(owner)) - np.repeat(np.cumsum(pieces) - pieces, pieces)) * window
            length = np.minimum(window, sizes[owner] - start)
            offsets = np.concatenate([[0], np.cumsum(length)])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(owner)), pa.array(start), pa.array(length),
                 pa.array(sizes[owner]),
                 pa.ListArray.from_arrays(pa.array(offsets, pa.int32()),
                                          pa.array(np.concatenate(ids) if ids else np.empty(0, np.int32)))],
                ["doc_id", "start", "length", "doc_tokens", "token_ids"])

    return (docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
            .mapInArrow(cut, "doc_id long, start long, length long, doc_tokens long, token_ids array<int>"))


def combinations(grid: int, depth: int = DEPTH) -> list[tuple[int, ...]]:
    """All sets of at most ``depth`` grid lengths that fill a window exactly.

    Lengths up to ``depth`` are left out: such pieces are as short as the gaps
    that the grid leaves, and fill them later.
    """
    return [(*rest, grid - sum(rest)) for size in range(depth)
            for rest in combinations_with_replacement(range(depth + 1, grid), size)
            if grid - sum(rest) >= max(rest, default=1)]


def non_negative_least_squares(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The x >= 0 with the least |a x - b|, by the active-set method of Lawson and Hanson."""
    x, active = np.zeros(a.shape[1]), np.zeros(a.shape[1], bool)
    slack = 1e-9 * max(1.0, np.abs(b).max())
    for _ in range(10 * a.shape[1]):
        gradient = np.where(active, -np.inf, a.T @ (b - a @ x))
        if gradient.max() <= slack:
            break
        active[gradient.argmax()] = True
        while active.any():
            best = np.zeros_like(x)
            best[active] = np.linalg.lstsq(a[:, active], b, rcond=None)[0]
            if best[active].min() > 0:
                x = best
                break
            falling = active & (best <= 0)
            step = (x[falling] / np.maximum(x[falling] - best[falling], 1e-300)).min()
            x = x + step * (best - x)
            active &= x > slack
            x[~active] = 0
    return x


class Histogram:
    """Numbers of pieces by length that are still to be packed."""

    def __init__(self, counts: np.ndarray):
        self.counts = counts.astype(np.int64)

    def take(self, low: int, high: int, n: int, longest: bool) -> list[tuple[int, int]]:
        """Remove ``n`` pieces with lengths from low to high; (length, number) runs from the longest or shortest."""
        runs = []
        for length in range(high, low - 1, -1) if longest else range(low, high + 1):
            taken = min(n, int(self.counts[length]))
            if taken:
                self.counts[length] -= taken
                n -= taken
                runs.append((length, taken))
        return runs


def side_by_side(columns: list[list[tuple[int, int]]]) -> list[tuple[list[int], int]]:
    """Runs of equal total number laid side by side: (one length of each column, number of rows)."""
    ends = [np.cumsum([n for _, n in column]) for column in columns]
    cuts = np.unique(np.concatenate(ends))
    rows = [[column[np.searchsorted(end, cut)][0] for column, end in zip(columns, ends, strict=True)] for cut in cuts]
    return list(zip(rows, np.diff(cuts, prepend=0).tolist(), strict=True))


class OpenWindows:
    """Kinds of windows by free room. A kind is ([(length, pieces of it per window)], number of such windows)."""

    def __init__(self, window: int):
        self.kinds: list[list[tuple[list[tuple[int, int]], int]]] = [[] for _ in range(window + 1)]
        self.window = window

    def add(self, runs: list[tuple[int, int]], n: int) -> None:
        if n:
            self.kinds[self.window - sum(length * m for length, m in runs)].append((runs, n))

    def place(self, length: int, n: int) -> None:
        """Put ``n`` pieces of one length into the tightest windows with room, then into new ones."""
        for free in range(length, self.window):
            while n and self.kinds[free]:
                n -= self.fill(*self.kinds[free].pop(), free, length, n)
            if not n:
                return
        if n:
            self.fill([], n, self.window, length, n)

    def fill(self, runs: list[tuple[int, int]], windows: int, free: int, length: int, n: int) -> int:
        """Put up to ``n`` pieces into windows of one kind, as many into each as fit; return how many it took."""
        each = free // length
        full = min(windows, n // each)
        self.add([*runs, (length, each)], full)
        rest = min(n - full * each, each - 1) if full < windows else 0
        if rest:
            self.add([*runs, (length, rest)], 1)
        if runs:
            self.add(runs, windows - full - (rest > 0))
        return full * each + rest


class Plan:
    """Where every piece goes, given its length and its number among the pieces of that length.

    Pieces are numbered length by length; ``first`` holds the first number of
    each length. The other arrays describe ranges of numbers that fill windows
    of one kind.
    """

    def __init__(self, counts: np.ndarray, kinds: list[tuple[list[tuple[int, int]], int]]):
        self.first = np.cumsum(counts) - counts
        used, rows, sequence = self.first.copy(), [], 0
        for runs, n in kinds:
            offset = 0
            for length, each in runs:
                rows.append((used[length], sequence, each, offset, length))
                used[length] += n * each
                offset += each * length
            sequence += n
        self.ranges = np.array(sorted(rows), np.int64).reshape(-1, 5).T
        self.sequences = sequence

    def places(self, length: np.ndarray, number: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sequence and offset of pieces."""
        starts, sequence, each, offset, _ = self.ranges
        index = self.first[length] + number
        at = np.searchsorted(starts, index, "right") - 1
        past = index - starts[at]
        return sequence[at] + past // each[at], offset[at] + past % each[at] * length


def plan_windows(counts: np.ndarray) -> Plan:
    """Pack pieces into windows; ``counts[i]`` pieces have length i and a window holds ``len(counts) - 1`` tokens."""
    window = len(counts) - 1
    step = -(-window // min(GRID, window))
    grid = window // step
    left, windows = Histogram(counts), OpenWindows(window)
    # Grid length g stands for the true lengths above (g - 1) * step up to g * step.
    on_grid = np.array([left.counts[(g - 1) * step + 1:g * step + 1].sum() for g in range(1, grid + 1)], float)
    choices = combinations(grid)
    matrix = np.zeros((grid, len(choices)))
    for j, choice in enumerate(choices):
        np.add.at(matrix[:, j], np.array(choice) - 1, 1)
    repeats = np.floor(non_negative_least_squares(matrix, on_grid) + 1e-6).astype(np.int64)
    for j in np.argsort(-repeats, kind="stable"):
        need = matrix[:, j] > 0
        n = int(min(repeats[j], (on_grid[need] // matrix[need, j]).min()))
        if n:
            on_grid -= n * matrix[:, j]
            columns = [left.take((g - 1) * step + 1, g * step, n, longest=i % 2 == 0) for i, g in enumerate(choices[j])]
            for lengths, number in side_by_side(columns):
                windows.add([(length, 1) for length in lengths], number)
    for length in range(window, 0, -1):
        windows.place(length, int(left.counts[length]))
    return Plan(np.asarray(counts, np.int64), [kind for kinds in windows.kinds for kind in kinds])


def pack_pieces(pieces: DataFrame, window: int = WINDOW) -> DataFrame:
    """``pieces`` with the sequence that each belongs to and its offset there.

    ``length`` must lie between 1 and ``window``. The offsets of a sequence have
    no gaps; sequences are numbered from 0.
    """
    pieces = checkpointed(pieces.drop("sequence_id", "offset"))
    columns = pieces.columns
    # The checkpoint fixes which pieces lie in a partition, so counts per partition number them without a sort.
    placed = pieces.withColumn("_part", F.spark_partition_id())
    per_part = checkpointed(placed.groupBy("_part", "length").agg(F.count(F.lit(1)).alias("_n")))
    counts = np.zeros(window + 1, np.int64)
    for length, n in per_part.groupBy("length").agg(F.sum("_n")).collect():
        counts[length] = n
    plan = pieces.sparkSession.sparkContext.broadcast(plan_windows(counts))
    earlier = Window.partitionBy("length").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    before = per_part.select("_part", "length", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    in_part = F.row_number().over(Window.partitionBy("_part", "length").orderBy(*columns[:1]))
    numbered = (placed.withColumn("_in_part", in_part).join(before, ["_part", "length"])
                .select(*columns, (F.col("_before") + F.col("_in_part") - 1).alias("_number")))

    def assign(batches):
        for batch in batches:
            found = plan.value.places(batch.column("length").to_numpy(), batch.column("_number").to_numpy())
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in columns), *map(pa.array, found)],
                                             [*columns, "sequence_id", "offset"])

    schema = pieces.schema.add("sequence_id", "long").add("offset", "long")
    return numbered.mapInArrow(assign, schema)
