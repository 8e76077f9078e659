"""Toxicity scores from a subsequence string-kernel support vector machine.

Insults are recognised by their spelling, not from a list. The kernel of two
words sums over the character subsequences of length 3 and 4 that both contain;
a subsequence stretched over gaps counts less (``DECAY`` for each skipped
character), so a word with inserted or changed characters, or with another
ending, stays close to the word it was made from. Letters set apart by blanks
are joined to a word first.

*Training* takes a bounded sample of labelled documents and cuts them into
sentences. All sentences of clean documents are clean; in a toxic document only
some are toxic, and which ones is found by alternating between training the
machine and choosing the strongest sentences of each toxic document. A
sentence is as toxic as its strongest word. Nystroem landmarks turn the kernel
into a finite feature space in which a linear machine is solved on the driver.

*Scoring* needs no landmarks: the machine collapses into one weight per
subsequence. A document's score, between 0 and 1, is a logistic function of its
two strongest words, fitted on a part of the
sample that is kept apart. Words are scored once per worker and
remembered, whole texts are read, and nothing is shuffled.

NULL, empty and blank texts score as clean as the model can say. Ties in the
sample are broken by a hash of the id. Without any toxic or any clean
labelled document, every score is the share of toxic labels (0 without labels).
Only the named columns are read.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from pawledger.llm.batches import labelled_sample, small_parts

# Labelled documents of each class in the training sample at most.
SAMPLE_DOCS = 2_000

LANDMARKS = 200
ROUNDS = 3
VARIANTS = 3
DECAY = 0.7
TABLE_BITS = 20

# Longer words are scored in overlapping parts.
PART_CHARS, PART_OVERLAP = 22, 8

# Words remembered per worker, characters of text whose words are held at a time, and words scored at a time.
WORD_CACHE = 500_000
CHUNK_CHARS = 500_000
WORDS_AT_ONCE = 10_000

# Offsets of the characters of each subsequence, with its weight.
PATTERNS = [((0, *rest), DECAY ** (rest[-1] - size + 1))
            for size, span in ((3, 4), (4, 5)) for rest in combinations(range(1, span + 1), size - 1)]

# Signs dropped from words, so that letters set apart by them close up.
SIGNS = str.maketrans("", "", "".join(chr(c) for c in range(33, 128) if not chr(c).isalnum()) + "¿¡«»“”„’…–—")


def clean_word(word: str) -> str:
    return word.translate(SIGNS)


def word_parts(word: str) -> list[str]:
    """A word with its borders marked, cut into overlapping parts if it is long."""
    marked = f"^{word}$"
    step = PART_CHARS - PART_OVERLAP
    return [marked[i:i + PART_CHARS] for i in range(0, max(1, len(marked) - PART_OVERLAP), step)]


def subsequences(parts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hashed subsequences (parts x places) and their weights, 0 where a part has no such place."""
    width = max(map(len, parts))
    codes = np.array([p.ljust(width, "\0") for p in parts]).view(np.uint32).reshape(len(parts), width)
    padded = np.zeros((len(parts), width + 5), np.uint32)
    padded[:, :width] = codes
    places, weights = [], []
    for offsets, weight in PATTERNS:
        key = np.full((len(parts), width), len(offsets), np.uint32)
        for offset in offsets:
            key = (key ^ padded[:, offset:offset + width]) * np.uint32(0x9E3779B1)
            key ^= key >> np.uint32(15)
        places.append(key >> np.uint32(32 - TABLE_BITS))
        weights.append(np.where(padded[:, offsets[-1]:offsets[-1] + width] > 0, np.float32(weight), np.float32(0)))
    places, weights = np.concatenate(places, axis=1), np.concatenate(weights, axis=1)
    norm = np.sqrt((weights ** 2).sum(axis=1, keepdims=True))
    return places, weights / np.maximum(norm, 1e-6)


@dataclass
class ToxicityModel:
    """Weights of the subsequences, the bias, and the logistic function of a text's two strongest words."""

    table: np.ndarray
    bias: float
    logistic: tuple[float, float, float]
    known: dict = field(default_factory=dict)

    def __getstate__(self):
        return {**self.__dict__, "known": {}}

    def margins(self, words: list[str]) -> np.ndarray:
        """The machine's margin of each word."""
        parts = [word_parts(w) for w in words]
        owner = np.repeat(np.arange(len(words)), [len(p) for p in parts])
        flat = [p for ps in parts for p in ps]
        found = np.empty(len(flat), np.float32)
        lengths = np.fromiter(map(len, flat), np.int64, len(flat))
        order = np.argsort(lengths, kind="stable")
        for low in range(0, len(flat), 1024):  # words of like length together
            chunk = order[low:low + 1024]
            places, weights = subsequences([flat[i] for i in chunk])
            found[chunk] = (self.table[places] * weights).sum(axis=1)
        best = np.full(len(words), -np.inf, np.float32)
        np.maximum.at(best, owner, found)
        return best + self.bias

    def strongest(self, texts: list[str]) -> np.ndarray:
        """The two largest word margins of each text; -1 stands in for missing words."""
        chunk = np.cumsum([0, *map(len, texts)])[:-1] // CHUNK_CHARS
        cuts = [*np.flatnonzero(np.diff(chunk, prepend=-1)), len(texts)]
        return np.concatenate([np.empty((0, 2)), *[self._strongest(texts[a:b]) for a, b in zip(cuts, cuts[1:])]])

    def _strongest(self, texts: list[str]) -> np.ndarray:
        known, tokens = self.known, [spaced_words(t.lower().split()) for t in texts]
        if len(known) > WORD_CACHE:
            known.clear()
        fresh = {w for words in tokens for w in words if w not in known}
        fresh = sorted(fresh, key=len)
        for low in range(0, len(fresh), WORDS_AT_ONCE):
            words = fresh[low:low + WORDS_AT_ONCE]
            known.update(zip(words, self.margins([clean_word(w) for w in words]).tolist(), strict=True))
        best = np.full((len(texts), 2), -1.0)
        for row, words in enumerate(tokens):
            if len(words) > 1:
                values = np.fromiter(map(known.__getitem__, words), np.float32, len(words))
                best[row] = np.partition(values, len(values) - 2)[:-3:-1]
            elif words:
                best[row, 0] = known[words[0]]
        return np.clip(best, -3, 3)

    def scores(self, texts: list[str]) -> np.ndarray:
        first, second, constant = self.logistic
        best = self.strongest(texts)
        return 1 / (1 + np.exp(-(first * best[:, 0] + second * best[:, 1] + constant)))


def spaced_words(words: list[str]) -> list[str]:
    """Add the words spelled out letter by letter (four or more single characters in a row)."""
    single = np.fromiter(map(len, words), np.int32, len(words)) == 1
    if single.sum() < 4:
        return words
    edges = np.flatnonzero(np.diff(np.concatenate([[0], single.view(np.int8), [0]])))
    spelled = ["".join(words[a:b]) for a, b in zip(edges[::2], edges[1::2], strict=True) if b - a >= 4]
    return words + spelled


def solve_machine(x: np.ndarray, y: np.ndarray, weight: np.ndarray, ridge: float = 1e-3) -> np.ndarray:
    """A linear support vector machine with squared hinge loss, by Newton steps. ``y`` is -1 or 1."""
    x = np.concatenate([x, np.ones((len(x), 1))], axis=1)
    w = np.zeros(x.shape[1])
    penalty = np.diag([*[ridge] * (x.shape[1] - 1), 1e-6])
    for _ in range(25):
        active = y * (x @ w) < 1
        xa, wa = x[active], weight[active]
        new = np.linalg.solve((xa * wa[:, None]).T @ xa + penalty, xa.T @ (wa * y[active]))
        if np.allclose(new, w, atol=1e-5):
            break
        w = new
    return w


def landmark_machine(words: list[str], y: np.ndarray, weight: np.ndarray, landmarks: list[str]):
    """Train on Nystroem features of ``words`` and collapse the machine into a weight table and a bias."""
    places, weights = subsequences([word_parts(w)[0] for w in landmarks])
    used, column = np.unique(places, return_inverse=True)
    spread = np.zeros((len(used) + 1, len(landmarks)), np.float32)
    np.add.at(spread, (column.reshape(places.shape), np.arange(len(landmarks))[:, None]), weights)
    values, vectors = np.linalg.eigh((spread.T @ spread).astype(np.float64) + 1e-4 * np.eye(len(landmarks)))
    whiten = vectors / np.sqrt(np.maximum(values, 1e-6))
    lookup = np.full(1 << TABLE_BITS, len(used), np.int32)
    lookup[used] = np.arange(len(used))
    kernel = np.zeros((len(words), len(landmarks)), np.float32)
    for low in range(0, len(words), 2048):
        p, w = subsequences([word_parts(x)[0] for x in words[low:low + 2048]])
        rows, cols = np.nonzero((lookup[p] < len(used)) & (w > 0))
        if len(rows):
            present, start = np.unique(rows, return_index=True)
            shared = spread[lookup[p[rows, cols]]] * w[rows, cols][:, None]
            kernel[low + present] = np.add.reduceat(shared, start, axis=0)
    solved = solve_machine(kernel @ whiten, y, weight)
    table = np.zeros(1 << TABLE_BITS, np.float32)
    table[used] = spread[:-1] @ (whiten @ solved[:-1])
    return table, float(solved[-1])


def sentences(text: str) -> list[list[str]]:
    """The words of each sentence of a text."""
    marked = text.lower()
    for end in ".!?":
        marked = marked.replace(end, "\n")
    return [found for line in marked.split("\n") if (found := [w for w in map(clean_word, spaced_words(line.split())) if w])]


def train_model(texts: list[str], toxic: list[int], seed: int = 7) -> ToxicityModel | float:
    """Fit the model on labelled documents; a constant score if one class is missing."""
    toxic = np.asarray(toxic, bool)
    if not toxic.any() or toxic.all():
        return float(toxic.mean()) if len(toxic) else 0.0
    # A quarter of the sample fits the logistic function, if it holds both classes.
    apart = np.arange(len(texts)) % 4 == 3
    if len(set(toxic[apart])) < 2 or len(set(toxic[~apart])) < 2:
        apart[:] = False
    checks, marks = (texts, toxic) if not apart.any() else ([texts[i] for i in np.flatnonzero(apart)], toxic[apart])
    texts, toxic = [texts[i] for i in np.flatnonzero(~apart)], toxic[~apart]
    rng = np.random.default_rng(seed)
    bad = [sentences(t) for t, y in zip(texts, toxic, strict=True) if y]
    clean_docs = [{w for s in sentences(t) for w in s} for t, y in zip(texts, toxic, strict=True) if not y]
    clean_count: dict[str, int] = {}
    for doc in clean_docs:
        for w in doc:
            clean_count[w] = clean_count.get(w, 0) + 1
    bad_count: dict[str, int] = {}
    for doc in bad:
        for w in {w for s in doc for w in s}:
            bad_count[w] = bad_count.get(w, 0) + 1
    clean_words = sorted(clean_count)
    bad_words = sorted(bad_count)
    # The first guess at a sentence's strength: how much more often its best word occurs in toxic documents.
    strength = {w: np.log((bad_count[w] + 0.1) / len(bad)) - np.log((clean_count.get(w, 0) + 0.1) / len(clean_docs))
                + 0.5 * np.log(bad_count[w]) for w in bad_words}
    # Labels are not free of errors, so a word may be toxic although a few clean documents hold it.
    suspect = {w for w in bad_words if bad_count[w] * len(clean_docs) > 10 * clean_count.get(w, 0) * len(bad)}
    clean_words = [w for w in clean_words if w not in suspect]
    hard: list[str] = []
    for _ in range(ROUNDS):
        chosen: dict[str, int] = {}
        for doc in bad:
            best = sorted(((max((strength[w], w) for w in s)) for s in doc), reverse=True)[:2]
            for _, w in best:
                chosen[w] = chosen.get(w, 0) + 1
        positive = sorted((w for w in chosen if w in suspect), key=lambda w: (-chosen[w], w)) or sorted(chosen)
        for word in positive[:LANDMARKS // 4] * VARIANTS:  # the same insult with a character put in
            place = 1 + int(rng.integers(max(1, len(word) - 1)))
            varied = word[:place] + chr(97 + int(rng.integers(26))) + word[place:]
            if varied not in clean_count and varied not in chosen:
                chosen[varied] = max(1, chosen[word] // 2)
                positive.append(varied)
        plain = [clean_words[i] for i in rng.permutation(len(clean_words))[:6_000]]
        negative = sorted({*plain, *hard} - set(positive))
        words = positive + negative
        y = np.array([1.0] * len(positive) + [-1.0] * len(negative))
        # A sentence chosen for want of a better one (a label error, perhaps) counts little.
        weight = np.array([min(chosen[w], 20) if chosen[w] > 1 else 0.2 for w in positive] + [1.0] * len(negative))
        landmarks = positive[:LANDMARKS // 2] + [negative[i] for i in rng.permutation(len(negative))[:LANDMARKS // 4]] \
            + hard[:LANDMARKS // 4]
        table, bias = landmark_machine(words, y, weight, list(dict.fromkeys(landmarks)))
        model = ToxicityModel(table, bias, (1.0, 1.0, 0.0))
        strength = dict(zip(bad_words, model.margins(bad_words).tolist(), strict=True))
        margins = model.margins(clean_words)
        worst = np.argsort(-margins, kind="stable")[:3_000]
        hard = list(dict.fromkeys([*(clean_words[i] for i in worst), *hard]))[:9_000]
    model.logistic = fit_logistic(model.strongest(checks), marks)
    return model


def fit_logistic(x: np.ndarray, y: np.ndarray, ridge: float = 0.02) -> tuple[float, float, float]:
    """Logistic regression on two features, by Newton steps, with clean documents weighing more than twice as much."""
    design = np.concatenate([x, np.ones((len(x), 1))], axis=1)
    weight = np.where(y, 0.3 / y.sum(), 0.7 / (~y).sum())
    w = np.zeros(3)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(design @ w, -30, 30)))
        gradient = design.T @ (weight * (p - y)) + ridge * 0.05 * np.array([w[0], w[1], 0])
        hessian = (design * (weight * p * (1 - p))[:, None]).T @ design + np.diag([ridge * 0.05, ridge * 0.05, 1e-9])
        step = np.linalg.solve(hessian, gradient)
        w -= np.clip(step, -5, 5)
        if np.abs(step).max() < 1e-6:
            break
    return tuple(float(v) for v in w)


def training_sample(docs: DataFrame, labels: DataFrame, sample_docs: int = SAMPLE_DOCS) -> tuple[list[str], list[int]]:
    """Texts and labels of at most ``sample_docs`` documents of each class."""
    rows = labelled_sample(docs, labels.filter("toxic IN (0, 1)"), "toxic", sample_docs)
    return [text for text, _ in rows], [toxic for _, toxic in rows]


def score_documents(docs: DataFrame, model: ToxicityModel | float, column: str = "score") -> DataFrame:
    """The documents with their toxicity score as ``column``, which replaces a column of that name."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    schema = docs.drop(column).schema.add(column, "double")

    def score(batches):
        model = shared.value
        for batch in small_parts(batches):
            texts = [t or "" for t in batch.column("text").to_pylist()]
            values = np.full(len(texts), model) if isinstance(model, float) else model.scores(texts)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(values, pa.float64())],
                                             [*batch.schema.names, column])

    return docs.drop(column).mapInArrow(score, schema)
