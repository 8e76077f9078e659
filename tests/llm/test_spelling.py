"""Grouping of spelling variants, against comparing all pairs of words."""

from __future__ import annotations

import random

import numpy as np
import pytest

from pawledger.llm import spelling


def is_near(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def expected_groups(counts: dict[str, int]) -> dict[str, tuple]:
    near = {w: [v for v in counts if is_near(v, w)] for w in counts}
    forms = {}
    for word, others in near.items():
        best = min(others, key=lambda v: (-counts[v], v), default=None)
        forms[word] = best if best and counts[best] >= 5 * counts[word] else None
    found = {}
    for word in counts:
        root = word
        while forms[root]:
            root = forms[root]
        found[word] = (forms[word], root, counts[word], len(near[word]), counts.get(forms[word]))
    return found


def made_up_words(seed: int) -> dict[str, int]:
    """Words from few letters and syllables, so that many are near, with very different counts."""
    rng = random.Random(seed)
    parts = ["an", "er", "tion", "é", "s", "ba", "ÿo", "n"]
    words = {"".join(rng.choice(parts) for _ in range(rng.randrange(3, 7))) for _ in range(500)}
    words |= {"".join(rng.choice("ab") for _ in range(rng.randrange(6, 9))) for _ in range(200)}
    words |= {"x" * 40, "x" * 41, "x" * 39 + "y", "x" * 42}
    return {w: 5 ** rng.randrange(1, 5) for w in words if len(w) >= 6}


@pytest.mark.parametrize("seed", [1, 2])
def test_groups_match_brute_force(spark, seed):
    counts = made_up_words(seed)
    rng = random.Random(seed)
    shown = [w for w, n in counts.items() for _ in range(n)] + ["rarely"] * 4 + ["short"] * 9
    rng.shuffle(shown)
    texts = [", ".join(shown[i::40]).replace("a", "A") for i in range(40)] + [None, "", "123 - ×"[:5]]
    docs = spark.createDataFrame([(t, "w", 1) for t in texts], "text string, word string, n int").repartition(5)
    rows = spelling.spelling_groups(docs).collect()
    assert {r["word"]: tuple(r)[1:] for r in rows} == expected_groups(counts)
    assert len(rows) == len(counts)


def test_no_words(spark):
    assert spelling.spelling_groups(spark.createDataFrame([(None,)], "text string")).count() == 0


def test_longer_grams_lose_no_near_word():
    """With every gram frequent, grams are as long as they may get, and the bounds still hold."""
    words = sorted(made_up_words(3))
    codes, lengths = spelling.letter_codes(words)
    grams = [np.zeros((len(words), codes.shape[1] - spelling.LONGEST_GRAM), np.uint64)]
    for size in range(1, spelling.LONGEST_GRAM):
        grams.append(spelling.grow(grams[-1], codes, size))
    everything = np.unique(np.concatenate([g.ravel() for g in grams]))
    base = np.full(len(words), 6)
    chosen = np.flatnonzero((lengths == 6) | (lengths == 7))
    starts = np.unique([words[i][:3] for i in chosen], return_inverse=True)[1]
    a, b = spelling.near_pairs(codes[chosen], lengths[chosen], starts, base[chosen], np.zeros(len(chosen), bool), everything)
    found = {(words[chosen[i]], words[chosen[j]]) for i, j in zip(a, b, strict=True)}
    expected = {(words[i], words[j]) for i in chosen for j in chosen if words[i][:3] == words[j][:3]
                and min(lengths[i], lengths[j]) == 6 and is_near(words[i], words[j])}
    assert found == expected
