"""Deduplication, decontamination and encoding of documents, against brute force on small made-up rows."""

from __future__ import annotations

import hashlib
import os
import random
import re

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from pawledger.llm import bpe, exact_dedup, ngram_join, phrase_index, toxicity
from pawledger.llm.batches import PART_BYTES, small_parts
from pawledger.llm.components import connected_components

SCHEMA = "doc_id long, text string, node string, row string, n_chars string"


def table(spark, texts, first_id=1):
    """Documents with columns whose names also occur inside the operators."""
    return spark.createDataFrame([(first_id + i, t, "x", "y", None) for i, t in enumerate(texts)], SCHEMA)


def made_up_texts() -> list[str | None]:
    rng = random.Random(5)
    words = [f"w{i}" for i in range(400)]
    base = [" ".join(rng.choice(words) for _ in range(n)) for n in (30, 60, 60, 200, 1500, 5)]
    texts: list[str | None] = list(base)
    for text in base:
        split = text.split()
        for edits in (1, 1, 2, 6):
            changed = list(split)
            for _ in range(edits):
                changed[rng.randrange(len(changed))] = "new" + str(rng.randrange(9))
            texts.append(" ".join(changed))
    texts += [None, "", " \t\n", "one", "ONE", "two words", "two words", base[1].upper(), base[1].replace(" ", "\n"), "é ü"]
    passage = " ".join(words[:50])
    texts += [f"{passage} {' '.join(rng.choice(words) for _ in range(n))}" for n in (3, 4, 5, 200, 300)]
    return texts


def test_exact_duplicates_match_brute_force(spark):
    texts = [*made_up_texts(), "many"] + ["ma ny"] * 30
    docs = table(spark, texts)
    rows = {r["doc_id"]: r for r in exact_dedup.find_exact_duplicates(docs, heavy_items=2, tracked_items=64).collect()}
    groups: dict[str, list] = {}
    for i, text in enumerate(texts, 1):
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]", "", text or ""), []).append((-len(text or ""), i))
    assert len(rows) == len(texts)
    for bare, members in groups.items():
        for _, i in members:
            keep = min(members)[1]
            assert tuple(rows[i])[1:] == (keep, len(members), i == keep, hashlib.sha256(bare.encode()).hexdigest())
    kept = exact_dedup.drop_exact_duplicates(docs, heavy_items=2, tracked_items=64)
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted(min(m)[1] for m in groups.values())


def test_repeated_and_missing_ids_keep_one_row(spark):
    docs = spark.createDataFrame([(1, "a"), (1, "a"), (None, "a"), (None, "b"), (None, "b")], "doc_id long, text string")
    for heavy in (1, 1000):
        found = exact_dedup.find_exact_duplicates(docs, heavy_items=heavy).collect()
        assert sorted((r["text_sha256"], r["keep_id"] or 0, r["group_size"]) for r in found if r["kept"]) == sorted(
            [(hashlib.sha256(b"a").hexdigest(), 1, 3), (hashlib.sha256(b"b").hexdigest(), 0, 2)])
        assert exact_dedup.drop_exact_duplicates(docs, heavy_items=heavy).count() == 2


def shingle_set(text, n):
    found = [w for w in re.split(r"[\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) if w]
    return {tuple(found[i:i + n]) for i in range(max(1, len(found) - n + 1))} if found else set()


@pytest.mark.parametrize(("n", "percent", "block"), [(3, 90, 1024), (5, 80, 1024), (3, 90, 4), (1, 60, 1024)])
def test_near_duplicates_match_brute_force(spark, monkeypatch, n, percent, block):
    monkeypatch.setattr(ngram_join, "BLOCK_SETS", block)
    check_near_duplicates(spark, made_up_texts(), n, percent)


def test_near_duplicates_where_every_document_holds_a_passage(spark, monkeypatch):
    monkeypatch.setattr(ngram_join, "CHUNK_GRAMS", 500)
    monkeypatch.setattr(ngram_join, "FRAGMENT_GRAMS", 700)
    passage = " ".join(f"p{i}" for i in range(60))
    check_near_duplicates(spark, [t and f"{passage} {t}" for t in made_up_texts()], 5, 80)


def test_near_duplicates_in_several_blocks_of_sketches(spark, monkeypatch):
    for name, value in {"BLOCK_SETS": 4, "SKETCH_SETS": 8, "FRAGMENT_GRAMS": 100, "CHUNK_COUNTS": 10}.items():
        monkeypatch.setattr(ngram_join, name, value)
    passage = " ".join(f"p{i}" for i in range(60))
    check_near_duplicates(spark, [t and f"{passage} {t}" for t in made_up_texts()], 5, 80)


def test_texts_that_share_a_passage_are_not_compared_as_one_class(spark, monkeypatch):
    passage = " ".join(f"p{i}" for i in range(78))
    texts = [f"{passage} " + " ".join(f"own{d}x{i}" for i in range(22)) for d in range(60)]
    texts.append(texts[0] + " more")
    compared, exact_links = [], ngram_join._exact_links

    def spy(candidates, n, percent):
        compared.append(candidates.groupBy("klass").count().agg({"count": "max"}).first()[0])
        return exact_links(candidates, n, percent)

    monkeypatch.setattr(ngram_join, "BLOCK_SETS", 16)
    monkeypatch.setattr(ngram_join, "_exact_links", spy)
    found = ngram_join.near_duplicate_classes(table(spark, texts)).collect()
    assert {r["doc_id"]: r["component_id"] for r in found} == {**{i: i for i in range(1, 61)}, 61: 1}
    assert compared == [2]


def check_near_duplicates(spark, texts, n, percent):
    sets = {i: shingle_set(t, n) for i, t in enumerate(texts, 1)}
    root = {i: i for i in sets}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                low, high = sorted((root[a], root[b]))
                root = {i: low if r == high else r for i, r in root.items()}
    docs = table(spark, texts)
    found = ngram_join.near_duplicate_classes(docs, n, percent).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in found} == {i: (len(s), root[i]) for i, s in sets.items()}
    kept = ngram_join.drop_near_duplicates(docs, n, percent)
    assert kept.columns == docs.columns
    assert {r["doc_id"] for r in kept.collect()} == {i for i in sets if root[i] == i}


def test_components_of_a_chain_and_a_star(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, 100 + i) for i in range(1, 60)] + [(7, 7), (None, 3)]
    found = connected_components(spark.createDataFrame(edges, "u long, v long")).collect()
    assert {r["node"]: r["root"] for r in found} == {**dict.fromkeys(range(41), 0), **dict.fromkeys(range(100, 160), 100)}
    assert len(found) == 101


def brute_force_hits(text, items, window):
    found = phrase_index.words((text or "").encode())
    hit, matched = set(), set()
    for item_id, item in items:
        wanted = phrase_index.words((item or "").encode())
        size = min(window, len(wanted))
        for i in range(len(wanted) - size + 1 if size else 0):
            for at in range(len(found) - size + 1):
                if found[at:at + size] == wanted[i:i + size]:
                    hit |= set(range(at, at + size))
                    matched.add(str(item_id))
    return len(found), len(hit), sorted(matched)


@pytest.mark.parametrize("shard_words", [20, 250_000])
def test_phrase_hits_match_brute_force(spark, shard_words):
    texts = made_up_texts()
    whole = texts[3]
    items = [(1, " ".join(whole.split()[20:60])), (2, "One."), (3, None), (4, "w1, W2 -- w3"), (5, " ".join(whole.split()[50:63])),
             (12, "w1 w2 w3"), (13, "never seen anywhere")]
    texts += ["w1 w2", "w3 w1 w2 w3 w1 w2 w3", "ONE-one"]
    index = phrase_index.build_phrase_index(table(spark, texts), shard_words=shard_words)
    phrases = spark.createDataFrame(items, "item_id long, text string")
    for block in (2, 100):
        spans = phrase_index.find_phrases(index, phrases, block_phrases=block)
        rows = phrase_index.contamination_report(index, spans).collect()
        assert len(rows) == len(texts)
        for row in rows:
            expected = brute_force_hits(texts[row["doc_id"] - 1], items, 13)
            assert (row["n_words"], row["n_hit"], row["items"]) == expected
            assert row["contaminated"] == (expected[1] > 0 and 20 * expected[1] >= expected[0])


def test_index_is_written_and_read_a_few_shards_at_a_time(spark, tmp_path):
    path = str(tmp_path / "index")
    phrase_index.build_phrase_index(table(spark, ["w1 w2 w3 w4 w5"] * 60).coalesce(1), path, shard_words=5)
    files = [pq.ParquetFile(os.path.join(path, f)).metadata for f in os.listdir(path) if f.endswith(".parquet")]
    sizes = [f.row_group(i).num_rows for f in files for i in range(f.num_row_groups)]
    assert sum(sizes) == 60
    assert max(sizes) <= 4


def test_proximity_matches_allow_displaced_words(spark):
    index = phrase_index.build_phrase_index(table(spark, ["red big fox ran", "red fox ran", "fox red blue green ran"]))
    phrases = spark.createDataFrame([(1, "red fox ran")], "item_id long, text string")
    found = phrase_index.find_phrases(index, phrases, slack=1).collect()
    assert {(r["doc_id"], r["exact"]) for r in found} >= {(1, False), (2, True)}
    assert not any(r["doc_id"] == 3 for r in found)


def test_encoding_is_that_of_the_library_and_decodes_back(spark):
    encoding = bpe.codec(bpe.read_rank_file(bpe.default_rank_file(os.environ["TOKENIZER_DIR"])))
    texts = [*made_up_texts(), "a  b \n\n c<|endoftext|> it's 12345 \x1c x  y", "日本語 テキスト " * 50, "x" * 3000, " " * 500,
             "a" + " " * 40 + "b\n\n" + "\t\u3000\xa0" * 9 + "c" + " " * 8 + "\n" * 30 + "d\x1c" + " " * 12 + "\x1f" + " " * 9]
    docs = table(spark, texts)
    for piece in (7, 100_000):
        rows = bpe.decode_documents(bpe.encode_documents(docs, piece_chars=piece)).collect()
        assert len(rows) == len(texts)
        for row in rows:
            text = texts[row["doc_id"] - 1] or ""
            assert row["token_ids"] == encoding.encode_ordinary(text)
            assert bytes(row["decoded"]) == text.encode()


def test_very_long_runs_of_blanks_are_encoded(spark):
    texts = ["a" + " " * 1_200_000 + "b", "\n" * 1_500_000]
    rows = bpe.decode_documents(bpe.encode_documents(table(spark, texts))).collect()
    assert {bytes(r["decoded"]).decode() for r in rows} == set(texts)


def test_small_parts_hold_every_row_once():
    texts = ["a" * 40, None, "", "é" * 30, "b" * 500, "c", None]
    batches = [pa.record_batch({"row": list(range(7)), "text": pa.array(texts, pa.string())}),
               pa.record_batch({"row": pa.array([], pa.int64()), "text": pa.array([], pa.string())}),
               pa.record_batch({"row": [7], "text": pa.array([None], pa.string())})]
    parts = [p.to_pydict() for p in small_parts(iter(batches), 100)]
    assert [p["row"] for p in parts] == [[0, 1, 2], [3], [4, 5, 6], [7]]
    assert [t for p in parts for t in p["text"]] == [*texts, None]


def test_workers_score_and_encode_a_batch_in_parts(spark, monkeypatch):
    docs = table(spark, [""])
    monkeypatch.setattr(type(docs), "mapInArrow", lambda self, function, schema: function)
    texts = ["some words " * (PART_BYTES // 40)] * 16
    batch = pa.record_batch({"doc_id": list(range(16)), "text": texts})
    for work in (toxicity.score_documents(docs, 0.25), bpe.encode_documents(docs)):
        parts = [p.column("doc_id").to_pylist() for p in work(iter([batch]))]
        assert sum(parts, []) == list(range(16)) and max(map(len, parts)) <= 4


def test_empty_tables_give_empty_results(spark):
    none = table(spark, [])
    assert exact_dedup.find_exact_duplicates(none).count() == 0
    assert exact_dedup.drop_exact_duplicates(none).count() == 0
    assert ngram_join.near_duplicate_classes(none).count() == 0
    assert bpe.token_digests(bpe.decode_documents(bpe.encode_documents(none))).count() == 0
    index = phrase_index.build_phrase_index(none)
    phrases = spark.createDataFrame([], "item_id long, text string")
    assert phrase_index.contamination_report(index, phrase_index.find_phrases(index, phrases)).count() == 0
