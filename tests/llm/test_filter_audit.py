"""The filter interaction audit, against replaying every order over the documents themselves."""

from __future__ import annotations

import os
from itertools import permutations

import duckdb
import pytest

from pawledger.llm import filter_audit, queries
from tests.helpers import canonical

LONG = " ".join(f"w{i}" for i in range(250))


def made_up_documents():
    """(doc_id, source, text): every filter fails alone, with others and not at all."""
    texts = [LONG, LONG, LONG + " $", "same " * 300, "SAME " * 300, "", None, "short", "short", LONG.upper(), "é " * 50]
    return [(i, ("x", "", None)[i % 3], t) for i, t in enumerate(texts)] + [(0, "x", LONG), (None, "x", LONG)]


def fails(rows, row):
    text = row[2] or ""
    words = text.split()
    return {"A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words),
            "C": 100 * sum("A" <= c <= "Z" for c in text) > 2 * len(text), "D": any(c in "#$%&*|" for c in text),
            "E": row[0] is not None and any(r[0] is not None and r[0] < row[0] and (r[2] or "") == text for r in rows)}


def replayed(rows, good, toxic):
    found = []
    for part in {r[1] or "" for r in rows}:
        own = [(r, fails(rows, r)) for r in rows if (r[1] or "") == part]
        steps = []
        for order in map("".join, permutations("ABCDE")):
            left = own
            for step, f in enumerate(order, 1):
                gone = [r for r, failed in left if failed[f]]
                left = [x for x in left if not x[1][f]]
                steps.append((part, order, step, len(left), len(gone), sum(x[f] for _, x in own) - len(gone),
                              sum(x[f] and sum(x.values()) == 1 for _, x in own),
                              sum(r[0] in good for r in gone), sum(r[0] in toxic for r in gone)))
        found += [(*s, sum(o[4] for o in steps if o[1][o[2] - 1] == s[1][s[2] - 1])) for s in steps]
    return found


def test_every_order_matches_a_replay(spark):
    rows = made_up_documents()
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string").selectExpr("*", "1 AS failed", "2 AS n")
    labels = spark.createDataFrame([(0, 1, 0), (1, 1, 1), (1, 0, None), (3, None, 1), (99, 1, 1)],
                                   "doc_id long, quality int, toxic int")
    got = filter_audit.audit_filters(docs, labels)
    assert canonical(got.collect()) == canonical(replayed(rows, {0, 1}, {1, 3}))
    assert filter_audit.audit_filters(docs.limit(0), labels).count() == 0


def test_shapley_values_are_the_mean_over_all_orders():
    removed = filter_audit.coalition_removals({0: 7, 1: 2, 3: 5, 6: 1, 7: 4}, 3)
    expected = [sum(removed[sum(1 << j for j in order[:order.index(i) + 1])]
                    - removed[sum(1 << j for j in order[:order.index(i)])] for order in permutations(range(3)))
                for i in range(3)]
    assert [6 * x for x in filter_audit.shapley_values(removed, 3)] == expected


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_audit_matches_sql(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    if not os.path.isdir(data_dir):
        pytest.skip(f"{data_dir} is absent")
    con = duckdb.connect()
    for name in ("documents", "labels"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM '{data_dir}/{name}.parquet'")
    expected = con.execute(filter_audit.FILTER_AUDIT_SQL).fetchall()
    assert canonical(queries.filter_interactions(spark, data_dir).collect()) == canonical(expected)
