from itertools import permutations

import pytest

from tertulia.llm import audit


def fails(text, earlier):
    words = [w for w in text.replace("\t", " ").replace("\n", " ").replace("\r", " ").split(" ") if w]
    return {
        "A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words),
        "C": 100 * sum("A" <= c <= "Z" for c in text) > 2 * len(text),
        "D": any(c in "#$%&*|" for c in text), "E": text in earlier,
    }


def applied(rows, labels):
    """All orders, filter by filter, over the rows."""
    found, removals = {}, {}
    texts = [(i, p or "", t or "") for i, p, t in rows]
    last = float("inf")
    own = [(i, p, fails(t, {u for j, _, u in texts if (last if j is None else j) > -1 and (j if j is not None else last) < (i if i is not None else last)}))
           for i, p, t in texts]
    for part in {p for _, p, _ in own}:
        for order in map("".join, permutations("ABCDE")):
            left = [x for x in own if x[1] == part]
            gone = []
            for step, f in enumerate(order, 1):
                out = [x for x in left if x[2][f]]
                left = [x for x in left if not x[2][f]]
                removals[part, f] = removals.get((part, f), 0) + len(out)
                found[part, order, step] = [
                    len(left), len(out), sum(x[2][f] for x in gone),
                    sum(x[2][f] and sum(x[2].values()) == 1 for x in own if x[1] == part),
                    sum(labels.get(x[0], (0, 0))[0] == 1 for x in out), sum(labels.get(x[0], (0, 0))[1] == 1 for x in out)]
                gone += out
    return {k: (*v, removals[k[0], k[1][k[2] - 1]]) for k, v in found.items()}


@pytest.fixture(scope="module")
def made_up():
    """Invented rows: copies over several parts, a repeated row, null ids, texts and sources."""
    long = " ".join(f"word{i}" for i in range(250))
    dull = "again and " * 150
    return [(1, "web", long), (2, "web", long), (3, None, long), (3, "books", long), (4, "books", dull), (5, "books", dull + "#"), (6, "web", "SHORT"),
            (7, "web", None), (8, "", ""), (9, "web", long + " 5 %"), (10, "web", " " + long + " x"), (10, "web", " " + long + " x"),
            (None, "web", long), (None, "books", "alone"), (11, "books", long.upper()), (12, "web", "a\x0bb\x0cc " * 70)]


def test_steps_equal_filters_applied_in_turn(spark, made_up):
    labels = [(1, 1, 0), (2, 1, 1), (4, 0, 1), (5, None, 1), (9, 1, None), (3, 1, 0), (77, 1, 1)]
    docs = spark.createDataFrame(made_up, "doc_id long, source string, text string").selectExpr("*", "1 AS n", "'x' AS first", "0 AS toxic")
    found = audit.filter_interactions(docs, spark.createDataFrame(labels, "doc_id long, quality int, toxic int")).collect()
    plain = [(i, p, t and t.replace("\x0b", " ").replace("\x0c", " ")) for i, p, t in made_up]
    expected = applied(plain, {i: (q, t) for i, q, t in labels})
    assert {(r.part, r.filter_order, r.step): tuple(r)[3:] for r in found} == expected
    assert len(found) == 3 * 120 * 5


def test_shapley_values_share_out_all_removals(spark, data_root):
    docs, labels = (spark.read.parquet(f"{data_root}/sf0.01/{t}.parquet") for t in ("documents", "labels"))
    rows = audit.filter_interactions(docs, labels).where("filter_order = 'ABCDE'").collect()
    assert sum(r.shapley for r in rows) == 120 * sum(r.removed for r in rows)
    assert sum(r.removed for r in rows) + sum(r.kept for r in rows if r.step == 5) == docs.count()
    assert audit.filter_interactions(docs.limit(0), labels).isEmpty()
