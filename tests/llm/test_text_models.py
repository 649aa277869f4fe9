import re
from collections import Counter
from math import log10

import numpy as np
import pytest
from pyspark.sql import functions as F

from tertulia.llm import darts, mixing, outliers, patience, ppm, segments


@pytest.fixture(scope="module")
def corpus(spark, data_root):
    return spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")


def test_held_out_languages_are_found(corpus):
    model = ppm.learn(corpus.where("doc_id % 4 != 0"))
    rows = ppm.identify(corpus.where("doc_id % 4 = 0"), model).join(corpus, "doc_id").select("lang", "lang_pred").collect()
    assert np.mean([r.lang == r.lang_pred for r in rows]) > 0.98


def test_code_lengths_are_a_probability():
    model = ppm.PartialMatching(["a"], [(o, k, 0, 3) for o, k in ((0, 97), (1, (32 << 8) | 97), (0, 98))])
    keys = (32 << 8) | np.arange(256)
    assert np.exp2(-model.lengths(keys, 1)).sum() <= 1 + 1e-6


def test_odd_texts_have_a_language_or_none(odd_docs):
    rows = {r.doc_id: r for r in ppm.identify(odd_docs, ppm.learn(odd_docs)).collect()}
    assert [rows[i].lang_pred for i in (1, 2, 3)] == ["und"] * 3 and rows[6].lang_pred == "fr"
    assert {r.lang_pred for r in ppm.identify(odd_docs, ppm.learn(odd_docs.limit(0))).collect()} == {"und"}


def test_signs_are_no_letters(spark):
    docs = spark.createDataFrame([(1, "½ ² ①", "en"), (2, "a ½", "en"), (3, "plain words", "en")], "doc_id long, text string, lang string")
    assert {r.doc_id: r.lang_pred for r in ppm.identify(docs, ppm.learn(docs)).collect()} == {1: "und", 2: "en", 3: "en"}


def best_sum(scores):
    return max(sum(scores[a:b]) for a in range(len(scores)) for b in range(a + 1, len(scores) + 1))


def test_segments_hold_the_best_one():
    rng = np.random.default_rng(5)
    for _ in range(300):
        scores = np.where(rng.random(20) < 0.3, rng.normal(1, 2, 20), 0.0)
        found = segments.maximal_segments([(i, s) for i, s in enumerate(scores) if s], 20, 0.5)
        best = best_sum((scores - 0.5).tolist())
        assert not found or max(s for _, _, s in found) == pytest.approx(best)
        assert found or best <= 0
        assert all(a[1] <= b[0] for a, b in zip(found, found[1:]))


def all_segments(scores, low, high):
    """The best run of scores, the shortest of equal ones, and those of the parts on either side of it."""
    runs = [(sum(scores[a:b]), a - b, a, b) for a in range(low, high) for b in range(a + 1, high + 1)]
    best = max(runs, default=(0,))
    if best[0] <= 0:
        return []
    a, b = best[2:]
    return [*all_segments(scores, low, a), (a, b, best[0]), *all_segments(scores, b, high)]


def test_all_segments_are_found():
    rng = np.random.default_rng(6)
    for _ in range(200):
        scores = np.where(rng.random(15) < 0.5, rng.normal(1, 2, 15), 0.0)
        found = segments.maximal_segments([(i, s) for i, s in enumerate(scores) if s], 15, 0.5)
        expected = all_segments((scores - 0.5).tolist(), 0, 15)
        assert [x[:2] for x in found] == [x[:2] for x in expected]
        assert [x[2] for x in found] == pytest.approx([x[2] for x in expected])


def test_few_labels_teach_rare_insults(spark, data_root):
    docs, labels = (spark.read.parquet(f"{data_root}/sf0.1/{t}.parquet") for t in ("documents", "labels"))
    model = segments.learn(docs, labels.where("doc_id % 5 = 1"))
    held = labels.where("doc_id % 5 = 0")
    rows = segments.score_toxicity(docs.join(held, "doc_id", "left_semi"), model).join(held, "doc_id").collect()
    assert np.mean([r.score >= 0.3 for r in rows if r.toxic]) >= 0.9
    assert np.mean([r.score >= 0.3 for r in rows if not r.toxic]) < 0.03


def test_a_repeated_insult_marks_each_passage():
    model = segments.ToxicityModel(segments.WordScores({"blip": 9.0}), 1.0)
    words = ["blip", *["calm"] * 40, "blip"]
    assert [x[:2] for x in model.passages(words)] == [(0, 1), (41, 42)]
    assert model.surprise(words) == pytest.approx(model.surprise(words[:-1] + ["calm"]))


def test_held_out_toxicity(spark, data_root, odd_docs):
    docs, labels = (spark.read.parquet(f"{data_root}/sf0.1/{t}.parquet") for t in ("documents", "labels"))
    model = segments.learn(docs, labels.where("doc_id % 4 != 0"))
    held = labels.where("doc_id % 4 = 0")
    rows = segments.score_toxicity(docs.join(held, "doc_id", "left_semi"), model).join(held, "doc_id").collect()
    right = [(r.score >= 0.3) == bool(r.toxic) for r in rows]
    assert np.mean(right) > 0.96
    scores = [r.score for r in segments.score_toxicity(odd_docs, model).collect()]
    assert len(scores) == 9 and all(0 <= s < 0.3 for s in scores)


def test_licences(spark, odd_docs):
    texts = ["Some text. Licensed under the Apache License, Version 2.0. More.", "LICENSED under CC BY-NC 4.0", "a license to drive",
             "Released under the MIT License.\nReleased under the MIT License."]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = sorted(patience.scan_licences(docs).collect())
    assert [r.licence for r in rows] == ["Apache-2.0", "CC-BY-NC-4.0", None, "MIT"]
    assert (rows[0].first_word, rows[0].end_word, rows[0].coverage) == (2, 10, 1.0)
    assert patience.align("x a b y c d".split(), "a b z c d".split()) == [(1, 0), (2, 1), (4, 3), (5, 4)]
    assert {r.licence for r in patience.scan_licences(odd_docs).collect()} == {None}


def measured(text):
    words = [w for w in re.split(r"[\x20\x09-\x0D]+", text or "") if w]
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    counts = Counter(windows)
    again = {i + k for i, w in enumerate(windows) if counts[w] > 1 for k in range(3)}
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text or ""), len(lines) - len(set(lines)), len(again))


def test_text_statistics_and_verdicts(corpus, odd_docs):
    columns = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    for docs in (corpus, odd_docs):
        for r in outliers.measure(docs.select("doc_id", "text")).collect():
            assert tuple(r[c] for c in columns) == measured(r.text)
    rows = {r.doc_id: r for r in outliers.quality_verdicts(odd_docs).collect()}
    assert len(rows) == 8 and not any(rows[i].kept for i in (1, 2, 3))


def test_outliers_of_small_groups_are_found(spark):
    rng = np.random.default_rng(3)
    words = ["".join(rng.choice(list("abcdefghij"), n)) for n in rng.integers(2, 10, 800)]
    plain = lambda: " ".join(rng.choice(words, rng.integers(80, 150)))
    rows = [(i, plain(), "en", "large") for i in range(300)]
    for i, (lang, source) in enumerate([("en", "small"), ("fr", "large")]):
        rows += [(1000 + 10 * i + k, plain(), lang, source) for k in range(5)]
        # deliberately corrupted text, made up for this test
        rows.append((2000 + i, " ".join(f"{w} #$%&*|<>" for w in plain().split()), lang, source))
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    kept = {r.doc_id: r.kept for r in outliers.quality_verdicts(docs).collect()}
    assert len(kept) == 312 and {i for i in kept if not kept[i]} == {2000, 2001}


def test_near_duplicates_equal_all_pairs(corpus, odd_docs):
    sets = {}
    for r in corpus.collect():
        words = (r.text or "").lower().split()
        sets[r.doc_id] = {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
    ids, root = sorted(sets), {i: i for i in sets}
    for n, a in enumerate(ids):
        for b in ids[:n]:
            x, y = sets[a], sets[b]
            if x and 5 * min(len(x), len(y)) >= 4 * max(len(x), len(y)) and 5 * len(x & y) >= 4 * len(x | y):
                low, high = sorted((root[a], root[b]))
                root = {i: low if r == high else r for i, r in root.items()}
    assert {r.doc_id: r.class_id for r in darts.near_duplicates(corpus).collect()} == root
    kept = darts.drop_near_duplicates(corpus)
    assert kept.columns == corpus.columns and kept.count() == len(set(root.values()))
    assert len(darts.near_duplicates(odd_docs).collect()) == 9
    assert darts.drop_near_duplicates(odd_docs).count() == 8
    clashing = odd_docs.withColumn("_row", F.lit("kept"))
    assert {r._row for r in darts.drop_near_duplicates(clashing).collect()} == {"kept"}


def test_copies_alike_only_through_their_original_share_a_class(spark):
    rng = np.random.default_rng(7)
    original = [f"w{i}" for i in range(200)]
    rows = [(0, " ".join(original))]
    for n in range(1, 401):  # made-up copies, each with four other words changed
        words = list(original)
        for place in rng.choice(range(5, 195), 4, replace=False):
            words[place] = f"x{n}.{place}"
        rows.append((n, " ".join(words)))
    found = darts.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert len(found) == 401 and {r.class_id for r in found} == {0}


def test_near_copies_are_compared_with_few_others(spark, monkeypatch):
    words = [f"w{i}" for i in range(200)]  # copies of one made-up text, each with another word changed
    rows = [(i, " ".join(words[:i] + ["changed"] + words[i + 1:])) for i in range(200)]
    compared, real = [], darts._pairs_that
    monkeypatch.setattr(darts, "_pairs_that", lambda pairs, *more: compared.append(pairs.count()) or real(pairs, *more))
    found = darts.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.class_id for r in found} == {0} and len(found) == 200
    assert max(compared) <= 4 * len(rows)


def test_signatures_estimate_weighted_similarity():
    rng = np.random.default_rng(2)
    elements = rng.integers(1, 2**63, 300).astype(np.uint64)
    a, b = rng.integers(1, 5, 300), rng.integers(1, 5, 300)
    signed = darts.signatures(np.tile(elements, 2), np.concatenate([a, b]), np.repeat([0, 1], 300), 2)
    assert np.mean(signed[0] == signed[1]) == pytest.approx(np.minimum(a, b).sum() / np.maximum(a, b).sum(), abs=0.2)


def test_base_scores_and_repetition(corpus, odd_docs):
    rows = mixing.score_texts(corpus, "doc_id % 10 != 0").join(corpus.select("doc_id", "text"), "doc_id").collect()
    counts = Counter(w for r in rows if r.doc_id % 10 for w in [*mixing.words_of(r.text), mixing.END])
    total, distinct = sum(counts.values()), len(counts)
    for r in rows:
        words = [*mixing.words_of(r.text), mixing.END]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(words), sum(counts[w] > 0 for w in words), total)
        assert r.base_score == pytest.approx(sum(log10((counts[w] + 0.1) / (total + 0.1 * (distinct + 1))) for w in words))
        assert r.score < 0
    held_out = [r for r in rows if r.doc_id % 10 == 0]
    assert held_out and sum(r.score for r in held_out) > sum(r.base_score for r in held_out)
    assert mixing.score_texts(odd_docs, "doc_id != 4").count() == 9


def test_followers_are_chosen_after_all_are_counted(spark):
    # made-up texts in two parts: "least" comes second in each, but first over both
    texts = [["we want more"] * 3 + ["we want least"] * 2, ["we want most"] * 3 + ["we want least"] * 2]
    docs = spark.createDataFrame(spark.sparkContext.parallelize(texts, 2).flatMap(lambda part: [(t,) for t in part]), "text string")
    table = mixing.learn_followers(docs, "true", 30)
    for last, found in (("least", True), ("more", False), ("most", False)):
        kind, right = table.foretold(mixing.Hashes().followers(mixing.words_of(f"we want {last}")), False)
        assert kind[0] >= 0 and right[0] == found


def test_shared_beginnings_cost_each_word_the_same():
    rng = np.random.default_rng(7)
    counts = rng.integers(0, 9, (2, mixing.PREDICTORS, 1 << 15)).astype(np.float32)
    mixer = mixing.Mixer(*counts, np.full((mixing.GATES, mixing.PREDICTORS), 0.3), np.full((mixing.GATES, mixing.STEPS), 0.5))
    words = [b"\n", b"in", b"inn", b"inner", b"inner", b"other", b"others"]
    assert mixer.costs(words) == pytest.approx([mixer.costs([w])[0] for w in words])
