"""Repeated passages against a direct reading of the rule, on small invented texts."""

import random

import pytest

from orderlens.llm.substring_dedup import dedup_substrings
from orderlens.llm.suffix_dedup import dedup_passages


def by_hand(rows, window):
    """The rule word by word."""
    first = {}
    split = [(i, (t or "").encode().split()) for i, t in rows]
    for i, words in split:
        for a in range(len(words) - window + 1):
            key = tuple(words[a:a + window])
            first[key] = min(first.get(key, i), i)
    out = []
    for i, words in split:
        gone = set()
        for a in range(len(words) - window + 1):
            if first[tuple(words[a:a + window])] < i:
                gone.update(range(a, a + window))
        kept = b" ".join(w for k, w in enumerate(words) if k not in gone).decode()
        out.append((i, len(words), len(gone), kept))
    return sorted(out)


def sample_rows(seed, window, count=120):
    """Invented texts that share passages just below, at and above the window length."""
    rng = random.Random(seed)
    passages = [[f"p{k}w{j}é" for j in range(window + rng.randint(-1, 30))] for k in range(12)]
    rows = []
    for i in range(count):
        words = []
        for _ in range(rng.randint(0, 5)):
            words += [f"u{rng.randint(0, 400)}" for _ in range(rng.randint(0, 2 * window))]
            if rng.random() < 0.6:
                p = rng.choice(passages)
                a = rng.randint(0, 4)
                words += p[a:a + rng.randint(window - 2, len(p))]
        rows.append((i * 3, rng.choice([" ", "\n", "\t ", "  "]).join(words)))
    return rows + [(5000, None), (5001, ""), (5002, "  \n "), (5003, "a " * 5000), (5004, "a " * 40), (5005, rows[3][1]),
                   (5006, "a b  c\x1cd")]


@pytest.mark.parametrize("seed", [1, 2])
def test_substrings_match_the_rule(spark, seed):
    rows = sample_rows(seed, 13)
    docs = spark.createDataFrame([(i, t, 1, 2) for i, t in rows], "doc_id long, text string, block int, keys int").repartition(5)
    got = sorted((r.doc_id, r.n_words, r.n_removed, r.text) for r in dedup_substrings(docs).collect())
    assert got == by_hand(rows, 13)


def test_substrings_of_an_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert dedup_substrings(docs).collect() == []


def test_texts_without_any_window_stay_whole(spark):
    rows = [(1, "a b c"), (2, "a b c"), (3, None), (4, " ".join(f"w{i}" for i in range(60)))]
    for alone in (rows[:3], rows[3:]):
        for dedup in (dedup_passages, dedup_substrings):
            got = dedup(spark.createDataFrame(alone, "doc_id long, text string")).collect()
            assert sorted((r.doc_id, r.n_removed, r.text) for r in got) == [(i, 0, t or "") for i, t in alone]


def test_passages_match_the_rule_and_keep_their_space(spark):
    rows = sample_rows(3, 50, count=60)
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    got = dedup_passages(docs).collect()
    assert sorted((r.doc_id, r.n_words, r.n_removed, " ".join(r.text.encode().decode().split(None))) for r in got if r.doc_id != 5006) == [
        (i, n, g, " ".join(t.split())) for i, n, g, t in by_hand(rows, 50) if i != 5006]
    texts = dict(rows)
    assert any(r.n_removed for r in got)
    for r in got:
        assert r.n_removed == sum(p.end - p.start for p in r.passages)
        if not r.n_removed:
            assert r.text == (texts[r.doc_id] or "")
