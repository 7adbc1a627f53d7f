"""Near copies against a plain comparison of all pairs, on texts made up for the test."""

import random

import numpy as np

from orderlens.llm.near_dedup import alike_in_differences, near_duplicates, nearness


def common(a, b):
    """Longest common subsequence, cell by cell."""
    row = [0] * (len(b) + 1)
    for x in a:
        before = 0
        for j, y in enumerate(b):
            before, row[j + 1] = row[j + 1], before + 1 if x == y else max(row[j + 1], row[j])
    return row[-1]


def edited(rng, words, edits, vocabulary=60):
    out = list(words)
    for _ in range(edits):
        i = rng.randrange(len(out) + 1)
        if rng.random() < 0.5 and 1 < len(out) and i < len(out):
            out.pop(i)
        else:
            out.insert(i, rng.randint(0, vocabulary))
    return out


def test_alignment_equals_the_longest_common_part():
    rng = random.Random(1)
    for _ in range(3000):
        a = [rng.randint(0, 60) for _ in range(rng.randint(1, 30))]
        b = edited(rng, a, rng.randint(0, 12))
        shared = common(a, b)
        assert (nearness(np.array(a, np.uint64), np.array(b, np.uint64), 0.8) == 2) == (shared >= 0.8 * (len(a) + len(b) - shared) - 1e-9)


def test_what_lies_far_from_a_leader_is_like_none_of_its_copies():
    rng, near = random.Random(2), lambda a, b: nearness(np.array(a, np.uint64), np.array(b, np.uint64), 0.8)
    for _ in range(5000):
        leader = [rng.randint(0, 60) for _ in range(rng.randint(5, 30))]
        copy = edited(rng, leader, rng.randint(0, 4))
        third = edited(rng, copy, rng.randint(0, 4))
        assert near(leader, third) or not (near(leader, copy) == near(copy, third) == 2)


def test_near_copies_among_texts_with_a_common_passage(spark):
    rng = random.Random(3)
    invented = lambda n: [f"w{rng.randint(0, 5000)}" for _ in range(n)]
    passage, rows, origin = invented(80), [], {}
    for group in range(60):  # all share a passage that is a third to half of them
        base = invented(60) + passage + invented(60)
        for copy in range(1 + group % 4):
            words = list(base)
            for i in rng.sample(range(len(words)), 14 * (copy > 0)):  # seven in a hundred words are changed
                words[i] = f"x{rng.randint(0, 10 ** 6)}"
            origin[len(rows)] = group
            rows.append((len(rows), " ".join(words)))
    docs = spark.createDataFrame([(i, t, 1) for i, t in rows], "doc_id long, text string, number int").repartition(4)
    classes = {r.doc_id: r.class_id for r in near_duplicates(docs).collect()}
    first = {}
    for i, group in sorted(origin.items()):
        first.setdefault(group, i)
    assert all(origin[c] == origin[i] for i, c in classes.items())
    copies = [i for i, group in origin.items() if first[group] != i]
    assert sum(classes[i] == first[origin[i]] for i in copies) >= 0.9 * len(copies)


def test_no_pair_is_lost_among_many_texts_with_a_long_common_passage(spark):
    rng = random.Random(4)
    invented = lambda n: [f"w{rng.randint(0, 5000)}" for _ in range(n)]
    passage, rows = invented(90), []
    for _ in range(150):  # three in five words are the same in all texts; each text has one copy, with 15 in 150 words changed
        words = passage + invented(60)
        rows.append((len(rows), " ".join(words)))
        for i in rng.sample(range(len(words)), 15):
            words[i] = f"x{rng.randint(0, 10 ** 6)}"
        rows.append((len(rows), " ".join(words)))
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    classes = {r.doc_id: r.class_id for r in near_duplicates(docs).collect()}
    assert all(c in (i, i - i % 2) for i, c in classes.items())
    assert sum(classes[i] == i - 1 for i in range(1, 300, 2)) >= 145


def test_texts_unlike_their_leader_meet_only_texts_with_the_same_differences(spark):
    rng = random.Random(5)
    origin = [rng.randint(0, 3000) for _ in range(100)]
    texts = [origin] + [edited(rng, origin, rng.choice([2, 5, 9, 14, 26, 32]), 3000) for _ in range(200)]
    texts += [edited(rng, texts[i], 3) for i in range(1, 60)] + [origin[50:] + origin[:50], origin[48:] + origin[:48]]
    words = [np.array(t, np.uint64) for t in texts]
    likeness = lambda i, j: nearness(words[i], words[j], 0.8)
    told = [(0, i, likeness(i, 0) == 2, likeness(i, 0) == 0) for i in range(1, len(texts))]
    unlike = {head for _, head, near, _ in told if not near}
    alike = {(min(i, j), max(i, j)) for i in unlike for j in range(1, len(texts)) if i != j and likeness(i, j) == 2}
    docs = spark.createDataFrame([(i, " ".join(map(str, t))) for i, t in enumerate(texts)], "doc_id long, text string")
    told = spark.createDataFrame([(*row, 0 if row[2] else row[1], not row[2]) for row in told],
                                 "leader long, head long, near boolean, far boolean, class long, apart boolean")
    met = {(min(r), max(r)) for r in alike_in_differences(told, docs, 0.8).collect()}
    assert len(unlike) > 60 and len(alike) > 10 and alike <= met
    assert len(met) < 3 * len(texts) < len(unlike) * len(texts) / 20
