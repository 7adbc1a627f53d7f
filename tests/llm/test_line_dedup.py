"""Common lines against a direct reading of the rule, on texts made up for the test."""

import random
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest

from orderlens.llm.line_dedup import common_lines, drop_common_lines

DOCS = "doc_id long, text string, line int, keep string"
SPACE = " \t\n\v\f\r"


def key(line):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in line.strip(SPACE))


def by_hand(rows, least_docs, least_chars=1):
    holders = defaultdict(set)
    for i, text in rows:
        for line in (text or "").split("\n"):
            holders[key(line)].add((i, text or ""))
    out = []
    for i, text in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(key(x)) < least_chars or len(holders[key(x)]) < least_docs]
        out.append((i, len(lines), len(lines) - len(kept), "\n".join(kept)))
    return sorted(out, key=str)


def table(spark, rows):
    return spark.createDataFrame([(i, t, 1, "x") for i, t in rows], DOCS).repartition(5)


def result(df):
    return sorted(((r.doc_id, r.n_lines, r.n_dropped, r.text) for r in df.collect()), key=str)


@pytest.mark.parametrize("seed, common", [(1, 40), (2, 1)])
def test_lines_match_the_rule(spark, seed, common):
    rng = random.Random(seed)
    known = [f"Line {k} É {'x' * k}" for k in range(common)]
    dressed = lambda line: rng.choice(["", " ", "\t\v"]) + rng.choice([line, line.upper(), line.lower()]) + rng.choice(["", "\r", "\x0c "])
    rows = [(i, "\n".join(rng.choice([dressed(rng.choice(known)), f"own {i}", "", "  "]) for _ in range(rng.randint(0, 12)))) for i in range(400)]
    rows += [(None, "same\nline 0"), (None, None), (7, "same"), (7, "other\nsame"), (8, rows[8][1]), (900, "\n" * 5000), (901, "same\n" * 3000), (902, " same ")]
    assert result(drop_common_lines(table(spark, rows))) == by_hand(rows, 10)
    assert result(drop_common_lines(table(spark, rows), least_docs=3, least_chars=5)) == by_hand(rows, 3, 5)


def test_empty_table(spark):
    assert drop_common_lines(table(spark, [])).collect() == []


@pytest.mark.parametrize("parts, batch", [(1, 7), (9, 3), (40, 1), (3, 1000)])
def test_counts_meet_across_partitions_and_batches(parts, batch):
    rng = random.Random(parts)
    rows = sorted((k, -k, d, 5, line, 9) for k in range(12) for d in range([2, 3, 4, 60][k % 4]) for line in range(rng.randint(1, 3)))
    border = sorted(rng.sample(range(len(rows)), parts - 1))
    dropped, undecided, docs = set(), [], defaultdict(int)
    for a, b in zip([0, *border], [*border, len(rows)]):
        while 0 < a < len(rows) and rows[a][:4] == rows[a - 1][:4]:
            a += 1  # a document's equal lines lie in one partition
        while 0 < b < len(rows) and rows[b][:4] == rows[b - 1][:4]:
            b += 1
        columns = list(zip(*rows[a:b])) or [()] * 6
        whole = pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], list("abcdef"))
        for out in common_lines((whole.slice(i, batch) for i in range(0, b - a, batch)), 4):
            for r in out.to_pylist():
                if r["docs"] is not None:
                    docs[r["high"]] += r["docs"]
                elif r["high"] is None:
                    dropped.add((r["id"], r["line"]))
                else:
                    undecided.append(r)
    assert len(undecided) <= 2 * 3 * 3 * parts
    found = np.array([k for k, *_ in rows])
    wanted = {k for k in set(found.tolist()) if len({r[2] for r in rows if r[0] == k}) >= 4}
    assert {r["high"] for r in undecided if docs[r["high"]] >= 4} <= wanted
    assert dropped | {(r["id"], r["line"]) for r in undecided if docs[r["high"]] >= 4} == {(r[2], r[4]) for r in rows if r[0] in wanted}
