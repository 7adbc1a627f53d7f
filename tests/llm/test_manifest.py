"""The manifest against a tree built node by node, on rows made up for the test."""

import random
from hashlib import sha256

import pytest

from orderlens.llm.manifest import prove_documents

DOCS = "doc_id long, text string, lang string, source string, n_chars long, received string, tree int, total int"


def h(text):
    return sha256(text.encode()).hexdigest()


def leaf(row):
    doc_id, text, lang, source, n_chars = row
    return h("".join("-" if x is None else f"{len(str(x).encode())}:{x}" for x in (doc_id, source, lang, n_chars, text)))


def fold(nodes):
    """The root, and for each node what lies left and right of its way there."""
    ways, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for k, i in enumerate(at):
            run = i // 3 * 3
            ways[k].append(("".join(nodes[run:i]), "".join(nodes[i + 1:run + 3])))
        nodes, at = [h("".join(nodes[i:i + 3])) for i in range(0, len(nodes), 3)], [i // 3 for i in at]
    return nodes[0], ways


def by_hand(rows):
    sources = {}
    for *row, received in rows:
        sources.setdefault(row[3], []).append((row[0] is not None, row[0] or 0, leaf(row), leaf([row[0], received, *row[2:]])))
    names = sorted(sources, key=lambda s: (s is not None, (s or "").encode()))
    folded = [fold([x[2] for x in sorted(sources[s])]) for s in names]
    root, above = fold([f[0] for f in folded])
    out = []
    for s, (subroot, ways), up in zip(names, folded, above):
        for (known, doc_id, digest, received), way in zip(sorted(sources[s]), ways):
            version = [received]
            for a, b in way + up:
                version.append(h(a + version[-1] + b))
            proof = h("".join(a + b for a, b in way + up))
            out.append((doc_id if known else None, digest, subroot, root, proof, version[-1], version[-1] == root, None if received == digest else version))
    return sorted(out, key=str)


def result(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def table(spark, rows):
    return spark.createDataFrame([(*r, 1, 2) for r in rows], DOCS).repartition(4)


@pytest.mark.parametrize("levels", [1, 6])
def test_equals_a_tree_built_node_by_node(spark, levels):
    rng, rows = random.Random(levels), []
    for i in range(60 if levels == 1 else 900):
        text = rng.choice(["a\nb", "one line", "", None, "é\n"])
        source = rng.choice(["a", "a", "a", "a", None, "é", "z"] if levels == 1 else ["a"] * 40 + ["b"])
        rows.append((i * 7, text, "en", source, len(text or ""), text and text.replace("\n", "")))
    rows += [(None, "x\n" * 4000, None, "alone", None, "x"), (7, "again", "en", "a", 5, "again"), (7, "again", "en", "a", 5, "again")]
    assert result(prove_documents(table(spark, rows), "received", levels=levels)) == by_hand(rows)


def test_one_row_and_none(spark):
    row = (3, "text", "en", "s", 4, "text")
    assert result(prove_documents(table(spark, [row]))) == by_hand([row])
    assert prove_documents(table(spark, [])).collect() == []
