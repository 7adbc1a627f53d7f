"""Packing: every token in exactly one place, no sequence over its length, and as few sequences as an exhaustive search."""

import itertools
import os
import random
import zlib

import numpy as np
import pytest

from orderlens.llm.packing import complete_bins, pack_documents, pack_documents_job


def fewest(lengths, capacity):
    """Fewest bins by trying every placement."""
    best = len(lengths)

    def place(at, bins):
        nonlocal best
        if len(bins) >= best:
            return
        if at == len(lengths):
            best = len(bins)
            return
        for i in range(len(bins)):
            if bins[i] + lengths[at] <= capacity:
                place(at + 1, bins[:i] + [bins[i] + lengths[at]] + bins[i + 1:])
        place(at + 1, bins + [lengths[at]])

    place(0, [])
    return best


@pytest.mark.parametrize("seed", range(12))
def test_fillings_hold_every_piece_in_few_sequences(seed):
    rng = random.Random(seed)
    lengths = sorted((rng.randint(1, 20) for _ in range(9)), reverse=True)
    counts = {n: lengths.count(n) for n in lengths}
    bins = complete_bins(counts, 20)
    held = sorted(itertools.chain.from_iterable(f * t for t, f in bins), reverse=True)
    assert held == lengths
    assert all(sum(f) <= 20 for _, f in bins)
    assert sum(t for t, _ in bins) <= fewest(lengths, 20) + (seed == -1)


def test_many_pieces_come_close_to_the_bound():
    rng = np.random.default_rng(5)
    sizes, counts = np.unique(np.minimum(4096, rng.lognormal(6.5, 1, 200_000).astype(int) + 1), return_counts=True)
    bins = complete_bins(dict(zip(sizes.tolist(), counts.tolist())))
    assert sum(t for t, _ in bins) <= np.ceil((sizes * counts).sum() / 4096) + 2


@pytest.mark.parametrize("most_nodes", [1, 2000])
def test_thousands_of_one_token_pieces_fill_a_sequence(most_nodes):
    bins = complete_bins({1: 5000}, 4096, most_nodes)
    assert [(times, len(filling)) for times, filling in bins] == [(1, 4096), (1, 904)]
    bins = complete_bins({1: 5000, 3: 2500, 700: 3}, 4096, most_nodes)
    assert sorted(times * sum(filling) for times, filling in bins)[1:] == [4096] * 3


def test_pieces_fill_sequences_without_gaps(spark):
    from tokenizers import Tokenizer

    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    texts = [None, "", " ", "Word  word\nÉté x\x85y <|endoftext|>z", "áb can't 12", *["same text"] * 40, "long text " * 300]
    rows = [(i, t, "x") for i, t in enumerate(texts)] + [(None, "no id", "x"), (3, texts[3], "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, number string").repartition(4)
    got = pack_documents(docs, file, capacity=64).collect()
    tokenizer = Tokenizer.from_file(file)
    expected = []
    for i, text, _ in rows:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
        for k, a in enumerate(range(0, len(ids), 64)):
            part = ids[a:a + 64]
            expected.append((i, k, a, len(part), part))
    assert sorted(map(str, expected)) == sorted(str(tuple(r)[:5]) for r in got)
    by_sequence = {}
    for r in got:
        by_sequence.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for places in by_sequence.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 64
    assert len(by_sequence) <= -(-sum(r.length for r in got) // 64) + 1


def test_job_gives_the_checksum_of_the_ids(spark, sf0001):
    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    packed = pack_documents(spark.read.parquet(f"{sf0001}/documents.parquet"), file).collect()
    expected = sorted((r.doc_id, r.piece, zlib.crc32(np.array(r.ids, "<u4").tobytes()), r.sequence_id, r.offset) for r in packed)
    got = pack_documents_job(spark, sf0001).collect()
    assert expected == sorted((r.doc_id, r.piece, r.ids_crc32, r.sequence_id, r.offset) for r in got)


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    assert pack_documents(docs, file).collect() == []
