"""The stages treat every row by its own text, also where ids are missing or repeated. All texts are made up for the test."""

import random

import corpus_pipeline as pipeline

DOCS = "doc_id long, text string, source string, n_chars long"


def invented(rng, count):
    return " ".join(f"w{rng.randint(0, 9000)}" for _ in range(count))


def table(spark, rows):
    return spark.createDataFrame([(i, t, "a", len(t or "")) for i, t in rows], DOCS).repartition(3)


def result(df):
    return sorted(((r.doc_id, r.text) for r in df.collect()), key=str)


def test_rejected_texts_go_and_clean_ones_with_their_id_stay(spark, tmp_path):
    rng = random.Random(4)
    clean = lambda: " ".join(rng.choice(["the", "of", "house", "river", "walks", "quiet"]) for _ in range(60))
    loud = lambda: " ".join(w.upper() + "!!" for w in clean().split())
    rows = [(i, loud() if i % 3 == 1 else clean()) for i in range(300)]
    odd = [(None, loud()), (None, clean()), (500, loud()), (500, clean())]
    labels = [(i, int(i % 3 != 1), 0) for i in range(150)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    kept = result(pipeline.keep_clean(spark, table(spark, rows + odd), str(tmp_path)))
    assert [x for x in kept if x[0] in (None, 500)] == sorted([odd[1], odd[3]], key=str)


def test_one_near_copy_stays_whatever_its_id(spark):
    rng = random.Random(5)
    text, other, third = (invented(rng, 100) for _ in range(3))
    rows = [(7, text), (None, text + " x"), (None, text + " y"), (7, other), (8, other), (9, third), (9, third), (None, None), (None, None)]
    kept = result(pipeline.keep_one_of_each(spark, table(spark, rows), ""))
    assert len(kept) == 4 and (9, third) in kept and (None, None) in kept
    assert sum(t is not None and t.startswith(text) for _, t in kept) == sum(t == other for _, t in kept) == 1


def test_passages_go_from_their_own_row_only(spark):
    rng = random.Random(6)
    passage, a, b, c, d = (invented(rng, 80) for _ in range(5))
    rows = [(1, passage), (2, f"{a} {passage}"), (2, b), (None, f"{c} {passage}"), (None, d)]
    left = result(pipeline.remove_passages(spark, table(spark, rows), ""))
    assert sorted(t.strip() for _, t in left) == sorted([passage, a, b, c, d])


def test_short_texts_have_no_passages_to_remove(spark):
    rows = [(1, "a few words"), (2, "a few words"), (3, None)]
    assert result(pipeline.remove_passages(spark, table(spark, rows), "")) == rows


CLASHING = "doc_id long, text string, source string, lang string, n_chars long, key string, number int, given string, `left behind` string, row int, `a.b` int"


def with_clashes(spark, rows):
    return spark.createDataFrame([(i, t, "a", "en", len(t or ""), "k", 1, "g", "l", 5, 6) for i, t in rows], CLASHING).repartition(2)


def test_stages_keep_other_columns_whatever_their_names(spark):
    rng = random.Random(7)
    passage, own = invented(rng, 80), invented(rng, 60)
    docs = with_clashes(spark, [(1, passage), (2, f"{own} {passage}"), (3, passage), (4, "password=made-up-for-tests"), (None, "")])
    for stage, left in ((pipeline.keep_one_of_each, 4), (pipeline.remove_passages, 5), (pipeline.hide_secrets, 5)):
        out = stage(spark, docs, "")
        assert out.dtypes == docs.dtypes and out.count() == left
        assert {tuple(r)[5:] for r in out.collect()} == {("k", 1, "g", "l", 5, 6)}
        assert stage(spark, docs.limit(0), "").collect() == []
    masked = {r.doc_id: (r.text, r.n_chars) for r in pipeline.hide_secrets(spark, docs, "").collect()}
    assert masked[4] == ("<secret>", 8) and masked[1][0] == passage


def test_packed_pieces_hold_every_token_once(spark):
    docs = with_clashes(spark, [(1, "one two three"), (2, "four " * 5000), (None, None)])
    pieces = pipeline.pack(spark, docs, "").collect()
    assert sorted({r.doc_id for r in pieces}, key=str) == [1, 2, None]
    assert all(len(r.ids) == r.length for r in pieces) and sum(r.length for r in pieces if r.doc_id == 2) == 5001
    assert pipeline.pack(spark, docs.limit(0), "").collect() == []
