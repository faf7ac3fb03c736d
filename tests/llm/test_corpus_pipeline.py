"""Stages of the corpus pipeline on small rows made up here."""

import numpy as np

import corpus_pipeline

RNG = np.random.default_rng(11)


def prose(words):
    return " ".join(f"w{i}" for i in RNG.integers(0, 5000, words))


def test_unlike_documents_stay_whatever_their_ids(spark):
    texts = [prose(60) for _ in range(6)]
    rows = [(None, texts[0]), (None, texts[1]), (None, texts[2]), (None, texts[2]), (7, texts[3]), (7, texts[4]), (8, texts[5]), (9, texts[5])]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = corpus_pipeline.keep_one_of_near_duplicates(spark, docs, "").collect()
    assert sorted(r.text for r in kept) == sorted(texts)
    assert [r.doc_id for r in kept if r.text == texts[5]] == [8]


def test_near_duplicates_leave_other_columns_alone(spark):
    docs = spark.createDataFrame([(1, prose(60), "a"), (2, prose(60), None)], "doc_id long, text string, _text string")
    kept = corpus_pipeline.keep_one_of_near_duplicates(spark, docs, "")
    assert kept.columns == docs.columns and sorted(kept.collect()) == sorted(docs.collect())


def test_shared_passages_go_and_other_text_stays(spark):
    shared, short, own = prose(51), prose(50), [prose(40) for _ in range(6)]
    rows = [(1, f"{own[0]}\n{shared}\t {own[1]}", 7), (2, f"{shared} {own[2]}", 7), (3, f"{own[3]} {short}", 7), (4, f"  {short}\n{own[4]} ", 7),
            (None, None, 7), (5, "", None), (6, own[5] + "\x0b" + own[5], 7), (7, "a b " * 30, 7)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_chars int")
    out = corpus_pipeline.cut_repeated_passages(spark, docs, "")
    assert out.schema == docs.schema
    expected = dict((r[0], r[1:]) for r in rows) | {1: (f"{own[0]}\n{own[1]}", len(own[0]) + 1 + len(own[1])), 2: (own[2], len(own[2])), 7: ("", 0)}
    assert {r.doc_id: (r.text, r.n_chars) for r in out.collect()} == expected


def test_passages_equal_brute_force(spark):
    draw = np.random.default_rng(3)
    pool = [prose(n) for n in (30, 47, 51, 60, 75)]
    texts = [" ".join([prose(draw.integers(0, 9)), *(pool[i] for i in draw.integers(0, 5, draw.integers(0, 4))), prose(5)]) for _ in range(60)]
    seen = {}
    for text in texts:
        words = text.split()
        for i in range(len(words) - 50):
            seen[tuple(words[i:i + 51])] = seen.get(tuple(words[i:i + 51]), 0) + 1
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for doc, text in corpus_pipeline.cut_repeated_passages(spark, docs, "").collect():
        words = texts[doc].split()
        gone = {k for i in range(len(words) - 50) if seen[tuple(words[i:i + 51])] > 1 for k in range(i, i + 51)}
        assert text.split() == [w for k, w in enumerate(words) if k not in gone]


def test_poor_and_contaminated_documents_go(spark, tmp_path):
    # Invented texts: fluent ones with many different words, poor ones that repeat a scrap.
    good, poor = [prose(80) for _ in range(40)], ["## buy $$ now " * int(n) for n in RNG.integers(5, 40, 40)]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(good + poor)] + [(200, good[0][::-1])], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i < 40), 0) for i in range(80) if i % 4], "doc_id long, quality int, toxic int")
    labels.write.parquet(str(tmp_path / "labels.parquet"))
    kept = {r.doc_id for r in corpus_pipeline.keep_good_quality(spark, docs, str(tmp_path)).collect()}
    assert kept - {200} == set(range(40))
    item = " ".join(good[3].split()[20:32])
    spark.createDataFrame([("x", item), ("y", prose(12)), ("z", None)], "item_id string, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    assert {r.doc_id for r in corpus_pipeline.drop_contaminated(spark, docs, str(tmp_path)).collect()} == {*range(80), 200} - {3}
    packed = corpus_pipeline.pack_sequences(spark, docs, "").collect()
    assert {r.doc_id for r in packed} == {*range(80), 200} and max(r.offset + r.length for r in packed) <= 4096
