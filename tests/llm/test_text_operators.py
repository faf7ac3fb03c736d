"""Operators over texts, compared with brute-force versions on small rows made up here."""

import hashlib
import os
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F

from stratum.llm import chat, decontamination, licenses, packing, passages, repeats, sharding, simhash

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
ASCII_LOWER = str.maketrans({c: c.lower() for c in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"})
RNG = np.random.default_rng(5)
VOCABULARY = [f"w{i}é" if i % 7 == 0 else f"w{i}" for i in range(400)]


def prose(words):
    return " ".join(RNG.choice(VOCABULARY, words))


def words(text):
    return WORD.findall((text or "").translate(ASCII_LOWER))


PASSAGE, LONG = prose(90), prose(4000)
TEXTS = [None, "", " \n\t", "one", prose(9), prose(10), PASSAGE, PASSAGE, prose(40) + " " + PASSAGE + " " + prose(40),
         PASSAGE[:430] + prose(60), PASSAGE[200:] + " " + PASSAGE[200:], LONG, LONG[:9000] + "x" + LONG[9000:], "abcab" * 200,
         "Released under the MIT License. Apache License, Version 2.0; CC BY-NC 4.0", "GNU General Public License, version 3",
         "permission is hereby granted, free of charge, to any person obtaining a copy of this software", prose(300), "É" * 700]
# Columns with the names of results, and one that is null throughout.
COLUMNS = "doc_id long, text string, n_words string, kept string, fp string, score string, lang string"


@pytest.fixture(scope="module")
def documents(spark):
    rows = [(i, t, "a", "b", "c", "d", None) for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, COLUMNS).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], COLUMNS)


def test_contamination_equals_brute_force(spark, documents, empty):
    items = [(1, PASSAGE), (2, " ".join(PASSAGE.split()[5:25])), (3, "one"), (4, None), (5, prose(30)), (6, "mit license"), (7, LONG[:300].upper()), (7, "one")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    windows = {}
    for item, text in items:
        w = words(text)
        for i in range(max(1, len(w) - 9) if w else 0):
            windows.setdefault(tuple(w[i:i + 10]), set()).add(str(item))
    for block in (500_000, 40):
        found = {r.doc_id: r for r in decontamination.find_contamination(spark, documents, benchmark, block_windows=block).collect()}
        for i, text in enumerate(TEXTS):
            w, hit, ids = words(text), set(), set()
            for size in {len(x) for x in windows}:
                for at in range(len(w) - size + 1):
                    if own := windows.get(tuple(w[at:at + size])):
                        hit.update(range(at, at + size))
                        ids |= own
            assert (found[i].n_words, found[i].n_hit, found[i]["items"]) == (len(w), len(hit), sorted(ids))
    assert decontamination.find_contamination(spark, documents, benchmark.limit(0)).where("n_hit > 0").count() == 0
    assert decontamination.find_contamination(spark, empty, benchmark).count() == 0
    twice = documents.union(documents)
    assert decontamination.find_contamination(spark, twice, benchmark).count() == len(TEXTS)


def test_license_phrases_equal_brute_force(spark, documents, empty):
    phrases = {t.text: t.label for t in licenses.TEMPLATES if t.phrase}
    found = {r.doc_id: r for r in licenses.scan_licenses(spark, documents).collect()}
    for i, text in enumerate(TEXTS):
        w = words(text)
        expected = sorted((label, at) for p, label in phrases.items() for at in range(len(w)) if w[at:at + len(p.split())] == p.split())
        assert found[i].n_words == len(w)
        assert sorted((m.label, m.first) for m in found[i].matches if m.phrase) == expected
    assert {m.label for m in found[15].matches} == {"gpl-3"} and {m.label for m in found[16].matches} == {"mit"}
    assert licenses.scan_licenses(spark, empty).count() == 0


def test_repeats_equal_brute_force(spark, documents, empty):
    length = 400
    texts = [(t or "").encode() for t in TEXTS]
    seen = Counter(t[i:i + length] for t in texts for i in range(len(t) - length + 1))
    found = {r.doc_id: r for r in repeats.remove_repeats(spark, documents, length, task_rows=5).collect()}
    for i, text in enumerate(texts):
        gone = np.zeros(len(text), bool)
        for at in range(len(text) - length + 1):
            if seen[text[at:at + length]] > 1:
                gone[at:at + length] = True
        assert found[i].kept == np.frombuffer(text, np.uint8)[~gone].tobytes(), i
        assert (found[i].n_bytes, sum(s.length for s in found[i].removed)) == (len(text), gone.sum())
        assert len(found[i].removed) == (np.diff(np.r_[0, gone.astype(int)]) == 1).sum()
    assert repeats.remove_repeats(spark, empty).count() == 0
    twice = repeats.remove_repeats(spark, documents.where("doc_id = 17").union(documents.where("doc_id = 17"))).collect()
    assert [r.kept for r in twice] == [b"", b""]
    with pytest.raises(ValueError):
        repeats.remove_repeats(spark, documents, 100)


def test_shared_words_are_counted_where_no_long_string_repeats(spark, tmp_path):
    shared, short, long = (" ".join(f"{c}{i}" for i in range(n)) for c, n in (("a", 51), ("b", 50), ("c", 200)))
    assert len(shared) < 400 < len(long)
    texts = [(1, f"{prose(20)} {shared}\n{prose(20)}"), (2, f"{shared} {prose(9)}"), (3, f"{short} {prose(9)}"), (4, f"{prose(9)} {short}"),
             (5, long), (5, prose(70)), (None, long), (None, None), (6, None), (7, ""), (8, prose(300)), (9, shared), (9, shared)]
    spark.createDataFrame(texts, "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    found = passages.documents_without_repeats(spark, str(tmp_path)).collect()
    expected = [(i, len((t or "").encode()), len(long) if t == long else 0, 200 if t == long else 51 if shared in (t or "") else 0) for i, t in texts]
    assert Counter((r.doc_id, r.n_bytes, r.n_removed, r.n_shared_words) for r in found) == Counter(expected)
    assert all(r.kept_sha256 == hashlib.sha256(b"").hexdigest() for r in found if r.n_removed)


def test_packing_round_trip(spark, documents, empty):
    from tokenizers import Tokenizer
    file = packing.tokenizer_path()
    tokenizer = Tokenizer.from_file(file)
    extra = spark.createDataFrame([(100, "It's <|endoftext|> we'll see Σας İstanbul é ½ x\x1cy 中文!?")], "doc_id long, text string")
    docs = documents.select("doc_id", "text").union(extra)
    packed = packing.pack(spark, packing.tokenized_pieces(docs, file, 512), "length", 512, block_rows=5, task_bins=3)
    sequences, texts = {}, {}
    for r in packed.orderBy("sequence_id", "offset").collect():
        assert r.offset == sequences.get(r.sequence_id, 0) and r.length * 4 == len(r.ids)
        sequences[r.sequence_id] = r.offset + r.length
        texts.setdefault(r.doc_id, {})[r.start] = r.ids
    assert max(sequences.values()) <= 512 and len(sequences) <= -(-sum(sequences.values()) // 512) + 2
    for i, text in docs.collect():
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        assert b"".join(v for _, v in sorted(texts[i].items())) == np.array(ids, "<u4").tobytes()
    assert packing.pack(spark, packing.tokenized_pieces(empty, file, 512), "length", 512).count() == 0


def test_best_fit_fills_gaps():
    bins, offsets = packing.best_fit(np.array([6, 5, 4, 3, 2, 10]), 10)
    assert len(set(bins.tolist())) == 3 and offsets.max() < 10


def test_packing_mixes_items_stored_by_size(spark):
    sizes = spark.range(0, 4000, 1, 4).select(F.when(F.col("id") < 2000, 70).otherwise(30).cast("long").alias("size"))
    assert packing.pack(spark, sizes, "size", 100).select("sequence_id").distinct().count() <= 2040


def test_fingerprint_is_majority_of_shingle_hashes():
    for text in TEXTS:
        w = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(ASCII_LOWER))
        hashes = [xxhash.xxh64_intdigest(" ".join(w[i:i + 3]).encode(), 42) for i in range(max(1, len(w) - 2))] if w else []
        assert simhash.fingerprint((text or "").encode()) == sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes) > 0)


@pytest.mark.parametrize("dense", [10_000, 3])
def test_links_connect_all_near_fingerprints(spark, dense):
    centres = RNG.integers(0, 1 << 63, 40, dtype=np.uint64)
    marks = [int(c) for c in centres]
    for c in centres[:20]:  # chains of one to three flipped bits
        for _ in range(30):
            c = c ^ np.bitwise_or.reduce(np.uint64(1) << RNG.integers(0, 64, RNG.integers(1, 4), dtype=np.uint64))
            marks.append(int(c))
    marks = np.unique(np.array(marks, np.uint64))
    labels, near = np.arange(len(marks)), np.bitwise_count(marks[:, None] ^ marks) <= 2
    while (lower := np.where(near, labels, len(marks)).min(axis=1)).tolist() != labels.tolist():
        labels = lower
    df = spark.createDataFrame([(int(m),) for m in marks.view(np.int64)], "fp long")
    roots = simhash.connected_components(spark, simhash.fingerprint_links(df, 2, dense))
    found = {r.node: r.root for r in roots.collect()}
    groups = {}
    for mark, label in zip(marks.view(np.int64).tolist(), labels.tolist()):
        groups.setdefault(label, set()).add(found.get(mark, mark))
    assert all(len(g) == 1 for g in groups.values()) and len({next(iter(g)) for g in groups.values()}) == len(groups)
    one = simhash._forest_of_one(marks, 2)
    assert all((one[a] == one[b]) == (labels[a] == labels[b]) for a, b in RNG.integers(0, len(marks), (500, 2)))


def test_no_bucket_of_fingerprints_stays_large(spark, monkeypatch):
    def sizes(radius):
        def run(batches):
            counts = Counter(bucket for batch in batches for bucket in batch.column(0).to_pylist())
            yield pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.int64()), pa.array(counts.values(), pa.int64())], ["a", "b"])
        return run

    monkeypatch.setattr(simhash, "_bucket_links", sizes)
    alike = spark.range(1 << 11).select(F.col("id").alias("fp"))
    assert simhash.fingerprint_links(alike, 2, 200).agg(F.max("b")).first()[0] <= 200


def test_near_duplicates_name_smallest_id(spark, documents, empty):
    found = {r.doc_id: r.component_id for r in simhash.near_duplicates(spark, documents).collect()}
    assert found[0] == found[1] == found[2] == 0 and found[6] == found[7] == 6 and len(found) == len(TEXTS)
    assert simhash.near_duplicates(spark, documents.union(documents)).count() == 2 * len(TEXTS)
    assert simhash.near_duplicates(spark, empty).count() == 0


def test_chat_round_trip(spark):
    # Chat turns made up for this test, some of which imitate markers.
    turns = [(1, 0, "user", "hi | there\\"), (1, 1, "assistant", "<|end|>\n<|assistant|>\nno \\| é"), (1, 2, "assistant", None),
             (2, 0, None, "x"), (2, 0, None, "x"), (3, 5, "we|ird\\", ""), (3, None, "system", "\\"), (None, 0, "assistant", "ü")]
    df = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string").withColumn("formatted", F.lit("clash"))
    found = {r.conv_id: r for r in chat.conversation_digests(df).collect()}
    for key in {t[0] for t in turns}:
        own = sorted((t for t in turns if t[0] == key), key=lambda t: (t[1] is not None, t[1], t[2] or "", t[3] or ""))
        text = "".join(f"{r or ''}\n{t or ''}\n" for _, _, r, t in own)
        loss = "".join(t or "" for _, _, r, t in own if r == "assistant")
        assert (found[key].n_turns, found[key].turns_sha256) == (len(own), hashlib.sha256(text.encode()).hexdigest())
        assert (found[key].loss_chars, found[key].loss_sha256) == (len(loss), hashlib.sha256(loss.encode()).hexdigest())
    assert chat.conversation_digests(df.limit(0)).count() == 0


def test_shards_are_even_and_stable(spark):
    names = [f"s{i}" for i in range(20)]
    table, fewer = sharding.lookup_table(names, 5003), sharding.lookup_table(names[:-1], 5003)
    sizes = Counter(table)
    assert max(sizes.values()) - min(sizes.values()) <= 1
    assert sum(a != b for a, b in zip(table, fewer) if a != 19) < 0.25 * 5003
    rows = spark.createDataFrame([(1,), (1,), (None,), (2,)], "doc_id long")
    placed = sharding.place_on_shards(spark, rows, "doc_id", names, 5003).collect()
    assert len(placed) == 4 and len({r.shard for r in placed if r.doc_id == 1}) == 1
    with pytest.raises(ValueError):
        sharding.lookup_table(names, 100)
