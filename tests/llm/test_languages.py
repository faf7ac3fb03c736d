import math
import zlib

import pytest
from pyspark.sql import functions as F

from stratum.llm.labelled import labelled_sample
from stratum.llm.languages import build_model, documents_by_language, fit_languages, identify_languages
from stratum.session import read_table

SCHEMA = "doc_id long, text string, lang string, lang_pred string"


def test_unknown_words_are_judged_by_their_longest_known_parts():
    model = build_model({"nation": {"en": 8, "fr": 2}, "hund": {"de": 6}, "x": {"en": 1}})
    assert model.languages == ["de", "en", "fr"]
    chance = [math.log((c + 0.5) / (n + 2)) for c, n in ((0, 6), (8, 9), (2, 2))]
    expected = [c - math.log(sum(map(math.exp, chance))) for c in chance]
    assert model.word_score("nation").tolist() == pytest.approx(expected, rel=1e-5)
    # "hundert" shares " hund" with a German word, and shorter parts with others don't count.
    assert model.word_score("hundert").tolist() == model.part_chances[[model.parts[" hund"]]].mean(axis=0).tolist()
    assert model.word_score("qx").tolist() == model.part_chances[model.parts["x "]].tolist()
    assert model.word_score("жж").tolist() == [0, 0, 0]


def test_odd_texts_have_defined_languages(spark):
    rows = [(1, "the cat and the dog", "en", "a"), (2, "le chat et le chien", "fr", None), (2, "le chat et le chien", "fr", None), (3, None, "en", None),
            (4, "", "fr", None), (5, "12 ½ ² _ !", "en", None), (None, "the dog", "fr", None), (6, "THE chat", None, None), (7, "the " * 120_000, None, None), (8, "жж", None, None)]
    documents = spark.createDataFrame(rows, SCHEMA)
    model = fit_languages(documents, documents.select("doc_id", F.col("lang").alias("grade")))
    assert model.languages == ["en", "fr"]
    found = [(r.doc_id, r.lang_pred, 0 <= r.score <= 1) for r in identify_languages(documents, model).collect()]
    assert [f[:2] for f in found] == [(1, "en"), (2, "fr"), (2, "fr"), (3, "und"), (4, "und"), (5, "und"), (None, "en"), (6, found[7][1]), (7, "en"), (8, "en")]
    assert all(f[2] for f in found)
    untaught = fit_languages(documents, documents.where("false").select("doc_id", F.col("lang").alias("grade")))
    assert {(r.lang_pred, r.score) for r in identify_languages(documents, untaught).collect()} == {("und", 0.0)}
    assert identify_languages(documents.where("false"), model).count() == 0


@pytest.mark.parametrize("folder", ["sf_dir", "odd_dir"])
def test_held_out_documents_are_recognized(spark, folder, request):
    tables = request.getfixturevalue(folder)
    truth = [(r.doc_id, r.lang) for r in read_table(spark, tables, "documents").collect()]
    found = documents_by_language(spark, tables)
    assert dict(found.dtypes) == {"doc_id": "bigint", "held_out": "boolean", "lang_pred": "string", "score": "double"}
    rows = found.collect()
    assert sorted(str(r.doc_id) for r in rows) == sorted(str(d) for d, _ in truth)
    assert all(r.held_out == (r.doc_id is not None and zlib.crc32(str(r.doc_id).encode()) % 4 == 2) for r in rows)
    known = {d: lang for d, lang in truth if lang}
    judged = [r.lang_pred == known[r.doc_id] for r in rows if r.held_out and r.doc_id in known]
    assert sum(judged) >= 0.97 * len(judged) > 0


def test_samples_are_bounded_and_keep_small_grades_whole(spark):
    documents = spark.range(20_000).select(F.col("id").alias("doc_id"), F.lit("x").alias("text"), F.when(F.col("id") % 200 == 0, 1).otherwise(0).alias("grade"))
    sizes = {r["grade"]: r["count"] for r in labelled_sample(documents, documents, 1_000).groupBy("grade").count().collect()}
    assert sizes[1] == 100 and 850 < sizes[0] < 1150
