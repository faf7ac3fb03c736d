from collections import Counter
from itertools import permutations

import pytest
from pyspark.sql import functions as F

from stratum.llm.filter_audit import audit_filters, audited_documents, judge_documents
from stratum.session import read_table

DOCUMENTS = "doc_id long, text string, source string, part string"
LABELS = "doc_id long, quality int, toxic int"
COUNTS = ["kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"]


def _fails(text: str) -> set[str]:
    words = text.encode().split()
    out = {"A"} if len(words) < 200 else set()
    out |= {"B"} if 100 * len(set(words)) < 50 * len(words) else set()
    out |= {"C"} if 100 * sum("A" <= c <= "Z" for c in text) > 2 * len(text) else set()
    return out | ({"D"} if set(text) & set("#$%&*|") else set())


def _brute(documents, labels):
    """Apply the filters one after the other, document by document."""
    good = {r["doc_id"] for r in labels if r["quality"] == 1}
    toxic = {r["doc_id"] for r in labels if r["toxic"] == 1}
    first = {}
    for r in documents:
        if r["doc_id"] is not None:
            first[r["text"] or ""] = min(r["doc_id"], first.get(r["text"] or "", r["doc_id"]))
    parts, out, total = {}, {}, Counter()
    for r in documents:
        fails = _fails(r["text"] or "")
        if r["doc_id"] is not None and r["doc_id"] > first[r["text"] or ""]:
            fails.add("E")
        parts.setdefault(r["source"] or "", []).append((r["doc_id"], fails))
    for part, rows in parts.items():
        for order in permutations("ABCDE"):
            left = rows
            for step, name in enumerate(order, 1):
                gone = [d for d, fails in left if name in fails]
                left = [(d, fails) for d, fails in left if name not in fails]
                total[part, name] += len(gone)
                out[part, "".join(order), step] = [
                    len(left), len(gone), sum(name in fails for _, fails in rows) - len(gone), sum(fails == {name} for _, fails in rows),
                    sum(d in good for d in gone), sum(d in toxic for d in gone)]
    return {key: [*row, total[key[0], key[1][key[2] - 1]]] for key, row in out.items()}


def _by_step(rows):
    out = {(r["part"], r["filter_order"], r["step"]): [r[c] for c in COUNTS] for r in rows}
    assert len(out) == len(rows)
    return out


def test_every_order_equals_filtering_one_by_one(spark):
    long = " ".join(f"w{i}" for i in range(250))
    rows = [(5, long, "web", "x"), (6, long, "web", "x"), (7, long, None, None), (None, long, "web", None), (1, None, "web", "x"),
            (2, "", "", "x"), (3, "SHOUT " * 300, "web", "x"), (3, "SHOUT " * 300, "web", "x"), (4, long + " #", "books", "x"),
            (8, " a\tb\x1cc d ", "books", "x"), (9, long + " É", "books", "x")]
    labels = [(5, 1, 0), (6, 1, 1), (6, 0, None), (3, None, 1), (4, 1, 0), (99, 1, 1), (None, 1, 1)]
    documents, labels = spark.createDataFrame(rows, DOCUMENTS), spark.createDataFrame(labels, LABELS)
    found = audit_filters(judge_documents(spark, documents, labels), list("ABCDE"), ["good", "toxic"]).collect()
    assert len(found) == 3 * 600
    # A label without an id belongs to no document.
    assert _by_step(found) == _brute(documents.collect(), labels.where("doc_id is not null").collect())


@pytest.mark.parametrize("folder", ["sf_dir", "odd_dir"])
def test_given_tables_equal_filtering_one_by_one(spark, folder, request):
    tables = request.getfixturevalue(folder)
    expected = _brute(read_table(spark, tables, "documents").collect(), read_table(spark, tables, "labels").where("doc_id is not null").collect())
    found = audited_documents(spark, tables)
    assert {f.name: f.dataType.simpleString() for f in found.schema} == {
        "part": "string", "filter_order": "string", "step": "int", **dict.fromkeys(COUNTS, "bigint")}
    assert _by_step(found.collect()) == expected


def test_no_documents_give_no_rows_and_other_filters_can_be_audited(spark):
    labels = spark.createDataFrame([], LABELS)
    assert audit_filters(judge_documents(spark, spark.createDataFrame([], DOCUMENTS), labels), list("ABCDE"), []).count() == 0
    rows = spark.createDataFrame([(None, True, None), (None, True, True), (None, False, False)], "part string, short boolean, rude boolean")
    found = audit_filters(rows, ["short", "rude"], ["rude"]).orderBy("filter_order", "step").collect()
    assert [(r.filter_order, r.filter, r.kept, r.removed, r.shapley, r.rude_lost) for r in found] == [
        ("rudeshort", "rude", 2, 1, 1, 1), ("rudeshort", "short", 1, 1, 3, 0), ("shortrude", "short", 1, 2, 3, 1), ("shortrude", "rude", 1, 0, 1, 0)]
    with pytest.raises(ValueError):
        audit_filters(rows.select("part", *(F.lit(True).alias(str(i)) for i in range(8))), [str(i) for i in range(8)], [])
