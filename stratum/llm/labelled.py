"""Bounded samples of labelled documents for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def labelled_sample(documents: DataFrame, grades: DataFrame, per_grade: int) -> DataFrame:
    """About ``per_grade`` documents of each ``grade``, or all if there are fewer: ``doc_id``, ``text``, ``grade``.

    ``grades`` has ``doc_id`` and ``grade``; rows without either are left out.  A hash of the id
    decides, with the same chance for all documents of a grade, so no grade is sorted.  The
    chosen ids are few by construction, so they are broadcast and the documents are not shuffled.
    """
    labels = grades.select("doc_id", "grade").where("doc_id is not null and grade is not null").distinct()
    sizes = labels.groupBy("grade").agg(F.count("*").alias("_size"))
    draw = F.shiftrightunsigned(F.xxhash64("doc_id"), 11) / float(1 << 53)
    chosen = labels.join(F.broadcast(sizes), "grade").where(draw * F.col("_size") < per_grade).drop("_size")
    return documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("doc_id", "text", "grade")
