"""Stages of the corpus pipeline on documents made up for these tests, with columns named like the operators' own."""

from __future__ import annotations

import random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from matchlake.llm.jobs import read

CLASHING = ["score", "text_key", "first", "_", "goes", "rows", "kept", "carried", "fingerprint", "held_0"]


@pytest.fixture(scope="module")
def words():
    rng = random.Random(12)
    return lambda n: " ".join(f"{rng.choice(['pa', 'lo', 'mi', 'ter', 'sun'])}{rng.randint(0, 3000)}" for _ in range(n))


@pytest.fixture(scope="module")
def build(spark):
    """A table of (doc_id, text) with n_chars and a constant in every clashing column."""
    def table(rows):
        made = [(i, t, len(t or ""), *range(len(CLASHING))) for i, t in rows]
        return spark.createDataFrame(made, "doc_id long, text string, n_chars int, "
                                     + ", ".join(f"`{c}` int" for c in CLASHING)).repartition(3)
    return table


def rows_of(docs, result):
    assert result.schema.simpleString() == docs.schema.simpleString()
    found = result.collect()
    assert all(tuple(r)[3:] == tuple(range(len(CLASHING))) for r in found)
    return sorted(((r.doc_id, r.text, r.n_chars) for r in found), key=str)


def with_lengths(rows):
    return sorted(((i, t, len(t or "")) for i, t in rows), key=str)


def test_near_duplicates_leave_one_of_each_group(spark, build, words):
    one, other = words(300), words(300)
    kept = [(1, one), (4, other), (7, None)]
    docs = build(kept + [(1, one), (2, one), (3, one + " end"), (5, other), (8, ""), (9, " ")])
    assert rows_of(docs, corpus_pipeline.drop_near_duplicates(spark, docs, "")) == with_lengths(kept)
    assert rows_of(docs, corpus_pipeline.drop_near_duplicates(spark, docs.where("false"), "")) == []


def test_repeated_passages_go_and_other_texts_stay(spark, build, words):
    passage, own, untouched = words(60), words(30), words(10) + "  \n two  spaces"
    docs = build([(1, passage), (2, f"{own}\n{passage} {own[:20]}"), (3, untouched), (4, None), (5, "")])
    got = {i: (t, n) for i, t, n in rows_of(docs, corpus_pipeline.cut_repeats(spark, docs, ""))}
    left = f"{own} {own[:20]}"
    assert got == {1: (passage, len(passage)), 2: (left, len(left)), 3: (untouched, len(untouched)), 4: (None, 0), 5: ("", 0)}


def test_toxic_and_poor_documents_go(spark, build, words, tmp_path):
    rows = [(i, words(60) + (" grobnak fiend" if i % 3 == 0 else "")) for i in range(240)]
    rows += [(i, "buy now " * 40) for i in range(240, 300)]
    labels = [(i, int(i < 240), int(i % 3 == 0 and i < 240)) for i in range(0, 300, 2)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    docs = build(rows + [(400, None), (401, "")])
    got = rows_of(docs, corpus_pipeline.drop_toxic(spark, docs, str(tmp_path)))
    assert got == with_lengths([r for r in rows if r[0] % 3 or r[0] >= 240] + [(400, None), (401, "")])
    got = rows_of(docs, corpus_pipeline.keep_by_rules(spark, docs, str(tmp_path)))
    assert got == with_lengths(rows[:240])
    assert rows_of(docs, corpus_pipeline.drop_toxic(spark, docs.where("false"), str(tmp_path))) == []


def test_long_texts_reach_python_in_small_batches(spark, tmp_path):
    spark.range(64).selectExpr("id AS doc_id", "repeat('word ', 100000) AS text").coalesce(1).write.parquet(f"{tmp_path}/documents.parquet")
    docs = read(spark, str(tmp_path), "documents")
    sizes = F.arrow_udf(lambda texts: pa.array([texts.nbytes] * len(texts), pa.int64()), "long")
    for found in (docs.select(sizes("text").alias("n")),
                  docs.select("text").mapInArrow(lambda batches: (pa.record_batch({"n": [b.nbytes]}) for b in batches), "n long")):
        assert found.agg(F.max("n")).first()[0] < 8 << 20
