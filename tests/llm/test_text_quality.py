"""Toxicity, compression quality and quality rules on texts made up for the test."""

from __future__ import annotations

import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from matchlake.llm.compression_quality import fit_compression
from matchlake.llm.labelled import labelled_texts
from matchlake.llm.quality_rules import judged, learn_rules
from matchlake.llm.toxicity import fit_toxicity, weigh

ODD = [(9001, None), (9002, ""), (9003, " \n\t"), (9003, " \n\t"), (None, "w1 w2"), (9004, "w3 " * 30_000)]


def prose(rng, n=80):
    return [f"w{rng.randint(1, 400)}" for _ in range(n)]


def labelled(spark, spoil, common=""):
    """Documents of which every third is spoilt, and their marks; all end with `common`."""
    rng, rows = random.Random(4), []
    for i in range(600):
        words = prose(rng)
        rows.append((i, " ".join(spoil(rng, words) if i % 3 == 0 else words) + common))
    docs = spark.createDataFrame(rows + ODD, "doc_id long, text string").repartition(3)
    marks = spark.createDataFrame([(i, int(i % 3 == 0), int(i % 3 != 0)) for i in range(400)],
                                  "doc_id long, spoilt int, good int")
    return docs, marks


def accuracy(scored):
    rows = scored.where("doc_id BETWEEN 400 AND 599").collect()
    return sum(r.flag == (r.doc_id % 3 == 0) for r in rows) / len(rows)


def test_toxic_words_are_found_in_unseen_documents(spark):
    def spoil(rng, words):
        words[rng.randrange(80)] = words[rng.randrange(80)] = rng.choice(["badword", "Vile!", "nasty"])
        return words
    docs, marks = labelled(spark, spoil)
    model = fit_toxicity(labelled_texts(docs, marks, "spoilt"))
    scored = model.score(docs).withColumn("flag", F.col("score") >= 0.7)
    assert accuracy(scored) > 0.97
    assert scored.where("score IS NULL OR score < 0 OR score > 1").count() == 0
    assert scored.count() == 600 + len(ODD)


def test_toxic_words_may_begin_like_ordinary_ones(spark):
    def spoil(rng, words):
        return [*words, "ordinarybadword"]
    docs, marks = labelled(spark, spoil, " ordinaryword")
    model = fit_toxicity(labelled_texts(docs, marks, "spoilt"))
    scored = model.score(docs).withColumn("flag", F.col("score") >= 0.7)
    assert accuracy(scored) > 0.97


def test_ordinary_words_may_be_toxic_together(spark):
    def spoil(rng, words):
        return [*words[:40], "pond", "life", *words[42:]]
    docs, marks = labelled(spark, spoil, " pond x life")
    model = fit_toxicity(labelled_texts(docs, marks, "spoilt"))
    assert accuracy(model.score(docs).withColumn("flag", F.col("score") >= 0.7)) > 0.97


def test_counts_of_words_are_exact_and_rare_words_are_joined(spark):
    rows = [(i, f"common only{i} " + " ".join(f"n{i}x{j}" for j in range(3000)) + " vile" * (i % 2), i % 2)
            for i in range(200)]
    texts = spark.createDataFrame(rows, "doc_id long, text string, label int").repartition(3)
    asked = spark.createDataFrame([(1, "vile"), (2, "common"), (3, "only1"), (4, "only2"), (5, "unseen")],
                                  "doc_id long, text string")
    found = []
    for frequent in (0.0, 0.1, 2.0):
        worst = weigh(texts, frequent).worst(asked.select("text"))
        found.append({r.text: r.worst for r in asked.join(worst, F.xxhash64("text") == F.col("text_key")).collect()})
    want = {"vile": math.log((2 * 100 + 8) / 8), "common": 0, "only1": math.log((2 + 8) / 8), "only2": 0, "unseen": 0}
    assert found == [pytest.approx(want)] * 3


def test_words_are_joined_only_when_too_many_for_every_task(spark):
    rows = [(i, f"vile mean{i % 10} only{i}" if i % 2 else "fine", i % 2) for i in range(200)]
    texts = spark.createDataFrame(rows, "doc_id long, text string, label int")
    every, some = weigh(texts), weigh(texts, most=12)
    assert every.rare.count() == 0
    # vile, 5 words mean1 to mean9 and their 5 pairs with it; each other unit is in one text
    assert (len(some.units) - 1, some.rare.count()) == (11, 200)


def test_compression_tells_junk_from_prose(spark):
    docs, marks = labelled(spark, lambda rng, words: [w + rng.choice(["&&&", "***"]) for w in words])
    model = fit_compression(labelled_texts(docs, marks, "good", 300))
    scored = docs.select("doc_id", model.score(F.col("text")).alias("score")).withColumn("flag", F.col("score") < 0.5)
    assert accuracy(scored) > 0.97
    assert scored.where("score BETWEEN 0 AND 1").count() == 600 + len(ODD)


def test_rules_reject_junk_and_keep_prose(spark):
    docs, marks = labelled(spark, lambda rng, words: [w + rng.choice(["&&&", "***"]) for w in words])
    rules = learn_rules(labelled_texts(docs, marks, "good", 300))
    assert rules
    found = docs.select("doc_id", judged(F.col("text"), rules).alias("r")).select("doc_id", "r.*")
    assert accuracy(found.withColumn("flag", ~F.col("kept"))) > 0.97
    assert found.where("doc_id > 9000 AND kept").count() == 0


def expected_counts(text):
    for space in "\t\x0b\x0c\r":
        text = (text or "").replace(space, " ")
    words = [w for w in text.replace("\n", " ").split(" ") if w]
    runs = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
    times = Counter(runs)
    repeated = {j for i, run in enumerate(runs) if times[run] > 1 for j in range(i, i + 8)}
    lines = [line for line in text.split("\n") if line.strip(" ")]
    return (len(words), sum(map(len, words)), sum(text.count(c) for c in "#*$%&|<>"),
            len(lines) - len(set(lines)), len(repeated))


def test_counts_equal_brute_force(spark):
    rng = random.Random(8)
    texts = [None, "", "\n\n", "é😀 #|<", "a b c d e f g h", "x " * 40, "a\nb\na\n\n \na"]
    texts += ["".join(rng.choice("ab") + rng.choice([" ", "  ", "\n"]) for _ in range(rng.randint(1, 60)))
              for _ in range(150)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    for r in docs.select("doc_id", judged(F.col("text"), []).alias("r")).select("doc_id", "r.*").collect():
        want = expected_counts(texts[r.doc_id])
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == want, texts[r.doc_id]
        assert r.kept is not r.base_failed and r.base_failed == (want[0] < 20 or 100 * want[4] > 30 * want[0])


def test_without_labels_every_score_is_one_half(spark):
    none = spark.createDataFrame([], "doc_id long, text string, label int")
    docs = spark.createDataFrame([(1, "a b"), (2, None)], "doc_id long, text string")
    assert [r.s for r in docs.select(fit_compression(none).score(F.col("text")).alias("s")).collect()] == [0.5, 0.5]
    assert [r.score for r in fit_toxicity(none).score(docs).collect()] == [0.5, 0.5]
    assert learn_rules(none) == []
