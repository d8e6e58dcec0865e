"""Turns a table of documents into packed training sequences.

Each stage takes (spark, docs, data_dir) and returns a table.  `run` stores the
result of every stage in the shared folder before the next one reads it, so a
lost executor repeats one stage's work at most.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlake.llm.jobs import LABELLED_SAMPLE, read
from matchlake.llm.labelled import labelled_texts
from matchlake.llm.packing import pack
from matchlake.llm.quality_rules import judged, learn_rules
from matchlake.llm.simhash import near_duplicates
from matchlake.llm.storage import materialise, sent_if_small
from matchlake.llm.substring_dedup import remove_repeats
from matchlake.llm.toxicity import fit_toxicity


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents with a toxicity score under 0.7, unchanged.

    NULL and empty texts are scored like any other; without toxic labels they stay.
    """
    model = fit_toxicity(labelled_texts(docs, read(spark, data_dir, "labels"), "toxic"))
    toxic = materialise(model.scores(docs).where("score >= 0.7").select("text_key"), "toxic-texts")
    return docs.alias("d").join(sent_if_small(toxic).alias("t"), F.expr("xxhash64(d.text) = t.text_key"), "left_anti")


def keep_by_rules(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that neither the base rule nor a learned rule rejects, unchanged.

    NULL and empty texts have too few words for the base rule and go.
    """
    rules = learn_rules(labelled_texts(docs, read(spark, data_dir, "labels"), "quality", LABELLED_SAMPLE))
    return docs.where(judged(F.col("text"), rules)["kept"])


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The document with the least id of each near-duplicate group, unchanged; of repeated rows, one.

    Texts without words are near duplicates of one another.  Documents without an id
    can't be told apart: they stay if a group has no other.
    """
    ids = (near_duplicates(docs).groupBy("doc_id")
           .agg(F.min(F.struct(~F.col("doc_id").eqNullSafe(F.col("component_id"))))["col1"].alias("goes"),
                F.count("*").alias("rows")))
    ids = materialise(ids.where("goes OR rows > 1"), "near-duplicates")
    gone, repeated = (sent_if_small(ids.where(c).select("doc_id")).alias("i") for c in ("goes", "NOT goes"))
    same = F.expr("d.doc_id <=> i.doc_id")
    docs = docs.alias("d").join(gone, same, "left_anti").alias("d")
    return docs.join(repeated, same, "left_anti").union(
        docs.join(repeated, same, "left_semi").dropDuplicates(["doc_id", "text"]))


def cut_repeats(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, without the passages that repeat earlier text.

    Untouched texts keep their white space, NULL and empty ones stay as they are.
    """
    held = {c: f"held_{i}" for i, c in enumerate(docs.columns)}  # names that can't clash with the operator's own
    cut = remove_repeats(docs.toDF(*held.values()), held["doc_id"], held["text"], carry=list(held.values()))
    new = {"text": F.col("kept"), "n_chars": F.length("kept")}
    return cut.select(*[F.when(F.col("n_removed") > 0, new[f.name].cast(f.dataType)).otherwise(F.col(f"carried.{held[f.name]}"))
                        .alias(f.name) if f.name in new else F.col(f"carried.{held[f.name]}").alias(f.name) for f in docs.schema])


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of all documents in sequences of 2048, one row per piece.

    A NULL or empty text is a document of its end id alone.
    """
    return pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("quality rules", keep_by_rules),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeats),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Applies all stages to the documents below `data_dir`."""
    docs = read(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = materialise(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
