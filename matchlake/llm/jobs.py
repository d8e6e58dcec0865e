"""Jobs on the stored text, page and vector tables: each takes (spark, data_dir)."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlake.llm.compression_quality import fit_compression
from matchlake.llm.labelled import fold, labelled_texts
from matchlake.llm.main_text import main_text_of
from matchlake.llm.neighbours import nearest
from matchlake.llm.packing import pack
from matchlake.llm.pieces import decode_pieces, encode_pieces
from matchlake.llm.quality_rules import judged, learn_rules
from matchlake.llm.shingle_join import similar_documents
from matchlake.llm.simhash import near_duplicates
from matchlake.llm.substring_dedup import remove_repeats
from matchlake.llm.toxicity import fit_toxicity
from matchlake.llm.warc import base32_sha1, header, read_records, write_pages
from matchlake.session import scratch_path

#: Labelled documents that the quality learners read at most.
LABELLED_SAMPLE = 20_000

#: Bytes of rows that a Python worker gets at a time.  By default it gets 10,000 rows, which take
#: much memory with long texts, and workers keep that memory.
_BYTES_AT_ONCE = 4 << 20
_BATCH_SIZE = "spark.sql.execution.arrow.maxBytesPerBatch"


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """A stored table; from then on the session sends rows to Python in small batches."""
    spark.conf.set(_BATCH_SIZE, _BYTES_AT_ONCE)
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def compression_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document; a fifth of the labels is held out."""
    docs = read(spark, data_dir, "documents")
    known = labelled_texts(docs, read(spark, data_dir, "labels").where(fold("doc_id", 5) != 0), "quality",
                           LABELLED_SAMPLE)
    return (docs.select("doc_id", (fold("doc_id", 5) == 0).alias("held_out"),
                        fit_compression(known).score(F.col("text")).alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.3).cast("int")))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of every document, how many repeat earlier passages, and a digest of the rest."""
    return (remove_repeats(read(spark, data_dir, "documents"))
            .select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256")))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return (near_duplicates(read(spark, data_dir, "documents"))
            .withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))))


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of every document and the verdict of the learned rules."""
    docs = read(spark, data_dir, "documents")
    rules = learn_rules(labelled_texts(docs, read(spark, data_dir, "labels"), "quality", LABELLED_SAMPLE))
    return docs.select("doc_id", judged(F.col("text"), rules).alias("found")).select("doc_id", "found.*")


def piece_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number and checksum of every document's piece ids, and whether they decode to its text."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    ids = encode_pieces(read(spark, data_dir, "documents").select("doc_id", "text"), model)
    return decode_pieces(ids, model).select(
        "doc_id", F.size("ids").cast("long").alias("n_ids"),
        F.crc32(F.array_join("ids", " ").cast("binary")).alias("ids_crc32"),
        F.col("decoded").eqNullSafe(F.col("text")).alias("round_trip"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one, by inner product."""
    return nearest(read(spark, data_dir, "embeddings"), "vec_id % 20 = 0")


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page as its archive record tells it, after all pages were stored in web archives."""
    path = scratch_path(spark, "archive")
    write_pages(read(spark, data_dir, "pages"), path)
    gap = F.lit(b"\r\n\r\n")
    records = (read_records(spark, path).withColumn("start", F.position(gap, "content") + 4)
               .withColumn("answer", F.col("content").substr(F.lit(1), F.col("start") - 1).cast("string"))
               .withColumn("payload", F.col("content").substr(F.col("start"), F.octet_length("content"))))

    def page(name: str) -> Column:
        return F.regexp_extract(header(F.col("head"), name), r"<urn:page:(-?\d+)>", 1).try_cast("long")

    full = header(F.col("head"), "WARC-Type") == "response"
    return records.select(
        page("WARC-Record-ID").alias("page_id"),
        F.when(full, F.octet_length("payload")).otherwise(header(F.col("answer"), "Content-Length"))
        .cast("long").alias("payload_bytes"),
        F.when(full, base32_sha1(F.col("payload")))
        .otherwise(F.substring_index(header(F.col("head"), "WARC-Payload-Digest"), ":", -1)).alias("payload_digest"),
        header(F.col("head"), "WARC-Type").alias("record_type"), page("WARC-Refers-To").alias("refers_to"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents as token ids in sequences of 2048, one row per piece."""
    pieces = pack(read(spark, data_dir, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset")


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The article of every page."""
    return (read(spark, data_dir, "pages").select("page_id", "url", main_text_of("html").alias("text"))
            .withColumn("n_chars", F.length("text").cast("long")))


def toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document; a third of the labels is held out."""
    docs = read(spark, data_dir, "documents")
    known = labelled_texts(docs.where(fold("doc_id", 3) != 1), read(spark, data_dir, "labels"), "toxic")
    return (fit_toxicity(known).score(docs).select("doc_id", (fold("doc_id", 3) == 1).alias("held_out"), "score")
            .withColumn("predicted", (F.col("score") >= 0.7).cast("int")))


def similar_document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of word shingles and group of every document; groups share 85 % of their shingles or more."""
    return similar_documents(read(spark, data_dir, "documents"))
