"""Web archives: writing pages as WARC records, and reading archives back in parallel.

Spark's text source splits an archive at every `WARC/1.`, wherever a task's part
of the file begins.  Such a place is only a candidate: a page may contain the
same letters.  So each task emits, for every candidate, its offset and the
offset at which its declared length says that the next record starts.  Records
are the candidates on the chain from the start of the file; pointer jumping
finds them in rounds that grow with the logarithm of the chain.  Neighbouring
candidates that follow on each other exactly are one run, and only runs take
part in the jumps.

Archives may be plain (tasks share a file) or gzipped (one task for each file).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from matchlake.llm.storage import materialise

_MAGIC = "WARC/1."
_BREAK = "\r\n"
_GAP = _BREAK * 2


def base32_sha1(content: Column) -> Column:
    """The SHA-1 of a text or binary column in upper-case base 32."""
    fifths = [F.lpad(F.conv(F.substring(F.sha1(content), 1 + 10 * i, 10), 16, 32), 8, "0") for i in range(4)]
    return F.translate(F.concat(*fifths), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def header(head: Column, name: str) -> Column:
    """The value of a header line, NULL if there is none."""
    found = F.regexp_extract(head, rf"(?im)^{name}:[ \t]*([^\r\n]*)", 1)
    return F.when(found != "", found)


def write_pages(pages: DataFrame, path: str) -> None:
    """Store each row (page_id, url, html) as one record in gzipped archives below `path`.

    Of pages with equal content, the one with the largest id is a response and
    the others are revisits without content that refer to it; pages that repeat
    this id are responses too.  A NULL html is an empty page, a page without an
    id revisits any that has one, and without a url the record names none.
    """
    pages = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html"))
    pages = pages.withColumn("digest", base32_sha1(F.col("html")))
    last = materialise(pages.groupBy("digest").agg(F.max("page_id").alias("last"), F.count("*").alias("n"))
                       .where("n > 1").drop("n"), "repeated-pages")
    revisit = F.col("last").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("last"))

    def lines(*fields: tuple[str, Column]) -> Column:
        return F.concat(*[F.coalesce(F.concat(F.lit(f"{name}: "), value, F.lit(_BREAK)), F.lit(""))
                          for name, value in fields])

    def urn(page: str) -> Column:
        return F.concat(F.lit("<urn:page:"), F.coalesce(F.col(page).cast("string"), F.lit("")), F.lit(">"))

    answer = F.concat(F.lit(f"HTTP/1.1 200 OK{_BREAK}"), lines(
        ("Content-Type", F.lit("text/html; charset=utf-8")),
        ("Content-Length", F.octet_length("html").cast("string"))), F.lit(_BREAK))
    content = F.concat(answer, F.when(revisit, "").otherwise(F.col("html")))
    record = F.concat(F.lit(f"WARC/1.1{_BREAK}"), lines(
        ("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        ("WARC-Record-ID", urn("page_id")),
        ("WARC-Date", F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        ("WARC-Target-URI", F.regexp_replace("url", r"\s", "%20")),
        ("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "digest")),
        ("WARC-Profile", F.when(revisit, "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
        ("WARC-Refers-To", F.when(revisit, urn("last"))),
        ("Content-Type", F.lit("application/http;msgtype=response")),
        ("Content-Length", F.octet_length("content").cast("string"))), F.lit(_BREAK), F.col("content"))
    (pages.join(last, "digest", "left").withColumn("content", content).select(record.alias("value"))
     .write.option("lineSep", _GAP).option("compression", "gzip").text(path))


def _place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Adds to each candidate its place in the task's part of the file, its span and the start of its run."""
    part, at, run, follows = None, 0, 0, False
    for batch in batches:
        parts = pc.run_end_encode(batch.column("part"))
        spans = batch.column("span").to_numpy(zero_copy_only=False).copy()
        needs = batch.column("need").to_numpy(zero_copy_only=False)
        starts, runs, real = np.zeros_like(spans), np.zeros_like(spans), np.ones(len(spans), bool)
        a = 0
        for name, b in zip(parts.values.to_pylist(), parts.run_ends.to_pylist()):
            if name != part:
                part, at, run, follows = name, 0, 0, False
                if name.startswith("0 "):  # what precedes the first candidate of a file
                    spans[a] -= len(_MAGIC)
                    real[a] = False
            ends = at + np.cumsum(spans[a:b])
            starts[a:b] = ends - spans[a:b]
            exact = (needs[a:b] == spans[a:b]) & real[a:b]
            begins = ~np.r_[follows, exact[:-1]]
            runs[a:b] = np.maximum.accumulate(np.where(begins, starts[a:b], run))
            at, run, follows, a = ends[-1], runs[b - 1], exact[-1], b
        kept = [batch.column(n) for n in batch.schema.names if n != "span"]
        names = [n for n in batch.schema.names if n != "span"] + ["span", "place", "run"]
        yield pa.RecordBatch.from_arrays([*kept, pa.array(spans), pa.array(starts), pa.array(runs)],
                                         names).filter(pa.array(real))


def _candidates(spark: SparkSession, path: str, content: bool) -> DataFrame:
    """part, need (bytes from this record to the next, -1 if it declares none), span, place and run, and the value."""
    head = F.substring_index("value", _GAP, 1)
    declared = F.coalesce(header(head, "Content-Length").try_cast("long"), F.lit(-1))
    fixed = len(_MAGIC) + 2 * len(_GAP)
    rows = spark.read.option("lineSep", _MAGIC).text(path).select(
        F.concat_ws(" ", "_metadata.file_block_start", "_metadata.file_path").alias("part"),
        F.when(declared >= 0, declared + F.octet_length(head) + fixed).otherwise(-1).alias("need"),
        (F.octet_length("value") + len(_MAGIC)).cast("long").alias("span"),
        *([F.col("value").cast("binary").alias("value")] if content else []))
    return rows.mapInArrow(_place, "part string, need long, " + ("value binary, " if content else "")
                           + "span long, place long, run long")


def _reached(runs: DataFrame, candidates: DataFrame) -> DataFrame:
    """file, run and the offset at which the chain from the start of the file enters that run."""
    target = candidates.select("file", F.col("offset").alias("exit"), F.col("run").alias("next"))
    steps = materialise(runs.where("exit IS NOT NULL").join(target, ["file", "exit"])
                        .select("file", "run", "next", F.col("exit").alias("entry")), "record-steps")
    first = runs.where("run = 0").select("file", "run")
    reached, jumps = first, steps.select("file", "run", "next")
    while not jumps.isEmpty():
        reached = materialise(reached.union(reached.join(jumps, ["file", "run"]).select("file", "next")), "reached")
        onward = jumps.select("file", F.col("run").alias("next"), F.col("next").alias("after"))
        jumps = materialise(jumps.join(onward, ["file", "next"]).select("file", "run", F.col("after").alias("next")),
                            "record-jumps")
    return (first.withColumn("entry", F.lit(0).cast("long"))
            .union(steps.join(reached, ["file", "run"]).select("file", "next", "entry")))


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """file, offset, head (header lines) and content (binary) of every record of the archives below `path`.

    Offsets count unpacked bytes.  A chain ends at a record without a length or
    one that no other follows directly; a record that the file cuts off and a
    file that doesn't start with a record give nothing.
    """
    found = materialise(_candidates(spark, path, content=False), "candidates")
    file = F.substring_index("part", " ", -1).alias("file")
    block = F.substring_index("part", " ", 1).cast("long").alias("block")
    earlier = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    bases = materialise(found.groupBy("part").agg(F.max(F.col("place") + F.col("span")).alias("size"))
                        .select("part", file, block, "size")
                        .select("part", "file", F.coalesce(F.sum("size").over(earlier), F.lit(0)).alias("base")), "parts")

    def placed(rows: DataFrame) -> DataFrame:
        return (rows.join(bases, "part").withColumn("offset", F.col("base") + F.col("place"))
                .withColumn("run", F.col("base") + F.col("run")).drop("part", "base", "place"))

    candidates = placed(found)
    end = F.max(F.struct("offset", "need"))
    runs = materialise(candidates.groupBy("file", "run").agg(end.alias("end")).select(
        "file", "run", F.when(F.col("end.need") > 0, F.col("end.offset") + F.col("end.need")).alias("exit")), "runs")
    reached = materialise(_reached(runs, candidates), "reached-runs")

    def judged(rows: DataFrame) -> DataFrame:
        on_chain = F.coalesce(F.col("offset") >= F.col("entry"), F.lit(False)) & (F.col("need") > 0)
        return rows.join(reached, ["file", "run"], "left").withColumn("record", on_chain)

    whole = judged(placed(_candidates(spark, path, content=True))).where("record AND need <= span")
    records = whole.select("file", "offset", "need", "value")
    # records whose content holds the magic letters lie in several candidates
    torn = materialise(judged(candidates).where("NOT record OR need > span")
                       .select("file", "offset", "record", "need"), "torn")
    if not torn.where("record").isEmpty():
        before = Window.partitionBy("file").orderBy("offset")
        owners = torn.select("file", "offset", *[
            F.last(F.when(F.col("record"), F.col(c)), ignorenulls=True).over(before).alias(n)
            for c, n in (("offset", "owner"), ("need", "length"))]).where("owner IS NOT NULL AND offset < owner + length")
        pieces = placed(_candidates(spark, path, content=True)).drop("need").join(owners, ["file", "offset"])
        value = F.concat_ws(_MAGIC, F.transform(F.array_sort("pieces"), lambda p: p["value"].cast("string")))
        joined = (pieces.groupBy("file", "owner", "length").agg(F.collect_list(F.struct("offset", "value")).alias("pieces"))
                  .select("file", F.col("owner").alias("offset"), F.col("length").alias("need"),
                          value.cast("binary").alias("value")))
        records = records.union(joined.where(F.octet_length("value") + len(_MAGIC) >= F.col("need")))
    head = F.substring_index(F.col("value").cast("string"), _GAP, 1)
    start = F.octet_length("head") + len(_GAP) + 1
    length = F.col("need") - F.octet_length("head") - len(_MAGIC) - 2 * len(_GAP)
    return (records.withColumn("head", head)
            .select("file", "offset", "head", F.col("value").substr(start, length.cast("int")).alias("content")))
