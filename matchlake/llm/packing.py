"""Packing of tokenised documents into sequences of fixed length.

Every task packs the documents that it reads, online and in bounded space.  It
keeps a fixed number of open windows.  A piece goes where it leaves the least
room; when it fits nowhere, the fullest window is emitted and a new one opened.
Documents longer than a window are cut into full windows and a rest.  The
windows still open at the end of a task are leftovers: they are packed into each
other in a second round that moves no other rows.

Defined results for odd input: a NULL text is an empty one, so such a document
is its end id alone; repeated rows are packed as often as they occur.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchlake.llm.byte_bpe import byte_encoder
from matchlake.llm.storage import materialise

_FLUSH_ROWS = 4096
_LEFTOVERS_PER_TASK = 20_000


class OpenWindows:
    """At most `most` windows of `length`, filled by best fit.  Windows are lists of (item, size)."""

    def __init__(self, length: int, most: int):
        self._length, self._most, self._next = length, most, 0
        self._rooms: list[tuple[int, int]] = []  # (room, window), least room first
        self._items: dict[int, list] = {}

    def place(self, item, size: int) -> list | None:
        """Put an item into a window; return the window that this filled or closed, if any."""
        if size == self._length:
            return [(item, size)]
        at, closed = bisect_left(self._rooms, (size, -1)), None
        if at < len(self._rooms):
            room, window = self._rooms.pop(at)
        else:
            if len(self._rooms) >= self._most:
                closed = self._items.pop(self._rooms.pop(0)[1])
            room, window = self._length, self._next
            self._next += 1
            self._items[window] = []
        self._items[window].append((item, size))
        if room == size:
            return self._items.pop(window)
        insort(self._rooms, (room - size, window))
        return closed

    def rest(self) -> list[list]:
        """The windows still open."""
        return list(self._items.values())


def _sequence_ids(first: int) -> Iterator[int]:
    """Ids that no other task of this round gives."""
    sequence = first + (TaskContext.get().partitionId() << 36)
    while True:
        yield sequence
        sequence += 1


def tokeniser(tokenizer_path: str, end_id: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Gives doc_id and ids (little-endian 32-bit numbers, `end_id` last) of every row of doc_id and text."""
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = byte_encoder(tokenizer_path), end_id.to_bytes(4, "little")
        for batch in batches:
            for i in range(0, len(batch), 256):
                part = batch.slice(i, 256)
                ids = [encoder.encode(t or "") + end for t in part.column("text").to_pylist()]
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(ids, pa.binary())],
                                                 ["doc_id", "ids"])
    return encode


def pack(docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text", *,
         length: int = 2048, end_id: int = 1, open_windows: int = 64) -> DataFrame:
    """The pieces of all sequences: doc_id, start, length, ids, doc_tokens, sequence_id, offset.

    `start` counts the document's ids before the piece and `offset` the
    sequence's; `ids` holds the piece's ids, four little-endian bytes each.
    """
    schema = ("doc_id long, start long, length long, ids binary, doc_tokens long, "
              "sequence_id long, offset long, open boolean")

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        """Every piece with its sequence, as soon as that is full, closed or left over."""
        windows, sequences = OpenWindows(length, open_windows), _sequence_ids(0)

        def emit(window: list, left: bool) -> Iterator[tuple]:
            sequence, offset = next(sequences), 0
            for (doc_id, start, ids, total), size in window:
                yield doc_id, start, size, ids, total, sequence, offset, left
                offset += size

        for batch in batches:
            for doc_id, ids in zip(batch.column("doc_id").to_pylist(), batch.column("ids").to_pylist()):
                total = len(ids) // 4
                for start in range(0, total, length):
                    piece = ids[4 * start:4 * (start + length)]
                    done = windows.place((doc_id, start, piece, total), len(piece) // 4)
                    if done:
                        yield from emit(done, False)
        for window in windows.rest():
            yield from emit(window, True)

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept: list[tuple] = []
        names = [part.split()[0] for part in schema.split(", ")]
        types = [pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64(), pa.bool_()]

        def batch() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*kept), types)], names)

        for row in rows(batches):
            kept.append(row)
            if len(kept) == _FLUSH_ROWS:
                yield batch()
                kept.clear()
        if kept:
            yield batch()

    rows_in = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    encode = tokeniser(tokenizer_path, end_id)
    # one function for both steps, so that a task needs one Python worker
    pieces = materialise(rows_in.mapInArrow(lambda batches: fill(encode(batches)), schema), "pieces")
    moves = materialise(_merged(pieces.where("open"), length, open_windows), "moves")
    left = (pieces.where("open").withColumnRenamed("sequence_id", "window").join(moves, "window")
            .withColumn("offset", F.col("offset") + F.col("shift")))
    columns = ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]
    return pieces.where("NOT open").select(columns).union(left.select(columns))


def _merged(left: DataFrame, length: int, open_windows: int) -> DataFrame:
    """Where each leftover window goes: window, sequence_id, and shift, its offset there."""
    fills = left.groupBy("sequence_id").agg(F.sum("length").alias("size"))
    tasks = 1 + fills.count() // _LEFTOVERS_PER_TASK

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        windows, sequences = OpenWindows(length, open_windows), _sequence_ids(1 << 62)
        found: list[tuple[int, int, int]] = []

        def emit(window: list) -> None:
            sequence, offset = next(sequences), 0
            for item, size in window:
                found.append((item, sequence, offset))
                offset += size

        for batch in batches:
            for item, size in zip(*(batch.column(c).to_pylist() for c in ("sequence_id", "size"))):
                if done := windows.place(item, size):
                    emit(done)
        for window in windows.rest():
            emit(window)
        if found:
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*found)],
                                             ["window", "sequence_id", "shift"])

    # large ones first, so that small ones fill what they leave
    return (fills.repartition(tasks, "sequence_id").sortWithinPartitions(F.desc("size"), "sequence_id")
            .mapInArrow(merge, "window long, sequence_id long, shift long"))
