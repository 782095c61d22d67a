"""Packing of tokenised documents into as few training sequences as possible.

Each partition packs its documents by best-fit decreasing and compares its number of
sequences with a lower bound from dual-feasible functions.  Partitions above the bound
hand the documents of their poorly filled sequences on; those meet others in a next
round, in fewer partitions, until one partition is left or nothing can be gained.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridemart.llm.stored import stored
from ridemart.llm.token_files import TokenEncoder
from ridemart.llm.word_cache import latest
from ridemart.llm.words import small_chunks

TOKENIZER = "word_bpe_49k.json"
CAPACITY = 4096
SEPARATOR = 1
#: Pieces that one task packs at a time.
PIECES_PER_PARTITION = 50_000
#: Sequences filled less than this are packed again where a partition misses its bound.
WELL_FILLED = 0.98
PIECES = "piece int, start long, length long, ids_crc32 long"


def tokenized_pieces(docs: DataFrame, tokenizer_file: str, capacity: int = CAPACITY, separator: int = SEPARATOR) -> DataFrame:
    """doc_id and PIECES: each text's ids and a separator, cut only where longer than capacity."""

    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = latest(TokenEncoder, tokenizer_file)
        for part in small_chunks(rows, "text"):
            ids, bounds = encoder.encode(part.column("text"))
            total = np.diff(bounds) + 1
            pieces = -(-total // capacity)
            row = np.repeat(np.arange(len(total)), pieces)
            piece = np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
            start = piece * capacity
            length = np.minimum(capacity, total[row] - start)
            ids = np.insert(ids, bounds[1:], separator).astype("<u4")
            raw = memoryview(ids.tobytes())
            at = bounds[row] + row + start
            sums = [zlib.crc32(raw[4 * a : 4 * b]) for a, b in zip(at.tolist(), (at + length).tolist())]
            numbers = (pa.array(piece, pa.int32()), *(pa.array(x, pa.int64()) for x in (start, length, sums)))
            yield pa.RecordBatch.from_arrays([part.column("doc_id").take(pa.array(row)), *numbers], ["doc_id", "piece", "start", "length", "ids_crc32"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(batches, f"doc_id {kind}, {PIECES}")


def least_sequences(lengths: np.ndarray, capacity: int) -> int:
    """A number of sequences that no packing of these lengths can go below.

    For each threshold t up to half the capacity, lengths above capacity - t count as
    full, those below t as nothing and the rest as they are (a dual-feasible function);
    the largest of the rounded-up totals is the bound.
    """
    counts = np.bincount(lengths, minlength=capacity + 1)
    number = np.append(0, np.cumsum(counts))
    tokens = np.append(0, np.cumsum(counts * np.arange(capacity + 1)))
    t = np.arange(capacity // 2 + 1)
    full = number[-1] - number[capacity - t + 1]
    middle = tokens[capacity - t + 1] - tokens[t]
    return int((full + -(-middle // capacity)).max()) if len(lengths) else 0


def best_fit(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each item's sequence and offset, and each sequence's free places: longest first, into the tightest gap."""
    order = np.argsort(-lengths, kind="stable")
    sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    free: list[int] = []
    with_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    gaps = 0  # bit g is set where a sequence has g free places
    for i, size in zip(order.tolist(), lengths[order].tolist()):
        fitting = gaps >> size
        if fitting:
            gap = size + (fitting & -fitting).bit_length() - 1
            k = with_room[gap].pop()
            if not with_room[gap]:
                gaps ^= 1 << gap
        else:
            gap, k = capacity, len(free)
            free.append(capacity)
        sequence[i], offset[i] = k, capacity - gap
        free[k] = gap - size
        if not with_room[gap - size]:
            gaps |= 1 << (gap - size)
        with_room[gap - size].append(k)
    return sequence, offset, np.array(free, np.int64)


def _pack_round(pieces: DataFrame, partitions: int, number: int, capacity: int, last: bool) -> DataFrame:
    """Pack each partition; open marks the pieces that are to be packed again."""

    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [x for x in rows if len(x)]
        if not held:
            return
        table = pa.Table.from_batches(held).combine_chunks()
        length = table.column("length").to_numpy()
        sequence, offset, free = best_fit(length, capacity)
        fill = 1 - free / capacity
        # Two sequences of at most half the capacity always fit into one, whatever the bound says.
        again = fill < (WELL_FILLED if len(free) > least_sequences(length, capacity) else 0.5)
        name = (number << 56) + (TaskContext.get().partitionId() << 32) + sequence
        table = table.append_column("sequence_id", pa.array(name)).append_column("offset", pa.array(offset))
        yield from table.append_column("open", pa.array(again[sequence] & (not last))).to_batches()

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    dealt = pieces.repartition(partitions, F.xxhash64("doc_id", "piece", "ids_crc32", F.lit(number)))
    return dealt.mapInArrow(batches, f"{schema}, sequence_id long, offset long, open boolean")


def pack(pieces: DataFrame, capacity: int = CAPACITY, pieces_per_partition: int = PIECES_PER_PARTITION) -> DataFrame:
    """pieces with sequence_id and offset: gapless sequences of at most capacity tokens.

    pieces: needs length (1 to capacity), doc_id, piece and ids_crc32.  Every row gets a
    place of its own, repeated rows too.  An empty table gives an empty result.  A task
    packs about pieces_per_partition pieces at a time.
    """
    waiting = stored(pieces, "pieces")
    columns, done, number = pieces.columns, [], 0
    left = waiting.count()
    while True:
        partitions = max(1, -(-left // pieces_per_partition))
        packed = stored(_pack_round(waiting, partitions, number, capacity, partitions == 1), f"packed-{number}")
        done.append(packed.filter(~F.col("open")))
        waiting = packed.filter("open").select(columns)
        before, left = left, waiting.count()
        if not left:
            break
        if left > 0.9 * before:  # as good as it gets: keep the places found
            done.append(packed.filter("open"))
            break
        number += 1
    return reduce(DataFrame.union, done).drop("open")


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where every document's pieces lie in the packed training sequences."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return pack(tokenized_pieces(docs, os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)))
