"""Token ids of a corpus in ORC files, in the order of doc_id.

ORC keeps integers in run-length encoded, bit-packed columns, cut into stripes that
tasks read independently.  Each stripe has an index of the smallest and largest doc_id of
every few thousand rows and a Bloom filter of them, so looking up single documents reads
hardly more than those.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ridemart.llm.stored import stored
from ridemart.llm.word_cache import WordCache, gather, latest
from ridemart.llm.words import BYTE_BASE, Words, mix, range_hash, small_chunks, sums_by_row
from ridemart.sources.lake import new_run_root

TOKENIZER = "word_bpe_49k.json"
END = 1
#: Rows between two entries of the doc_id index, and bytes in a stripe.
INDEX_ROWS = 2_000
STRIPE_BYTES = 32 << 20
WORD_END = "</w>"
#: Words that the tokenizer gets in one string.
JOINED = 200


def _letters(data: np.ndarray) -> np.ndarray:
    """Whether each byte belongs to a Latin letter (U+0130 left out, whose lower case is two characters)."""
    low = data | 32
    ascii_letter = (low >= 97) & (low <= 122)
    pair = (data[:-1] >= 0xC3) & (data[:-1] <= 0xC9)  # U+00C0 to U+027F
    for lead, last in ((0xC3, 0x97), (0xC3, 0xB7), (0xC4, 0xB0)):
        pair &= (data[:-1] != lead) | (data[1:] != last)
    held = ascii_letter
    held[:-1] |= pair
    held[1:] |= pair
    return held


class Pretokens:
    """Words cut once more between Latin letters and ASCII signs or digits, where no token can lie.

    An apostrophe may begin a token with letters after it, and | belongs to the marks that
    the tokenizer reads as one token, so there is no cut beside these.
    """

    def __init__(self, column: pa.Array):
        words = Words(column)
        letter = _letters(words.data)
        sign = (words.data < 128) & ~letter & (words.data != ord("'")) & (words.data != ord("|"))
        inside = np.flatnonzero((letter[:-1] & sign[1:]) | (sign[:-1] & letter[1:])) + 1
        word = np.searchsorted(words.start, inside, side="right") - 1
        inside = inside[(word >= 0) & (inside > words.start[word]) & (inside < words.end[word])] if len(words) else inside[:0]
        self.data = words.data
        self.start = np.sort(np.concatenate((words.start, inside)))
        self.end = np.sort(np.concatenate((words.end, inside)))
        self.first = np.searchsorted(self.start, words.bounds)
        self.hash = mix(range_hash(self.data.astype(np.uint64) + np.uint64(1), self.start, self.end, BYTE_BASE))
        others = np.append(0, np.cumsum(~letter))
        self.plain = others[self.end] == others[self.start]


class TokenEncoder:
    """Ids of whole texts by a tokenizer that marks word ends, each distinct part of a word encoded once."""

    def __init__(self, tokenizer_file: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # the tasks are the parallel units
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.ends_word = np.zeros(self.tokenizer.get_vocab_size(), bool)
        self.ends_word[[i for token, i in self.tokenizer.get_vocab().items() if token.endswith(WORD_END)]] = True
        self.cache = WordCache()

    def _ids(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        found = [x.ids for x in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        return np.fromiter(map(len, found), np.int64, len(found)), np.array([i for x in found for i in x], np.int32)

    def _ids_of_letters(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The same for words of letters alone, many of them in one string: each ends where its only word end is."""
        _, ids = self._ids([" ".join(words[i : i + JOINED]) for i in range(0, len(words), JOINED)])
        ends = np.flatnonzero(self.ends_word[ids]) + 1
        return (np.diff(ends, prepend=0), ids) if len(ends) == len(words) else self._ids(words)

    def encode(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts one after another, and each text's bounds in them."""
        parts = Pretokens(column)
        raw = parts.data.tobytes()

        def ids_of(at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            plain = parts.plain[at]
            size, start, ids = np.zeros(len(at), np.int64), np.zeros(len(at), np.int64), np.zeros(0, np.int32)
            for chosen, encode in ((plain, self._ids_of_letters), (~plain, self._ids)):
                texts = [raw[a:b].decode() for a, b in zip(parts.start[at[chosen]].tolist(), parts.end[at[chosen]].tolist())]
                if texts:
                    sizes, found = encode(texts)
                    size[chosen], start[chosen] = sizes, len(ids) + np.cumsum(sizes) - sizes
                    ids = np.append(ids, found)
            return size, gather(start, size, ids)

        first, size, values = self.cache.lookup(parts.hash, ids_of)
        return gather(first, size, values), np.append(0, np.cumsum(sums_by_row(size, parts.first)))


def write_token_files(docs: DataFrame, tokenizer_file: str, path: str, end: int = END) -> None:
    """Write the ids of every text, and end after each, as ORC files in the new folder path.

    docs: doc_id and text; other columns are left out.  Documents are in ascending order of
    doc_id, null first, within and across files; those of one doc_id follow in an order
    that depends on their text alone.  A null or empty text has the id end only.  A text is
    one row, however long, and its ids take four bytes each in memory.

    Columns: file (counts up in the order of the files), first (the ids before the document
    in its file), n_tokens, doc_id and tokens.
    """

    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, file, written = latest(TokenEncoder, tokenizer_file), TaskContext.get().partitionId(), 0
        for part in small_chunks(rows, "text"):
            ids, bounds = encoder.encode(part.column("text"))
            ids = np.insert(ids, bounds[1:], end)
            bounds = bounds + np.arange(len(bounds))
            tokens = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(ids, pa.int32()))
            numbers = (pa.array(np.full(len(part), file), pa.int32()), pa.array(written + bounds[:-1]), pa.array(np.diff(bounds)))
            written += len(ids)
            yield pa.RecordBatch.from_arrays([*numbers, part.column("doc_id"), tokens], ["file", "first", "n_tokens", "doc_id", "tokens"])

    order = ("doc_id", F.xxhash64("text"))
    ordered = docs.select("doc_id", "text").repartitionByRange(*order).sortWithinPartitions(*order)
    kind = docs.schema["doc_id"].dataType.simpleString()
    encoded = ordered.mapInArrow(batches, f"file int, first long, n_tokens long, doc_id {kind}, tokens array<int>")
    index = {"orc.create.index": "true", "orc.row.index.stride": INDEX_ROWS, "orc.bloom.filter.columns": "doc_id", "orc.stripe.size": STRIPE_BYTES}
    encoded.write.options(**index).orc(path)


def read_token_files(spark: SparkSession, path: str, doc_ids: Iterable | None = None) -> DataFrame:
    """doc_id, start (ids of all documents before it), n_tokens and tokens of the files in path.

    With doc_ids, only these documents: their stripes and index entries alone are read.
    """
    files = spark.read.orc(path)
    totals = files.groupBy("file").agg(F.sum("n_tokens").alias("total"))  # one row for each file
    before = F.sum("total").over(Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1))
    offsets = stored(totals.select("file", F.coalesce(before, F.lit(0)).alias("before")), "file-offsets")
    chosen = files if doc_ids is None else files.filter(F.col("doc_id").isin(list(doc_ids)))
    return chosen.join(offsets, "file").select("doc_id", (F.col("before") + F.col("first")).alias("start"), "n_tokens", "tokens")


def digests(read: DataFrame) -> DataFrame:
    """doc_id, start, n_tokens and ids_crc32 of rows of read_token_files.

    ids_crc32 is the unsigned checksum of all ids as little-endian unsigned 32-bit integers.
    """

    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in rows:
            tokens = part.column("tokens")
            bounds = np.append(0, np.cumsum(tokens.value_lengths().to_numpy(zero_copy_only=False))).astype(np.int64)
            raw = memoryview(tokens.flatten().to_numpy().astype("<u4").tobytes())
            sums = [zlib.crc32(raw[4 * a : 4 * b]) for a, b in zip(bounds.tolist(), bounds[1:].tolist())]
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), part.column("start"), pa.array(np.diff(bounds)), pa.array(sums, pa.int64())], ["doc_id", "start", "n_tokens", "ids_crc32"])

    kind = read.schema["doc_id"].dataType.simpleString()
    return read.select("doc_id", "start", "tokens").mapInArrow(batches, f"doc_id {kind}, start long, n_tokens long, ids_crc32 long")


def document_token_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the token ids of every document and describe them as they are read back."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    path = f"{new_run_root(spark, 'llm')}/token-ids"
    write_token_files(docs, os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER), path)
    return digests(read_token_files(spark, path))
