"""Token counts of whole texts under a public byte-pair vocabulary with byte fallback.

Texts are cut into pre-tokens that no merge can cross.  The distinct ones of a
batch lie one after another in a ragged numpy array of symbols, and each round
merges the best-ranked pair of every sequence at once.  What is left are the
tokens; symbols outside the vocabulary count one token per UTF-8 byte.
"""

from __future__ import annotations

import heapq
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridemart.llm.word_cache import WordCache
from ridemart.llm.words import BYTE_BASE, mix, range_hash, small_chunks, sums_by_row, text_bytes

MODEL = "piece_bpe_32k.model"
BLANK = "▁"
NO_PAIR = np.iinfo(np.int64).max
#: Longer sequences are merged one at a time with a heap, whose work grows as n log n.
LONG = 2000


class PairMerger:
    """Merges symbols by the ranks of a sentencepiece BPE model that does not normalise its input."""

    def __init__(self, model_file: str):
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=model_file)
        special = (model.is_control, model.is_unknown, model.is_byte, model.is_unused)
        ids = [i for i in range(model.get_piece_size()) if not any(f(i) for f in special)]
        self.ids = {model.id_to_piece(i): i for i in ids}
        scores = np.array([model.get_score(i) for i in range(model.get_piece_size())])
        self.rank = np.unique(-scores, return_inverse=True)[1].astype(np.int64)
        self.n = len(scores)
        #: ASCII white space that is in no piece ends a pre-token.
        used = set("".join(self.ids))
        self.hard = np.array([ord(c) for c in "\t\n\x0b\x0c\r" if c not in used], np.uint8)
        pairs = {}
        late = np.zeros(self.n, bool)
        for piece, i in self.ids.items():
            for cut in range(1, len(piece)):
                a, b = self.ids.get(piece[:cut]), self.ids.get(piece[cut:])
                if a is not None and b is not None:
                    pairs[a * self.n + b] = i
                    for part in (a, b):
                        late[part] |= self.rank[i] <= self.rank[part]
        #: Ranks of pieces whose making can open a pair that goes before other pairs of that rank.
        self.late_rank = np.zeros(self.rank.max() + 1, bool)
        self.late_rank[self.rank[late]] = True
        self.pairs = pairs
        self.keys = np.array(sorted(pairs), np.int64)
        self.merged = np.array([pairs[k] for k in self.keys.tolist()], np.int64)

    def _merge_of(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """The piece that each pair makes, or -1."""
        key = np.where((a < 0) | (b < 0), -1, a * self.n + b)
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        return np.where(self.keys[at] == key, self.merged[at], -1)

    def _count_long(self, symbols: list[int]) -> int:
        """Symbols left of one sequence; negative symbols never merge."""
        n = len(symbols)
        before, after = list(range(-1, n - 1)), [*range(1, n), -1]
        heap: list[tuple[int, int, int, int]] = []

        def offer(i: int, j: int) -> None:
            made = self.pairs.get(symbols[i] * self.n + symbols[j]) if symbols[i] >= 0 and symbols[j] >= 0 else None
            if made is not None:
                heapq.heappush(heap, (int(self.rank[made]), i, symbols[i], symbols[j]))

        for i in range(n - 1):
            offer(i, i + 1)
        gone = -2
        left = n
        while heap:
            _, i, a, b = heapq.heappop(heap)
            j = after[i]
            if symbols[i] != a or j < 0 or symbols[j] != b:
                continue
            symbols[i], symbols[j] = self.pairs[a * self.n + b], gone
            after[i] = after[j]
            if after[j] >= 0:
                before[after[j]] = i
                offer(i, after[i])
            if before[i] >= 0:
                offer(before[i], i)
            left -= 1
        return left

    def count(self, text: str, sizes: np.ndarray) -> np.ndarray:
        """Tokens of consecutive parts of a text, each of so many characters and one sequence."""
        out = np.zeros(len(sizes), np.int64)
        codes = np.frombuffer(text.replace(" ", BLANK).encode("utf-32-le"), np.uint32)
        distinct, inverse = np.unique(codes, return_inverse=True)
        known = np.fromiter((self.ids.get(chr(c), -1) for c in distinct.tolist()), np.int64, len(distinct))
        width = np.fromiter((len(chr(c).encode()) for c in distinct.tolist()), np.int64, len(distinct))
        symbol = known[inverse]
        seq = np.repeat(np.arange(len(sizes)), sizes)
        # A character outside the vocabulary takes a token for each of its bytes.
        np.add.at(out, seq[symbol < 0], width[inverse][symbol < 0] - 1)
        ends = np.cumsum(sizes)
        for i in np.flatnonzero(sizes > LONG).tolist():
            out[i] += self._count_long(symbol[ends[i] - sizes[i] : ends[i]].tolist())
        keep = (sizes <= LONG)[seq]
        symbol, seq = symbol[keep], seq[keep]
        made = np.full(len(symbol), -1)  # the piece that each symbol makes with the next one
        stale = np.arange(len(symbol))
        while len(symbol):
            stale = stale[stale + 1 < len(symbol)]
            pair = self._merge_of(symbol[stale], symbol[stale + 1])
            made[stale] = np.where(seq[stale] == seq[stale + 1], pair, -1)
            made[-1] = -1
            rank = np.where(made < 0, NO_PAIR, self.rank[made])
            first = np.flatnonzero(np.append(True, seq[1:] != seq[:-1]))
            size = np.diff(np.append(first, len(seq)))
            best = np.minimum.reduceat(rank, first)
            np.add.at(out, seq[first[best == NO_PAIR]], size[best == NO_PAIR])
            best_of = np.repeat(best, size)
            keep = best_of != NO_PAIR
            at = np.flatnonzero((rank == best_of) & keep)
            if not len(at):
                break
            # Of overlapping pairs (a a a) every second one merges, from the left.
            run = np.append(True, np.diff(at) != 1)
            at = at[(np.arange(len(at)) - np.flatnonzero(run)[np.cumsum(run) - 1]) % 2 == 0]
            leads = np.append(True, seq[at[1:]] != seq[at[:-1]])
            at = at[leads | ~self.late_rank[best_of[at]]]
            symbol[at] = made[at]
            keep[at + 1] = False
            changed = np.zeros(len(symbol), bool)
            changed[at] = True
            changed = changed[keep]
            symbol, seq, made = symbol[keep], seq[keep], made[keep]
            changed[:-1] |= changed[1:]
            stale = np.flatnonzero(changed)
        return out


class TokenCounter:
    """Counts tokens of a column of texts, merging each distinct pre-token once."""

    def __init__(self, model_file: str):
        self.merger = PairMerger(model_file)
        self.cache = WordCache()

    def count(self, column: pa.Array) -> np.ndarray:
        data, bounds = text_bytes(column)
        if not len(data):
            return np.zeros(len(column), np.int64)
        space = data == 32
        hard = np.isin(data, self.merger.hard)
        cut = np.zeros(len(data) + 1, bool)
        cut[:-1] = hard
        cut[1:] |= hard
        cut[1:-1] |= space[1:] & ~space[:-1]
        at = np.flatnonzero(cut[3:-1] & space[3:]) + 3  # a literal U+2581 goes on with the blanks after it
        joined = at[(data[at - 1] == 0x81) & (data[at - 2] == 0x96) & (data[at - 3] == 0xE2)]
        cut[joined] = False
        cut[bounds] = True
        start = np.flatnonzero(cut[:-1])
        end = np.append(start[1:], len(data))
        opening = np.zeros(len(data) + 1, bool)
        opening[bounds[:-1]] = True
        opening = opening[start]  # the library puts a blank before each text
        key = mix(range_hash(data.astype(np.uint64) + np.uint64(1), start, end, BYTE_BASE))
        key[opening] = mix(~key[opening])

        letters = np.concatenate(([0], np.cumsum((data & 0xC0) != 0x80)))
        raw = data.tobytes()

        def tokens(units: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            lead = (b"", b" ")
            parts = [lead[o] + raw[a:b] for o, a, b in zip(opening[units].tolist(), start[units].tolist(), end[units].tolist())]
            sizes = letters[end[units]] - letters[start[units]] + opening[units]
            return np.ones(len(units), np.int64), self.merger.count(b"".join(parts).decode(), sizes)

        first, _, values = self.cache.lookup(key, tokens)
        return sums_by_row(values[first], np.searchsorted(start, bounds))


@lru_cache(maxsize=2)
def _counter(model_file: str) -> TokenCounter:
    return TokenCounter(model_file)


def count_tokens(docs: DataFrame, model_file: str, limit: int = 4096) -> DataFrame:
    """doc_id, n_bytes, n_tokens and over_limit (n_tokens > limit) of each row's whole text.

    A null text counts as empty, with no bytes and no tokens.  Repeated rows and null
    ids are kept as they are; other columns are ignored.  The model file must be
    readable under the same path on every executor.
    """

    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _counter(model_file)
        for part in small_chunks(rows, "text"):
            text = part.column("text")
            n_bytes = pc.binary_length(text).fill_null(0).cast(pa.int64())
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), n_bytes, pa.array(counter.count(text), pa.int64())], ["doc_id", "n_bytes", "n_tokens"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    counted = docs.select("doc_id", "text").mapInArrow(batches, f"doc_id {kind}, n_bytes long, n_tokens long")
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts of every document, to plan budgets and find texts beyond one context."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return count_tokens(docs, os.path.join(os.environ["TOKENIZER_DIR"], MODEL))
