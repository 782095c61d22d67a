"""Alignment of the tokens that two public tokenizers make of the same text.

Both tokenizers say which stretch of text each token covers.  These spans are the coarse
cuts.  Tokens inside a character (parts of a multibyte character, byte-fallback tokens)
have no span of their own, so their cuts come from the bytes that they stand for.
Tokens are linked where their bytes overlap, and links are weighed by how often the whole
corpus makes them.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridemart.llm.stored import stored
from ridemart.llm.word_cache import WordCache, gather
from ridemart.llm.words import BYTE_BASE, mix, range_hash, small_chunks, sums_by_row, text_bytes

BYTE_TOKENIZER = "byte_bpe_50k.json"
PIECE_MODEL = "piece_bpe_32k.model"
BLANK = "▁"
#: Text whose documents look up the corpus-wide counts of their links together.
CHUNK_BYTES = 2 << 20
#: UTF-8 bytes of the white space beyond ASCII.
WIDE_BLANKS = [chr(c).encode() for c in (0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000)]
#: Before a unit's links: the number of its text, tokens of both kinds, groups, and whether its bytes came back.
HEADER = 5
#: Units that the tokenizers get in one text, and that are aligned at a time.
CHAINED = 256
UNITS_AT_ONCE = 20_000
MEASURES = "n_a long, n_b long, n_groups long, n_links long"


def byte_level_alphabet() -> dict[str, int]:
    """The visible character that byte-level vocabularies write for each byte."""
    visible = [*range(ord("!"), ord("~") + 1), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(others)}


class _UnitCache(WordCache):
    """Also keeps the written groups of each unit."""

    def _clear(self) -> None:
        super()._clear()
        self.texts: list[str] = []


class Aligner:
    """Aligns whole texts; each distinct stretch that no token can leave is aligned once."""

    def __init__(self, byte_tokenizer: str, piece_model: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # the tasks are the parallel units
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        self.a = Tokenizer.from_file(byte_tokenizer)
        self.a.encode_special_tokens = True
        self.b = SentencePieceProcessor(model_file=piece_model)
        alphabet = byte_level_alphabet()
        special = {i for i, t in self.a.get_added_tokens_decoder().items() if t.special}
        a_bytes = {i: b"" if i in special else bytes(map(alphabet.__getitem__, t)) for t, i in self.a.get_vocab().items()}
        self.a_bytes = [a_bytes.get(i, b"") for i in range(max(a_bytes) + 1)]
        self.b_bytes = [self._piece_bytes(i) for i in range(self.b.get_piece_size())]
        #: Whether two bytes stand side by side in some piece.
        self.joined = np.zeros((256, 256), bool)
        for i, piece in enumerate(self.b_bytes):
            if not (self.b.is_control(i) or self.b.is_unknown(i)):
                for x, y in pairwise(piece):
                    self.joined[x, y] = True
        if self.joined[10].any() or self.joined[:, 10].any():
            raise ValueError("the piece model must read line breaks as single bytes")
        self.a_size, self.b_size = (np.array(list(map(len, x))) for x in (self.a_bytes, self.b_bytes))
        self.cache = _UnitCache(500_000)

    def _piece_bytes(self, i: int) -> bytes:
        piece = self.b.id_to_piece(i)
        return bytes([int(piece[1:-1], 16)]) if self.b.is_byte(i) else piece.replace(BLANK, " ").encode()

    def units(self, data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Where the text can be cut so that both tokenizers make the same tokens of the parts."""
        before, after = data[:-1], data[1:]
        ascii_letter = ((data | 32) >= 97) & ((data | 32) <= 122)
        blank = (data == 32) | ((data >= 9) & (data <= 13))
        sign = (data > 32) & (data < 127) & ~ascii_letter & (data != ord("'"))
        ends = ~blank[:-1] & blank[1:]
        at = np.flatnonzero(ends & (before >= 128)) + 1
        for wide in WIDE_BLANKS:  # white space of any kind belongs to what comes after it
            last = at[(at >= len(wide)) & (data[at - 1] == wide[-1])]
            for k, byte in enumerate(wide):
                last = last[data[last - len(wide) + k] == byte]
            ends[last - 1] = False
        ends |= (ascii_letter[:-1] & sign[1:]) | (sign[:-1] & ascii_letter[1:])
        ends &= (before >= 32) & (before != 127)
        cut = np.append(False, ends & ~self.joined[before, after])
        cut[bounds[:-1]] = True
        return np.flatnonzero(cut)

    def _chains(self, data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Whether each unit can follow others of its kind in one text: a blank and then Latin letters or signs."""
        second, last = data[np.minimum(start + 1, end - 1)], data[end - 1]
        plain = (end > start + 1) & (data[start] == 32) & (second > 32) & (second < 127) & (last > 32)
        latin = (data[end - 2] >= 0xC3) & (data[end - 2] <= 0xC9)  # a letter of two bytes
        return plain & ((last < 127) | latin) & ~self.joined[last, 32]

    @staticmethod
    def _cuts(begin: np.ndarray, end: np.ndarray, size: np.ndarray, last: np.ndarray) -> np.ndarray:
        """The byte after each token: its span's end, or counted on from the one before inside a character."""
        exact = np.append((begin[1:] >= end[:-1]) & (end[:-1] > begin[:-1]), True) | last
        total = np.cumsum(size)
        known = np.maximum.accumulate(np.where(exact, np.arange(len(size)), -1))
        return np.where(known >= 0, end[known] - total[known], 0) + total

    def _tokens(self, texts: list[bytes]) -> tuple[np.ndarray, tuple[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]:
        """Which texts come back whole, and the ids and ends of both kinds of tokens in those, one after another."""
        if not texts:
            return np.zeros(0, bool), *[(np.zeros(0, np.int64), np.zeros(0, np.int64))] * 2
        held = [t.decode() for t in texts]
        # The model puts a blank before each text.  Where a text has none, a line break parts the two.
        led = np.array([len(t) > 1 and t[0] == " " for t in held])
        found = self.a.encode_batch(held, add_special_tokens=False)
        protos = self.b.encode([t[1:] if x else "\n" + t for t, x in zip(held, led.tolist())], return_type="proto", num_threads=1)
        n_a, n_b = (np.fromiter(map(len, x), np.int64, len(texts)) for x in (found, [x.pieces for x in protos]))
        a = np.array([i for x in found for i in x.ids])
        b, stop = np.array([(p.id, p.end) for x in protos for p in x.pieces]).T
        begin = np.append(0, stop[:-1])
        begin[np.cumsum(n_b)[:-1]] = 0
        kept = np.ones(len(b), bool)
        kept[np.add.outer((np.cumsum(n_b) - n_b)[~led], (0, 1))] = False
        b, begin, stop, n_b = b[kept], begin[kept], stop[kept], n_b - 2 * ~led

        raw = b"".join(texts)
        if not raw == b"".join(map(self.a_bytes.__getitem__, a.tolist())) == b"".join(map(self.b_bytes.__getitem__, b.tolist())):
            parts = [np.split(x, np.cumsum(n)[:-1]) for x, n in ((a, n_a), (b, n_b))]
            whole = np.array([b"".join([self.a_bytes[i] for i in x]) == t == b"".join([self.b_bytes[i] for i in y]) for t, x, y in zip(texts, *parts)])
            return whole, *self._tokens([t for t, ok in zip(texts, whole.tolist()) if ok])[1:]

        base = np.cumsum(list(map(len, texts)), dtype=np.int64) - list(map(len, texts))
        character = np.append(np.flatnonzero((np.frombuffer(raw, np.uint8) & 0xC0) != 0x80), len(raw))
        span = np.array([x for y in found for x in y.offsets]) + np.repeat(np.searchsorted(character, base), n_a)[:, None]

        def last(sizes: np.ndarray) -> np.ndarray:
            out = np.zeros(sizes.sum(), bool)
            out[np.cumsum(sizes) - 1] = True
            return out

        end_a = self._cuts(character[span[:, 0]], character[span[:, 1]], self.a_size[a], last(n_a))
        shift = np.repeat(base + np.where(led, 1, -1), n_b)
        return np.ones(len(texts), bool), (a, end_a), (b, self._cuts(begin + shift, stop + shift, self.b_size[b], last(n_b)))

    def _align(self, units: list[bytes], chains: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """HEADER and links (A id, B id) of each unit, one after another, and how many numbers each has."""
        chained, single = np.flatnonzero(chains), np.flatnonzero(~chains).tolist()
        joined = [b"".join([units[i] for i in chained[k : k + CHAINED].tolist()]) for k in range(0, len(chained), CHAINED)]
        whole, (a, end_a), (b, end_b) = self._tokens(joined + [units[i] for i in single])
        if not whole[: len(joined)].all():  # a sign that the vocabulary does not give back
            return self._align(units, np.zeros(len(units), bool))
        good = np.append(chained, np.array(single, np.int64)[whole[len(joined) :]])
        size, numbers = np.full(len(units), HEADER), np.zeros((len(units), HEADER), np.int64)
        ends = np.cumsum([len(units[i]) for i in good.tolist()], dtype=np.int64)

        def each(places: np.ndarray) -> np.ndarray:
            return np.diff(np.searchsorted(places, ends, side="right"), prepend=0)

        # Between two neighbouring cuts of either kind lies one pair of overlapping tokens.
        cut_a, cut_b = (np.bincount(x, minlength=1).astype(bool) for x in (end_a, end_b))
        cuts, common = np.flatnonzero(cut_a | cut_b), np.flatnonzero(cut_a & cut_b)
        links = np.column_stack((a[np.searchsorted(end_a, cuts)], b[np.searchsorted(end_b, cuts)])) if len(cuts) else np.zeros((0, 2), np.int64)
        n_links, n_groups = each(cuts), each(common)
        joined_a, joined_b = (
            pc.binary_join(pa.ListArray.from_arrays(pa.array(np.append(0, np.searchsorted(x, common, side="right")), pa.int32()), pa.array(ids).cast(pa.string())), ",")
            for x, ids in ((end_a, a), (end_b, b))
        )
        groups = pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(n_groups)), pa.int32()), pc.binary_join_element_wise(joined_a, joined_b, "|"))
        texts = self.cache.texts
        numbers[good] = np.column_stack((len(texts) + np.arange(len(good)), each(end_a), each(end_b), n_groups, np.ones(len(good), np.int64)))
        texts += pc.binary_join(groups, ";").to_pylist()
        size[good] += 2 * n_links
        out = np.zeros(size.sum(), np.int64)
        first = np.cumsum(size) - size
        out[first[:, None] + np.arange(HEADER)] = numbers
        out[np.repeat(first[good] + HEADER - 2 * (np.cumsum(n_links) - n_links), 2 * n_links) + np.arange(2 * len(links))] = links.ravel()
        return size, out

    def align(self, column: pa.Array) -> tuple[np.ndarray, list[str], np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Measures and group digests of texts; their units, each unit's links, and the links as one number each.

        The units of text i are units[first[i] : first[i + 1]].
        """
        text = column.cast(pa.large_string()).fill_null("")
        data, bounds = text_bytes(pc.binary_join_element_wise(pa.scalar(" ", pa.large_string()), text, pa.scalar("", pa.large_string())))
        start = self.units(data, bounds)
        end = np.append(start[1:], len(data))
        hashes = mix(range_hash(data.astype(np.uint64) + np.uint64(1), start, end, BYTE_BASE))
        raw = data.tobytes()

        def values_of(new: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            parts = []
            for k in range(0, len(new), UNITS_AT_ONCE):
                at = new[k : k + UNITS_AT_ONCE]
                parts.append(self._align([raw[i:j] for i, j in zip(start[at].tolist(), end[at].tolist())], self._chains(data, start[at], end[at])))
            return tuple(map(np.concatenate, zip(*parts)))

        at, size, values = self.cache.lookup(hashes, values_of)
        first = np.searchsorted(start, bounds)
        header = values[at[:, None] + np.arange(HEADER)]
        whole = (np.diff(bounds) > 1) & (sums_by_row(header[:, 4] == 0, first) == 0)
        n_links = (size - HEADER) // 2
        measures = np.column_stack([sums_by_row(x, first) for x in (header[:, 1], header[:, 2], header[:, 3], n_links)]) * whole[:, None]
        texts, numbers, edges = self.cache.texts, header[:, 0].tolist(), first.tolist()
        digests = [hashlib.sha256(";".join([texts[k] for k in numbers[i:j]]).encode()).hexdigest() if ok else "" for i, j, ok in zip(edges, edges[1:], whole.tolist())]
        counted = np.repeat(whole, np.diff(first))
        first = np.append(0, np.cumsum(np.diff(first) * whole))
        at, n_links = at[counted], n_links[counted]
        _, chosen, units = np.unique(at, return_index=True, return_inverse=True)
        links = gather(at[chosen] + HEADER, 2 * n_links[chosen], values).astype(np.int64).reshape(-1, 2)
        return measures, digests, first, units, n_links[chosen], links[:, 0] << 32 | links[:, 1]


@lru_cache(maxsize=1)
def _aligner(byte_tokenizer: str, piece_model: str) -> Aligner:
    return Aligner(byte_tokenizer, piece_model)


def _aligned(docs: DataFrame, byte_tokenizer: str, piece_model: str) -> DataFrame:
    """A row for each document with its units, and one for each chunk of documents with what the units link."""
    names = ["chunk", "doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256", "units", "links", "uses", "unit_links", "unit_places"]

    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner, chunk = _aligner(byte_tokenizer, piece_model), TaskContext.get().partitionId() << 32
        for part in small_chunks(rows, "text", CHUNK_BYTES):
            measures, digests, first, units, n_links, links = aligner.align(part.column("text"))
            held, place = np.unique(links, return_inverse=True)
            uses = np.bincount(place, np.repeat(np.bincount(units, minlength=len(n_links)), n_links), len(held)).astype(np.int64)
            n = len(part)

            def column(values: np.ndarray, kind: pa.DataType) -> pa.Array:
                """Null for each document, then all values."""
                return pa.concat_arrays([pa.nulls(n, pa.list_(kind)), pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), pa.array(values, kind))])

            documents = [pa.array(np.full(n + 1, chunk)), pa.concat_arrays([part.column("doc_id"), pa.nulls(1, part.column("doc_id").type)])]
            documents += [pa.array(np.append(x, 0)) for x in measures.T] + [pa.array([*digests, ""], pa.string())]
            documents.append(pa.ListArray.from_arrays(pa.array(np.append(first, first[-1]), pa.int32()), pa.array(units, pa.int32())))
            yield pa.RecordBatch.from_arrays([*documents, column(held, pa.int64()), column(uses, pa.int64()), column(n_links, pa.int32()), column(place, pa.int32())], names)
            chunk += 1

    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"chunk long, doc_id {kind}, {MEASURES}, groups_sha256 string, units array<int>, links array<long>, uses array<long>, unit_links array<int>, unit_places array<int>"
    return docs.select("doc_id", "text").mapInArrow(batches, schema)


def _weigh(rows: pa.Table, counts: pa.Table) -> pa.Table:
    """Documents of a chunk with n_best and count_sum, from the counts of all links in it."""
    rows, counts = rows.combine_chunks(), counts.combine_chunks()
    is_document = rows.column("links").is_null()
    chunk, docs = rows.filter(pc.invert(is_document)), rows.filter(is_document)
    sizes, places = (chunk.column(c).combine_chunks().flatten().to_numpy() for c in ("unit_links", "unit_places"))
    edges = np.append(0, np.cumsum(sizes, dtype=np.int64))
    units = docs.column("units").combine_chunks()
    first = np.append(0, np.cumsum(units.value_lengths().to_numpy(), dtype=np.int64))
    sums = []
    for name in ("best", "count"):
        value = np.zeros(len(counts), np.int64)
        value[counts.column("place").to_numpy()] = counts.column(name).to_numpy()
        sums.append(pa.array(sums_by_row(sums_by_row(value[places], edges)[units.flatten().to_numpy()], first)))
    kept = docs.select(["doc_id", "n_a", "n_b", "n_groups", "n_links"])
    return kept.append_column("n_best", sums[0]).append_column("count_sum", sums[1]).append_column("groups_sha256", docs.column("groups_sha256"))


def align_tokens(docs: DataFrame, byte_tokenizer: str, piece_model: str) -> DataFrame:
    """How the tokens of each text by a byte-level tokenizer (A) and a piece model (B) lie on each other.

    docs: doc_id and text; other columns are left out and repeated rows kept.  A reads a
    blank and the text, B the text, before which it puts that blank itself.  Strings of
    special tokens are plain text.  Per row: tokens n_a and n_b; n_groups, the parts into
    which common token ends cut the text; n_links, pairs of tokens with bytes in common;
    n_best, links of which the corpus has no more frequent one for their B id; count_sum,
    the links' corpus-wide counts; groups_sha256, of the groups' ids as `a1,a2|b1;a3|b2`.

    A null or empty text has zeros and an empty digest, and so has one whose bytes a
    tokenizer does not give back.  The ids of one text must fit into a task's memory.
    """
    aligned = stored(_aligned(docs, byte_tokenizer, piece_model), "aligned")
    asked = aligned.filter("links IS NOT NULL").select("chunk", F.posexplode(F.arrays_zip("links", "uses")).alias("place", "link"))
    asked = asked.select("chunk", "place", "link.links", "link.uses")
    counts = stored(asked.groupBy("links").agg(F.sum("uses").alias("count")), "link-counts")
    piece = F.col("links").bitwiseAND(0xFFFFFFFF)
    most = counts.groupBy(piece.alias("piece")).agg(F.max("count").alias("most"))
    known = counts.join(most, piece == F.col("piece")).select("links", "count", (F.col("count") == F.col("most")).cast("long").alias("best"))
    answers = asked.join(known, "links").select(F.col("chunk").alias("of_chunk"), "place", "count", "best")
    kind = docs.schema["doc_id"].dataType.simpleString()
    weighed = aligned.groupBy("chunk").cogroup(answers.groupBy("of_chunk"))
    return weighed.applyInArrow(_weigh, f"doc_id {kind}, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string")


def document_alignment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How two public tokenizers divide every document."""
    folder = os.environ["TOKENIZER_DIR"]
    return align_tokens(spark.read.parquet(f"{tables_dir}/documents.parquet"), os.path.join(folder, BYTE_TOKENIZER), os.path.join(folder, PIECE_MODEL))
