"""Removal of long passages that repeat an earlier document.

The corpus is read as a sparse de Bruijn graph.  Its nodes are k-mers of words that are
the smallest by hash in some window, so that equal windows hold equal nodes; its edges
are the paths of text around them.  Where every document runs through a node on one path,
the path as a whole is repeated or not.  Only where paths branch are single windows
compared, at the coordinates of one source document for each path.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridemart.llm.stored import stored
from ridemart.llm.words import WORD_BASE, Words, mix, range_hash, small_chunks, sums_by_row

WINDOW = 50
NODE_WORDS = 20


def _smallest(values: np.ndarray, width: int) -> np.ndarray:
    """Position of the smallest of values[i : i + width] for every i, the first among equals."""
    n = len(values)
    best = np.arange(n)
    have = 1
    while have < width:
        step = min(have, width - have)
        later = best[np.minimum(np.arange(n) + step, n - 1)]
        best = np.where(values[later] < values[best], later, best)
        have += step
    return best


class Paths:
    """The nodes of each text, with the path of windows that each stands for.

    node, path: hashes of the k-mer and of all words that its windows cover.  first, last:
    the path's first and last window, named by their first word.  row: its text.
    """

    def __init__(self, words: Words, window: int = WINDOW, k: int = NODE_WORDS):
        at = np.flatnonzero(words.has_ngram(window))
        kmers = words.ngrams(k) if len(words) else np.zeros(0, np.uint64)
        best = _smallest(kmers, window - k + 1)[at]
        begins = np.append(True, best[1:] != best[:-1]) if len(at) else np.zeros(0, bool)
        starts = np.flatnonzero(begins)
        self.first = at[starts]
        self.last = at[np.append(starts[1:], len(at)) - 1] if len(at) else at
        self.row = np.searchsorted(words.first, self.first, side="right") - 1
        self.node = kmers[best[starts]]
        length = self.last + window - self.first
        self.path = mix(range_hash(words.hash, self.first, self.last + window, WORD_BASE) ^ mix(length.astype(np.uint64)))


def _in_row(values: np.ndarray, row: np.ndarray) -> np.ndarray:
    return mix(values + row.astype(np.uint64) * np.uint64(WORD_BASE))


def _listed(column: pa.Array) -> np.ndarray:
    """The hashes in a column of lists, each bound to its row."""
    size = column.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
    return _in_row(column.flatten().to_numpy(zero_copy_only=False).astype(np.int64).view(np.uint64), np.repeat(np.arange(len(size)), size))


def _signed(values: np.ndarray) -> pa.Array:
    return pa.array(values.view(np.int64))


def _edges(docs: DataFrame) -> DataFrame:
    """(doc_id, node, path), once for each path of a document."""

    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in small_chunks(rows, "text"):
            paths = Paths(Words(part.column("text")))
            once = np.sort(np.unique(_in_row(paths.path, paths.row), return_index=True)[1])
            yield pa.RecordBatch.from_arrays([part.column("doc_id").take(pa.array(paths.row[once])), _signed(paths.node[once]), _signed(paths.path[once])], ["doc_id", "node", "path"])

    return docs.mapInArrow(batches, "doc_id long, node long, path long")


def _windows(docs: DataFrame) -> DataFrame:
    """(doc_id, window) for each window on the listed paths of a document."""

    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in small_chunks(rows, "text"):
            words = Words(part.column("text"))
            paths = Paths(words)
            asked = np.isin(_in_row(paths.path, paths.row), _listed(part.column("paths")))
            first, size = paths.first[asked], (paths.last - paths.first + 1)[asked]
            at = np.repeat(first - (np.cumsum(size) - size), size) + np.arange(size.sum())
            row = np.repeat(paths.row[asked], size)
            windows = words.ngrams(WINDOW)[at] if len(at) else np.zeros(0, np.uint64)
            once = np.unique(_in_row(windows, row), return_index=True)[1]
            yield pa.RecordBatch.from_arrays([part.column("doc_id").take(pa.array(row[once])), _signed(windows[once])], ["doc_id", "window"])

    return docs.mapInArrow(batches, "doc_id long, window long")


def _without(docs: DataFrame, columns: list[str], with_text: bool) -> DataFrame:
    """Drop the words that the listed paths and windows cover."""
    names = [*columns, "n_words", "n_removed", "kept_sha256", *["text"] * with_text]

    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in small_chunks(rows, "text"):
            words = Words(part.column("text"))
            change = np.zeros(len(words) + 1, np.int64)
            if part.column("paths").null_count < len(part) or part.column("windows").null_count < len(part):
                paths = Paths(words)
                known = np.isin(_in_row(paths.path, paths.row), _listed(part.column("paths")))
                np.add.at(change, paths.first[known], 1)
                np.add.at(change, paths.last[known] + WINDOW, -1)
                at = np.flatnonzero(words.has_ngram(WINDOW))
                if len(at):
                    at = at[np.isin(_in_row(words.ngrams(WINDOW)[at], words.row[at]), _listed(part.column("windows")))]
                np.add.at(change, at, 1)
                np.add.at(change, at + WINDOW, -1)
            keep = np.cumsum(change)[:-1] == 0
            removed = sums_by_row(~keep, words.first)
            raw = words.data.tobytes()
            digests, texts = [], part.column("text").to_pylist() if with_text else []
            for i, (lo, hi) in enumerate(zip(words.bounds.tolist(), words.bounds[1:].tolist())):
                held = raw[lo:hi].split()
                if removed[i]:
                    a, b = words.first[i], words.first[i + 1]
                    held = list(compress(held, keep[a:b].tolist()))
                    if with_text:
                        edge = np.flatnonzero(np.diff(np.concatenate(([False], keep[a:b], [False])).astype(np.int8))) + a
                        runs = zip(words.start[edge[::2]].tolist(), words.end[edge[1::2] - 1].tolist())
                        texts[i] = b"\n".join(raw[x:y] for x, y in runs).decode()
                digests.append(hashlib.sha256(b" ".join(held)).hexdigest())
            made = [pa.array(words.count.astype(np.int64)), pa.array(removed), pa.array(digests, pa.string())]
            made += [pa.array(texts, pa.string())] * with_text
            yield pa.RecordBatch.from_arrays([*(part.column(c) for c in columns), *made], names)

    kept = "".join(f"`{c}` {docs.schema[c].dataType.simpleString()}, " for c in columns)
    schema = f"{kept}n_words long, n_removed long, kept_sha256 string" + ", text string" * with_text
    return docs.mapInArrow(batches, schema)


def remove_repeats(docs: DataFrame, columns: tuple[str, ...] = ("doc_id",), with_text: bool = True) -> DataFrame:
    """The named columns of docs, n_words, n_removed, kept_sha256 and the text that is left.

    docs: doc_id (long) and text.  A word goes if some 50 consecutive words around it also
    stand in a document with a smaller doc_id; windows are judged on the input.  Blanks
    between kept words stay as they are, and a line break replaces each gap.  kept_sha256
    covers the kept words joined by single blanks.  Texts under 50 words, empty ones and
    null (no words) are returned as they are.  Rows of one doc_id are one document: they
    do not make each other's passages repeated.
    """
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    edges = stored(_edges(texts), "edges")
    nodes = edges.groupBy("node").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"), (F.min("path") < F.max("path")).alias("branches"))
    shared = stored(edges.join(nodes.filter("first < last").drop("last"), "node"), "shared")
    # A path that branches nowhere is repeated in all but its first document.
    branching = shared.filter("branches")
    sources = stored(branching.groupBy("node", "path").agg(F.min("doc_id").alias("source")), "sources")
    again = branching.join(sources, ["node", "path"]).filter("source < doc_id")
    known = shared.filter("NOT branches AND first < doc_id").select("doc_id", "path").union(again.select("doc_id", "path"))
    known = known.groupBy("doc_id").agg(F.collect_set("path").alias("paths"))
    asked = sources.groupBy(F.col("source").alias("doc_id")).agg(F.collect_set("path").alias("paths"))
    windows = stored(_windows(texts.join(asked.hint("shuffle_hash"), "doc_id")), "windows")
    earliest = windows.groupBy("window").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).filter("first < last")
    late = windows.join(earliest, "window").filter("first < doc_id").groupBy("doc_id").agg(F.collect_set("window").alias("windows"))
    found = stored(known.join(late, "doc_id", "full"), "repeats").withColumnRenamed("doc_id", "_doc")
    read = docs.select(*(F.col(f"`{c}`") for c in dict.fromkeys([*columns, "doc_id", "text"])))
    read = read.join(found.hint("shuffle_hash"), F.col("doc_id").cast("long") == F.col("_doc"), "left")
    return _without(read, list(columns), with_text)


def document_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document repeats earlier ones, and a digest of what is left."""
    return remove_repeats(spark.read.parquet(f"{tables_dir}/documents.parquet"), with_text=False)
