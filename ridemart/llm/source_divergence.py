"""How much the vocabulary of a language differs between its sources.

Each task keeps its texts in one Arrow buffer and sorts pointers to the first letters of
all terms, as in a suffix array: multikey quicksort, eight bytes at a time, in the slices
that are still equal.  Runs of equal terms then give, for each source, how often a term
occurs and in how many documents.  Only these counts leave the task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ridemart.llm.stored import stored
from ridemart.llm.words import small_chunks, text_bytes

#: A language keeps the terms that so many of its documents hold.
LEAST_DOCS = 30
#: Added to every count.
SMOOTHING = 5
#: Shares count in so many parts.
WHOLE = 1_000_000_000
#: Most terms that are listed of a source.
TERMS = 50
#: Text whose terms are sorted at a time.
SHARD_BYTES = 8 << 20
#: Terms that are equal up to here are compared whole.
DEEP = 64
RESULT = "lang string, source string, part string, item string, value long"


def term_bounds(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First byte and end of each run of ASCII letters and non-ASCII characters; texts end at bounds."""
    low = data | 32
    held = np.concatenate(([False], ((low >= 97) & (low <= 122)) | (data >= 128), [False]))
    begins, ends = held[1:] & ~held[:-1], held[:-1] & ~held[1:]
    inner = bounds[(bounds > 0) & (bounds < len(data))]
    inner = inner[held[inner] & held[inner + 1]]  # two texts that touch without a gap
    begins[inner] = ends[inner] = True
    return np.flatnonzero(begins), np.flatnonzero(ends)


def sort_pointers(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The order of the terms data[start:end] by their bytes, and the number of each one's run of equal terms.

    Terms must not hold zero bytes.
    """
    padded = np.append(data, np.zeros(8, np.uint8))
    eight = np.ndarray(len(data) + 1, ">u8", padded, strides=(1,))  # the next eight bytes from each byte on
    mask = np.array([(1 << 64) - (1 << 8 * (8 - k)) for k in range(9)], np.uint64)

    def key(pointers: np.ndarray, depth: int) -> np.ndarray:
        left = np.clip(end[pointers] - start[pointers] - depth, 0, 8)
        return eight[np.minimum(start[pointers] + depth, len(data))].astype(np.uint64) & mask[left]

    order = np.arange(len(start))
    run = np.zeros(len(start), np.int64)  # named by its first place
    open_ = np.arange(len(start))
    for depth in range(0, DEEP, 8):
        if not len(open_):
            return order, np.cumsum(run == np.arange(len(run))) - 1
        keys = key(order[open_], depth)
        by = np.argsort(keys) if not depth else np.lexsort((keys, run[open_]))
        order[open_], keys = order[open_[by]], keys[by]
        new = np.append(True, (keys[1:] != keys[:-1]) | (run[open_[1:]] != run[open_[:-1]]))
        run[open_] = open_[np.flatnonzero(new)[np.cumsum(new) - 1]]
        # A slice goes on where several terms share it and some are longer.
        first = np.flatnonzero(new)
        longer = np.add.reduceat(end[order[open_]] - start[order[open_]] > depth + 8, first, dtype=np.int64)
        size = np.diff(np.append(first, len(open_)))
        open_ = open_[np.repeat((longer > 0) & (size > 1), size)]
    raw = data.tobytes()
    terms = {p: raw[start[p] : end[p]] for p in order[open_].tolist()}
    places = sorted(zip(run[open_].tolist(), order[open_].tolist()), key=lambda x: (x[0], terms[x[1]]))
    last = None
    for place, (slice_, pointer) in zip(open_.tolist(), places):
        if (slice_, terms[pointer]) != last:
            last, name = (slice_, terms[pointer]), place
        order[place], run[place] = pointer, name
    return order, np.cumsum(run == np.arange(len(run))) - 1


def count_terms(text: pa.Array, group: np.ndarray) -> tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]:
    """(term, group, n, docs) for each lower-cased (A-Z) term and group of rows that holds it."""
    data, bounds = text_bytes(text)
    data = np.where((data >= 65) & (data <= 90), data + np.uint8(32), data)
    start, end = term_bounds(data, bounds)
    order, run = sort_pointers(data, start, end)
    row = np.searchsorted(bounds, start[order], side="right") - 1
    held, n = np.unique(run * len(text) + row, return_counts=True)  # a term in a document
    key = held // max(len(text), 1) * (group.max(initial=0) + 1) + group[held % max(len(text), 1)]
    pairs, inverse = np.unique(key, return_inverse=True)
    found, of = np.divmod(pairs, group.max(initial=0) + 1)
    # Terms and the gaps between them, one after another, are one Arrow array over the same bytes.
    cuts = np.column_stack((start, end)).ravel()
    parts = pa.Array.from_buffers(pa.large_string(), max(len(cuts) - 1, 0), [None, pa.py_buffer(cuts.astype(np.int64)), pa.py_buffer(data)])
    chosen = order[np.searchsorted(run, found)]
    terms = parts.take(pa.array(2 * chosen)).cast(pa.string())
    return terms, of, np.bincount(inverse, n, len(pairs)).astype(np.int64), np.bincount(inverse, minlength=len(pairs))


def _counted(docs: DataFrame) -> DataFrame:
    """(lang, source, term, n, docs): rows of one key from each shard."""

    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in small_chunks(rows, "text", SHARD_BYTES):
            lang, source = (part.column(c).dictionary_encode() for c in ("lang", "source"))
            code = lang.indices.to_numpy() * np.int64(len(source.dictionary)) + source.indices.to_numpy()
            groups, group = np.unique(code, return_inverse=True)
            terms, of, n, held = count_terms(part.column("text"), group)
            names = (x.dictionary.take(pa.array(i[of])) for x, i in zip((lang, source), np.divmod(groups, len(source.dictionary))))
            yield pa.RecordBatch.from_arrays([*names, terms, pa.array(n), pa.array(held.astype(np.int64))], ["lang", "source", "term", "n", "docs"])

    return docs.mapInArrow(batches, "lang string, source string, term string, n long, docs long")


def shares(count: np.ndarray, total: np.ndarray | int) -> np.ndarray:
    """1 + floor(WHOLE * count / total), exact for totals up to 9 * 10**15; 1 where total is 0."""
    total = np.maximum(total, 1)
    out, rest = np.divmod(count, total)
    for _ in range(3):  # WHOLE is 1000**3, so that no product leaves 64 bits
        more, rest = np.divmod(rest * 1000, total)
        out = out * 1000 + more
    return 1 + out


def _compared(kept: DataFrame, sources: dict[str, tuple[list[str], np.ndarray, int]]) -> DataFrame:
    """RESULT: parts of the sums for each two sources, and terms that a source has more often than its language.

    sources: for each language the names of its sources, their totals and its number of terms.
    """

    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = {lang: np.zeros((len(names), len(names)), np.int64) for lang, (names, _, _) in sources.items()}
        place = {lang: {name: i for i, name in enumerate(names)} for lang, (names, _, _) in sources.items()}
        for part in rows:
            langs = part.column("lang").dictionary_encode()
            for code, lang in enumerate(langs.dictionary.to_pylist()):
                names, totals, terms = sources[lang]
                own = part.filter(pa.array(langs.indices.to_numpy() == code))
                uses = own.column("uses").flatten()
                row = np.repeat(np.arange(len(own)), own.column("uses").value_lengths().to_numpy())
                of = np.fromiter(map(place[lang].__getitem__, uses.field("source").to_pylist()), np.int64, len(uses))
                count = np.zeros((len(own), len(names)), np.int64)
                count[row, of] = uses.field("n").to_numpy()
                p = shares(count + SMOOTHING, totals + SMOOTHING * terms)
                for i in range(len(names)):
                    sums[lang][i] += np.abs(p - p[:, i : i + 1]).sum(axis=0)
                more = p - shares(count.sum(axis=1) + SMOOTHING, totals.sum() + SMOOTHING * terms)[:, None]
                row, of = np.nonzero((count > 0) & (more > 0))
                yield _rows(lang, np.array(names, object)[of], "term", own.column("term").take(pa.array(row)), more[row, of])
        for lang, (names, _, _) in sources.items():
            i, j = np.nonzero(sums[lang])
            yield _rows(lang, np.array(names, object)[i], "pair", pa.array(np.array(names, object)[j], pa.string()), sums[lang][i, j])

    return kept.mapInArrow(batches, RESULT)


def _rows(lang: str, source: np.ndarray, part: str, item: pa.Array, value: np.ndarray) -> pa.RecordBatch:
    columns = [pa.array([lang] * len(value), pa.string()), pa.array(source, pa.string()), pa.array([part] * len(value), pa.string()), item, pa.array(value)]
    return pa.RecordBatch.from_arrays(columns, ["lang", "source", "part", "item", "value"])


def source_divergence(docs: DataFrame) -> DataFrame:
    """lang, source, part, item, value and rank: what sets each source apart within its language.

    docs: text, lang and source; null reads as empty, and other columns are left out.  A
    language keeps the terms in LEAST_DOCS or more of its documents.  Each source gives
    each of them a share p of its own counts, smoothed, in parts of WHOLE.  Part `pair`:
    item is another source of the language, value the sum of |p - p of the item| over all
    terms.  Part `term`: item is a term that the source has, value how far p exceeds the
    share in the whole language, for the TERMS largest.  Ranks go by value from the
    largest, ties by item.

    Repeated rows count as documents of their own.  The names and totals of all sources
    go through the driver: the result has a row for each two of a language, so they are
    few beside it.
    """
    filled = docs.select(*(F.coalesce(c, F.lit("")).alias(c) for c in ("text", "lang", "source")))
    # A task sends one row for each term and source of a shard, so no key is large.
    counts = _counted(filled).repartition("lang", "term").groupBy("lang", "term", "source").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
    kept = counts.groupBy("lang", "term").agg(F.sum("docs").alias("docs"), F.collect_list(F.struct("source", "n")).alias("uses"))
    kept = stored(kept.filter(F.col("docs") >= LEAST_DOCS).drop("docs"), "terms")
    terms = {r["lang"]: r["n"] for r in kept.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    totals = kept.select("lang", F.inline("uses")).groupBy("lang", "source").agg(F.sum("n").alias("total"))
    groups = stored(filled.select("lang", "source").distinct().join(totals, ["lang", "source"], "left").fillna(0, "total"), "sources")
    sources = {}
    for lang, own in groups.toPandas().groupby("lang"):
        sources[lang] = (own["source"].tolist(), own["total"].to_numpy(np.int64), terms.get(lang, 0))
    found = stored(_compared(kept, sources), "compared")
    pairs = groups.select("lang", "source").join(groups.select("lang", F.col("source").alias("item")), "lang").filter("source <> item")
    sums = found.filter("part = 'pair'").groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
    pairs = pairs.join(sums, ["lang", "source", "item"], "left").select("lang", "source", F.lit("pair").alias("part"), "item", F.coalesce("value", F.lit(0)).alias("value"))
    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    return pairs.withColumn("rank", rank).union(found.filter("part = 'term'").withColumn("rank", rank).filter(F.col("rank") <= TERMS))


def document_source_divergence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What sets the sources of every language apart, over all documents."""
    return source_divergence(spark.read.parquet(f"{tables_dir}/documents.parquet"))
