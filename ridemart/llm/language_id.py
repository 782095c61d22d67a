"""Language identification by the nearest of several TF-IDF centroids per language.

Texts are vectors of hashed letter trigrams, weighted by how few training documents hold
each trigram.  A bounded sample of labelled documents is clustered for each language; a
text takes the language of the centroid with the largest cosine.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ridemart.llm.stored import stored
from ridemart.llm.words import small_chunks, text_bytes

FEATURES = 4096
#: Most labelled documents of a language that centroids are fitted on.
SAMPLE_PER_LANGUAGE = 500
CENTROIDS = 4
#: Below this share of the least similarity that a centroid's own documents have, a text is far from all.
FAR = 0.5
UNKNOWN = "und"
ROWS = 512


def trigram_counts(column: pa.Array) -> np.ndarray:
    """How often each text, between two blanks, holds each hashed trigram; digits, signs and blanks all read as a blank."""
    data, bounds = text_bytes(column)
    low = data | 32
    letters = np.where(((low >= 97) & (low <= 122)) | (data >= 128), np.where(data < 128, low, data), 32)
    row = np.repeat(np.arange(len(column)), np.diff(bounds))
    at = np.arange(len(data)) + row  # where each text's trigrams begin, the first with the blank before it
    held = np.full(len(data) + len(column) + 2, 32, np.uint32)
    held[at + 1] = letters
    code = held[:-2] | held[1:-1] << 8 | held[2:] << 16
    keep = (code & 0xFFFF)[at] != 0x2020
    code = (code * np.uint32(0x9E3779B1)) >> np.uint32(20)
    counts = np.bincount((row * FEATURES)[keep] + code[at[keep]], minlength=len(column) * FEATURES)
    return counts.reshape(len(column), FEATURES)


def has_letter(column: pa.Array) -> np.ndarray:
    """Whether each text holds a letter of any script."""
    return np.array([t is not None and (any(c.isalpha() for c in t[:64]) or any(map(str.isalpha, t))) for t in column.to_pylist()], bool)


def weighted(counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    """Unit TF-IDF vectors; a text without trigrams stays zero."""
    vectors = np.log1p(counts).astype(np.float32) * idf
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-12)


def _parts(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in small_chunks(rows, "text"):
        for lo in range(0, len(part), ROWS):
            yield part.slice(lo, ROWS)


def _document_frequencies(docs: DataFrame) -> tuple[int, np.ndarray]:
    """Number of documents, and how many of them hold each feature."""

    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, held = 0, np.zeros(FEATURES, np.int64)
        for part in _parts(rows):
            n += len(part)
            held += (trigram_counts(part.column("text")) > 0).sum(axis=0)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(-1, FEATURES)), pa.array(np.append(n, held))], ["feature", "n"])

    total = docs.select("text").mapInArrow(batches, "feature long, n long").groupBy("feature").agg(F.sum("n").alias("n")).toPandas()
    found = np.zeros(FEATURES + 1, np.int64)
    found[total["feature"] + 1] = total["n"]
    return int(found[0]), found[1:]


def cluster(vectors: np.ndarray, k: int = CENTROIDS, rounds: int = 10) -> tuple[np.ndarray, np.ndarray]:
    """Up to k unit centroids by cosine k-means from the farthest points, and the least similarity in each."""
    chosen = [vectors.mean(axis=0)]
    for _ in range(min(k, len(vectors)) - 1):
        chosen.append(vectors[np.argmin((vectors @ np.stack(chosen).T).max(axis=1))])
    centroids = np.stack(chosen)
    for _ in range(rounds):
        centroids = centroids / np.maximum(np.linalg.norm(centroids, axis=1, keepdims=True), 1e-12)
        own = (vectors @ centroids.T).argmax(axis=1)
        centroids = np.stack([vectors[own == c].mean(axis=0) if (own == c).any() else centroids[c] for c in range(len(centroids))])
    centroids = centroids / np.maximum(np.linalg.norm(centroids, axis=1, keepdims=True), 1e-12)
    near = vectors @ centroids.T
    own = near.argmax(axis=1)
    used = np.unique(own)
    return centroids[used], np.array([near[own == c, c].min() for c in used])


class LanguageModel:
    """Centroids of each language; without training documents every text is unknown."""

    def __init__(self, idf: np.ndarray, centroids: pd.DataFrame):
        centroids = centroids.sort_values(["lang", "place"])
        self.idf, self.languages, self.least = idf, centroids["lang"].tolist(), centroids["least"].to_numpy(np.float64)
        self.centroids = np.frombuffer(b"".join(centroids["centroid"]), np.float32).reshape(-1, FEATURES)

    def predict(self, column: pa.Array) -> tuple[list[str], np.ndarray, np.ndarray]:
        """Language, cosine and whether the text is far from every centroid."""
        known = has_letter(column)
        if not self.languages:
            return [UNKNOWN] * len(column), np.zeros(len(column)), known
        near = weighted(trigram_counts(column), self.idf) @ self.centroids.T
        best = near.argmax(axis=1)
        score = np.where(known, np.clip(near.max(axis=1), 0, 1), 0.0).astype(np.float64)
        return [self.languages[b] if k else UNKNOWN for b, k in zip(best.tolist(), known.tolist())], score, score < FAR * self.least[best]


def sample_ids(labelled: DataFrame, most: int = SAMPLE_PER_LANGUAGE) -> DataFrame:
    """doc_id of at most `most` documents of each language, the same in every run.

    Documents whose hash lies below a threshold are taken, which is set so that hardly more
    than enough remain; only these are ranked.
    """
    sizes = labelled.groupBy("lang").agg(F.count("*").alias("n")).withColumnRenamed("lang", "_lang")
    place = F.shiftrightunsigned(F.xxhash64("doc_id"), 11) / F.lit(float(1 << 53))
    enough = most + 6 * most**0.5 + 6
    near = labelled.select("doc_id", "lang").join(stored(sizes, "languages"), F.col("lang") == F.col("_lang")).filter(place * F.col("n") <= enough)
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id"))
    return near.withColumn("_place", rank).filter(F.col("_place") <= most).select("doc_id").distinct()


def fit(labelled: DataFrame) -> LanguageModel:
    """A model from doc_id, text and lang; rows without text or lang are left out.

    Trigram statistics cover all rows.  Centroids are fitted on at most
    SAMPLE_PER_LANGUAGE documents of each language, chosen by a hash of doc_id, and each
    language in a task of its own.  Repeated rows count as documents of their own; rows
    without a doc_id are in the statistics alone.  An empty table gives a model that
    knows no language.
    """
    labelled = labelled.filter("text IS NOT NULL AND lang IS NOT NULL").select("doc_id", "text", "lang")
    n, held = _document_frequencies(labelled)
    idf = np.log((1 + n) / (1 + held)).astype(np.float32) + 1
    chosen = stored(sample_ids(labelled), "sample")

    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in _parts(rows):
            counts = [x.astype(np.int32).tobytes() for x in trigram_counts(part.column("text"))]
            yield pa.RecordBatch.from_arrays([part.column("lang"), pa.array(counts, pa.binary())], ["lang", "counts"])

    sample = labelled.join(F.broadcast(chosen), "doc_id", "left_semi").select("lang", "text").mapInArrow(batches, "lang string, counts binary")

    def centroids(rows: pd.DataFrame) -> pd.DataFrame:
        counts = np.stack([np.frombuffer(x, np.int32) for x in sorted(rows["counts"])])
        found, least = cluster(weighted(counts, idf))
        return pd.DataFrame({"lang": rows["lang"].iloc[0], "place": range(len(found)), "centroid": [x.astype(np.float32).tobytes() for x in found], "least": least})

    return LanguageModel(idf, sample.groupBy("lang").applyInPandas(centroids, "lang string, place int, centroid binary, least double").toPandas())


def identify(docs: DataFrame, model: LanguageModel, columns: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The named columns of docs, lang_pred, score (the cosine) and far_from_all.

    A text that is null or has no letter is `und` with score 0.  Every text is read whole
    and by itself, so its result does not depend on other rows.
    """

    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in _parts(rows):
            language, score, far = model.predict(part.column("text"))
            yield pa.RecordBatch.from_arrays([*(part.column(c) for c in columns), pa.array(language, pa.string()), pa.array(score), pa.array(far)], [*columns, "lang_pred", "score", "far_from_all"])

    kept = "".join(f"`{c}` {docs.schema[c].dataType.simpleString()}, " for c in columns)
    return docs.select(*columns, "text").mapInArrow(batches, f"{kept}lang_pred string, score double, far_from_all boolean")


def held_out(name: str = "doc_id") -> Column:
    """A fixed quarter of the documents, by a checksum of their id."""
    return F.coalesce(F.crc32(F.col(name).cast("string")) % 4 == 2, F.lit(False))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, by a model that never saw the held-out quarter."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").withColumn("held_out", held_out())
    return identify(docs, fit(docs.filter("NOT held_out")), ("doc_id", "held_out"))
