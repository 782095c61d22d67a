"""Quality rules: repetition counts, and how well a public tokenizer fits the text.

A tokenizer meets running text of one language with much the same number of
characters per token, share of byte-fallback tokens and token entropy.  Symbol
noise, tables, encoded data and loops of one phrase stand out from that.  What is
normal is measured over all distinct texts, for each language and length of text, and
a text outside the band around it is rejected.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ridemart.llm.stored import stored
from ridemart.llm.word_cache import WordCache, gather, latest, release
from ridemart.llm.words import BYTE_BASE, WORD_BASE, Words, mix, range_hash, small_chunks, sums_by_row

MODEL = "piece_bpe_32k.model"
SYMBOLS = b"#*$%&|<>"

SCRIPTS = ("latin", "greek", "cyrillic", "cjk", "other")
#: Bands around the median of a language (or script, where the language is unknown).
CHARS_PER_TOKEN = (0.8, 1.6)
MOST_TOKENS_PER_WORD = 1.3
MORE_BYTE_TOKENS = 0.1
#: Entropy grows with length, so it is compared with texts of about as many tokens.
LEAST_ENTROPY = 0.93
#: With fewer distinct texts, a median may well be that of junk.
LEAST_TEXTS = 20

MEASURES = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, base_failed boolean, "
    "script string, n_tokens long, chars_per_token double, byte_share double, token_entropy double"
)
MEASURE_NAMES = [x.split()[0] for x in MEASURES.split(", ")]
#: Hash of a text's words, by which copies are known.
WORDS_HASH = "words_hash"


def _script_of_bytes(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Number in SCRIPTS of each text's most frequent script, from the UTF-8 lead bytes of its letters."""
    kinds = (
        ((data | 32) >= 97) & ((data | 32) <= 122) | (data >= 0xC3) & (data <= 0xC9),
        (data == 0xCE) | (data == 0xCF),
        (data >= 0xD0) & (data <= 0xD3),
        (data >= 0xE3) & (data <= 0xED),
        (data >= 0xD4) & (data <= 0xE2) | (data >= 0xEE),
    )
    return np.argmax([sums_by_row(k, bounds) for k in kinds], axis=0)


def repeated_lines(words: Words) -> np.ndarray:
    """Per text, the lines (split at \\n) that hold a word and equal an earlier line."""
    data, bounds = words.data, words.bounds
    if not len(words):
        return np.zeros(len(words.count), np.int64)
    edge = np.zeros(len(data) + 1, bool)
    edge[1:] = data == 10
    edge[bounds[:-1]] = True
    start = np.flatnonzero(edge[: len(data)])
    end = np.append(start[1:], len(data))
    row = np.searchsorted(bounds, start, side="right") - 1
    end = end - (data[end - 1] == 10)
    full = np.searchsorted(words.start, end) > np.searchsorted(words.start, start)
    start, end, row = start[full], end[full], row[full]
    key = mix(range_hash(data.astype(np.uint64) + np.uint64(1), start, end, BYTE_BASE))
    _, first = np.unique(mix(key + row.astype(np.uint64)), return_index=True)
    later = np.ones(len(row), np.int64)
    later[first] = 0
    return np.bincount(row, later, len(words.count)).astype(np.int64)


def repeated_words(words: Words, n: int = 3) -> np.ndarray:
    """Per text, the words in windows of n words that the text holds twice or more."""
    at = np.flatnonzero(words.has_ngram(n))
    key = mix(words.ngrams(n)[at] + words.row[at].astype(np.uint64))
    _, inverse, counts = np.unique(key, return_inverse=True, return_counts=True)
    at = at[counts[inverse] > 1]
    covered = np.zeros(len(words), bool)
    for k in range(n):
        covered[at + k] = True
    return sums_by_row(covered, words.first)


class Fertility:
    """Token statistics of texts, each distinct word encoded once."""

    def __init__(self, model_file: str):
        from sentencepiece import SentencePieceProcessor

        self.model = SentencePieceProcessor(model_file=model_file)
        self.is_byte = np.array([self.model.is_byte(i) for i in range(self.model.get_piece_size())])
        self.cache = WordCache()

    def measure(self, words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Per text: tokens, byte-fallback tokens, and the entropy of its tokens in nats."""
        raw = words.data.tobytes()

        def encode(at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            ids = self.model.encode([raw[a:b].decode() for a, b in zip(words.start[at].tolist(), words.end[at].tolist())], num_threads=1)
            return np.fromiter(map(len, ids), np.int64, len(ids)), np.fromiter((i for x in ids for i in x), np.int32)

        first, size, values = self.cache.lookup(words.hash, encode)
        ids = gather(first, size, values)
        n_tokens = sums_by_row(size, words.first)
        bounds = np.append(0, np.cumsum(n_tokens))
        n_bytes = sums_by_row(self.is_byte[ids], bounds)
        row = np.repeat(np.arange(len(n_tokens)), n_tokens)
        held, counts = np.unique(row * len(self.is_byte) + ids, return_counts=True)
        total = np.maximum(n_tokens, 1)
        p = np.bincount(held // len(self.is_byte), counts * np.log(counts), len(n_tokens))
        return n_tokens, n_bytes, np.log(total) - p / total


def measure_batch(text: pa.Array, model_file: str) -> list[pa.Array]:
    """The columns of MEASURES and WORDS_HASH for a column of texts."""
    words = Words(text)
    data = words.data
    inside = np.append(0, np.cumsum((data & 0xC0) != 0x80))
    chars = sums_by_row(inside[words.end] - inside[words.start], words.first)
    symbols = sums_by_row(np.isin(data, np.frombuffer(SYMBOLS, np.uint8)), words.bounds)
    repeats = repeated_words(words)
    failed = (words.count < 50) | (100 * repeats > 50 * words.count)
    n_tokens, n_bytes, entropy = latest(Fertility, model_file).measure(words)
    total = np.maximum(n_tokens, 1)
    script = _script_of_bytes(data, words.bounds)
    return [
        *(pa.array(x.astype(np.int64)) for x in (words.count, chars, symbols, repeated_lines(words), repeats)),
        pa.array(failed),
        pa.array(np.array(SCRIPTS, object)[script], pa.string()),
        pa.array(n_tokens.astype(np.int64)),
        pa.array(chars / total),
        pa.array(n_bytes / total),
        pa.array(entropy),
        pa.array(mix(range_hash(words.hash, words.first[:-1], words.first[1:], WORD_BASE)).view(np.int64)),
    ]


def measure(docs: DataFrame, model_file: str, columns: list[str]) -> DataFrame:
    """The named columns of docs with the MEASURES and WORDS_HASH of each row's whole text."""
    names = [*MEASURE_NAMES, WORDS_HASH]
    if clash := {x.lower() for x in columns} & set(names):
        raise ValueError(f"columns {sorted(clash)} are names of measures")

    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in small_chunks(rows, "text"):
            measured = measure_batch(part.column("text"), model_file)
            yield pa.RecordBatch.from_arrays([*(part.column(c) for c in columns), *measured], [*columns, *names])
        release()

    read = docs.select(*(F.col(f"`{c}`") for c in dict.fromkeys([*columns, "text"])))
    kept = ", ".join(f"`{c}` {docs.schema[c].dataType.simpleString()}" for c in columns)
    return read.mapInArrow(batches, f"{kept}, {MEASURES}, {WORDS_HASH} long")


def entropy_growth(by_length: DataFrame) -> np.ndarray:
    """For each i, how much more entropy texts of 2**i tokens have than the shortest, within a language.

    by_length: _language, _length, _texts and _entropy, the median.  Beyond the longest
    lengths that can be compared, entropy counts as level.
    """
    longer = Window.partitionBy("_language").orderBy("_length")
    steps = by_length.select(
        "_length",
        F.least("_texts", F.lead("_texts").over(longer)).alias("texts"),
        ((F.lead("_entropy").over(longer) - F.col("_entropy")) / (F.lead("_length").over(longer) - F.col("_length"))).alias("step"),
    ).filter("step IS NOT NULL")
    many = (F.col("texts") >= LEAST_TEXTS).alias("many")
    found = steps.groupBy("_length", many).agg((F.sum(F.col("step") * F.col("texts")) / F.sum("texts")).alias("step")).orderBy("_length").collect()
    found = [r for r in found if r["many"]] or found
    if not found:
        return np.zeros(64)
    step = np.interp(np.arange(63), [r["_length"] for r in found], [max(r["step"], 0.0) for r in found], right=0.0)
    return np.append(0.0, np.cumsum(step))


def judge(measured: DataFrame) -> DataFrame:
    """measured with the column kept: no base rule failed and every measure in its language's band.

    measured is read twice, so it should be a stored table.  It needs the column lang.
    Copies of a text count once for the medians, however many there are.  Where fewer than
    LEAST_TEXTS texts of a language are about as long, the entropy to expect comes from its
    other lengths, then from its script and from all texts, moved by the usual growth.
    """
    language = F.coalesce(F.col("lang"), F.col("script"))
    length = F.round(F.log2(F.greatest(F.col("n_tokens"), F.lit(1)))).cast("int")
    sound = measured.filter(~F.col("base_failed")).withColumns({"_language": language, "_length": length})
    compared = ("script", "n_words", "n_tokens", "chars_per_token", "byte_share", "token_entropy")
    sound = sound.groupBy("_language", "_length", WORDS_HASH).agg(*(F.min(x).alias(x) for x in compared))
    per_word = F.col("n_tokens") / F.col("n_words")
    median = F.percentile_approx
    sound = stored(sound, "distinct-texts")
    by_length = stored(sound.groupBy("_language", "_length").agg(F.count("*").alias("_texts"), median("token_entropy", 0.5).alias("_entropy")), "entropies")
    growth = F.array(*map(F.lit, entropy_growth(by_length).tolist()))

    def level(entropy: str) -> Column:
        return F.col(entropy) - growth[F.col("_length")]

    enough = F.count("*") >= LEAST_TEXTS
    by_language = sound.groupBy("_language").agg(
        median("chars_per_token", 0.5).alias("_chars"),
        median("byte_share", 0.5).alias("_bytes"),
        median(per_word, 0.5).alias("_fertility"),
        F.mode("script", True).alias("_script"),
        F.when(enough, median(level("token_entropy"), 0.5)).alias("_of_language"),
    )
    by_script = sound.rollup("script").agg(enough.alias("enough"), median(level("token_entropy"), 0.5).alias("level")).collect()
    of_all = next((r["level"] for r in by_script if r["script"] is None), None)
    of_script = F.lit(of_all)
    for r in by_script:
        if r["script"] is not None and r["enough"]:
            of_script = F.when(F.col("_script") == r["script"], r["level"]).otherwise(of_script)
    # Where a length has few texts, the nearest shorter one of the language counts, then a longer one.
    full = F.when(F.col("_texts") >= LEAST_TEXTS, level("_entropy"))
    lengths = Window.partitionBy("_language").orderBy("_length")
    shorter = F.last(full, True).over(lengths.rowsBetween(Window.unboundedPreceding, 0))
    longer = F.first(full, True).over(lengths.rowsBetween(0, Window.unboundedFollowing))
    near = by_length.select("_language", "_length", F.coalesce(shorter, longer).alias("_near"))
    expected = F.coalesce("_near", "_of_language", of_script) + growth[F.col("_length")]
    medians = near.join(by_language, "_language").select("_language", "_length", "_chars", "_bytes", "_fertility", expected.alias("_entropy"))
    # Spark knows the size of a stored table, and so moves the documents only if there are very many languages.
    medians = stored(medians, "medians")
    joined = measured.withColumns({"_language": language, "_length": length}).join(medians, ["_language", "_length"], "left")
    kept = (
        ~F.col("base_failed")
        & F.col("chars_per_token").between(CHARS_PER_TOKEN[0] * F.col("_chars"), CHARS_PER_TOKEN[1] * F.col("_chars"))
        & (per_word <= MOST_TOKENS_PER_WORD * F.col("_fertility"))
        & (F.col("byte_share") <= F.col("_bytes") + MORE_BYTE_TOKENS)
        & (F.col("token_entropy") >= LEAST_ENTROPY * F.col("_entropy"))
    )
    return joined.withColumn("kept", F.coalesce(kept, F.lit(False))).select(*(c for c in measured.columns if c != WORDS_HASH), "kept")


def quality_rules(docs: DataFrame, model_file: str, columns: tuple[str, ...] = ("doc_id", "lang")) -> DataFrame:
    """The named columns of each row, the MEASURES of its whole text, and the verdict kept.

    docs: needs text and lang; columns must name lang.  base_failed: under 50 words, or
    over half of the words in repeated three-word windows.  kept: not base_failed, and
    characters per token, tokens per word, byte-fallback share and token entropy lie in
    the bands around the medians of the text's language; where lang is null, of its
    script.  A null or empty text has zero counts and is not kept.  Repeated rows are
    judged alike.
    """
    return judge(stored(measure(docs, model_file, list(columns)), "quality"))


def keep_good(docs: DataFrame, model_file: str) -> DataFrame:
    """The rows of docs, with all their columns, that quality_rules keeps."""
    others = [c for c in docs.columns if c not in ("text", "lang")]
    rows = docs.select("text", "lang", F.struct(F.lit(0).alias("_"), *(F.col(f"`{c}`") for c in others)).alias("_others"))
    kept = quality_rules(rows, model_file, ("text", "lang", "_others")).filter("kept")
    return kept.select(*(c if c in ("text", "lang") else F.col(f"_others.`{c}`") for c in docs.columns))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Verdict of every document, the counts behind the base rules first, then lang and the tokenizer's measures."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    rules = quality_rules(docs, os.path.join(os.environ["TOKENIZER_DIR"], MODEL))
    base = MEASURE_NAMES.index("base_failed") + 1
    return rules.select("doc_id", *MEASURE_NAMES[:base], "kept", "lang", *MEASURE_NAMES[base:])
