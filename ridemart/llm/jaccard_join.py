"""Near-duplicate documents: an exact Jaccard join on word shingles.

A document can only have a partner if it shares most of its shingles.  That is tested on
the prefix of a global token order first, over all documents, and on all shingles of what
is left.  Under each of several further orders, all of which begin with the rarest
shingles, partners must then share a prefix token; documents stay together only where
every order puts them together.  Inside these classes shingle sets are compared exactly: a
large class with its most typical document first, then only what that leaves apart.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ridemart.llm.components import connected_components
from ridemart.llm.stored import stored
from ridemart.llm.words import Words, mix, range_hash, small_chunks, sums_by_row, WORD_BASE

SHINGLE_WORDS = 5
PERCENT = 80
#: Share of all shingles that the first order's prefix holds.
PREFIX = 0.25
#: Orders after the first; each sorts the shingles by another hash.
ORDERS = (1, 2)
#: Sets that one task compares with each other, or with as many others.
BLOCK = 512
#: Tokens in at most so many of a task's sets are counted pair by pair.
FEW_USES = 24
#: Pairs counted at a time, which bounds a task's memory.
COUNTED_AT_ONCE = 1 << 20
SET = "n_shingles long, set_a long, set_b long"


class Shingles:
    """The distinct shingles of each text; below SHINGLE_WORDS words, the whole sequence is one."""

    def __init__(self, column: pa.Array, size: int = SHINGLE_WORDS):
        words = Words(column, lower_ascii=True)
        at = np.flatnonzero(words.has_ngram(size))
        hashes, row = words.ngrams(size)[at], words.row[at]
        short = np.flatnonzero((words.count > 0) & (words.count < size))
        if len(short):
            whole = mix(range_hash(words.hash, words.first[short], words.first[short + 1], WORD_BASE) + words.count[short].astype(np.uint64))
            hashes, row = np.append(hashes, whole), np.append(row, short)
        _, first = np.unique(mix(hashes) + row.astype(np.uint64) * np.uint64(WORD_BASE), return_index=True)
        first = first[np.argsort(row[first], kind="stable")]
        self.hash, self.row = hashes[first], row[first]
        self.first = np.searchsorted(self.row, np.arange(len(words.count) + 1))

    def sets(self) -> list[pa.Array]:
        """The columns of SET: size, and two sums that equal sets share."""
        keys = (mix(self.hash + np.uint64(k)).view(np.int64) for k in (1, 2))
        return [pa.array(np.diff(self.first)), *(pa.array(sums_by_row(k, self.first)) for k in keys)]


def _all_sets(docs: DataFrame) -> DataFrame:
    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in small_chunks(rows, "text"):
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), *Shingles(part.column("text")).sets()], ["doc_id", "n_shingles", "set_a", "set_b"])

    return docs.mapInArrow(batches, f"doc_id long, {SET}")


def _prefix_tokens(docs: DataFrame) -> DataFrame:
    """(token, owner) for every shingle whose hash lies in the first PREFIX of all hashes."""

    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in small_chunks(rows, "text"):
            shingles = Shingles(part.column("text"))
            held = shingles.hash < np.uint64(int(PREFIX * 2**64))
            yield pa.RecordBatch.from_arrays([pa.array(shingles.hash[held].view(np.int64)), part.column("doc_id").take(pa.array(shingles.row[held]))], ["token", "owner"])

    return docs.mapInArrow(batches, "token long, owner long")


def _all_tokens(docs: DataFrame) -> DataFrame:
    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in small_chunks(rows, "text"):
            shingles = Shingles(part.column("text"))
            tokens = pa.ListArray.from_arrays(pa.array(shingles.first, pa.int32()), pa.array(shingles.hash.view(np.int64)))
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), tokens], ["doc_id", "tokens"])

    return docs.mapInArrow(batches, "doc_id long, tokens array<long>")


def _own_tokens(tokens: DataFrame) -> DataFrame:
    """(owner, own): how many tokens no other document has.  A partner lacks all of them."""
    uses = tokens.groupBy("token").agg(F.min("owner").alias("owner"), F.max("owner").alias("last"))
    return uses.filter("owner = last").groupBy("owner").agg(F.count("*").alias("own"))


def _may_have_partner() -> Column:
    return 100 * (F.col("n_shingles") - F.coalesce("own", F.lit(0))) >= PERCENT * F.col("n_shingles")


def _prefixes(held: DataFrame) -> DataFrame:
    """(doc_id, token, shared, in_1, in_2, ...): the tokens in each document's prefix under some order.

    Every order sorts shingles by how many documents have them, rarest first, and equally
    rare ones by another hash.  Shingles of one document come first and link nothing, so
    they only count.  shared: how many other documents have a shingle of this one, on average.
    """
    # No document has a token twice, so none is a large part of the rows.
    rows = held.select("doc_id", "n_shingles", F.explode("tokens").alias("token")).repartition("token")
    counted = rows.join(rows.groupBy("token").agg(F.count("*").alias("uses")).filter("uses > 1"), "token")
    own = Window.partitionBy("doc_id")
    length = F.col("n_shingles") - F.ceil(F.col("n_shingles") * PERCENT / 100) + 1
    spare = length - (F.col("n_shingles") - F.count("*").over(own))
    placed = counted.withColumns({"spare": spare, "shared": F.sum("uses").over(own) / F.col("n_shingles")})
    inside = [F.row_number().over(own.orderBy("uses", F.xxhash64("token", F.lit(order)))) <= F.col("spare") for order in ORDERS]
    placed = placed.withColumns({f"in_{order}": x for order, x in zip(ORDERS, inside)})
    return placed.filter(" OR ".join(f"in_{order}" for order in ORDERS)).select("doc_id", "token", "shared", *(f"in_{order}" for order in ORDERS))


def _refined(classes: DataFrame, tokens: DataFrame) -> DataFrame:
    """(doc_id, class): classes split so that only documents connected by shared tokens stay together."""
    tokens = tokens.join(classes, "doc_id")
    first = tokens.groupBy("class", "token").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).filter("first < last")
    # A document connects the first owners of its tokens.  Linked to the smallest of them, those repeat
    # between documents, and so leave fewer distinct links than document and owner would.
    owners = tokens.join(first, ["class", "token"]).groupBy("doc_id").agg(F.min("first").alias("least"), F.collect_set("first").alias("owners"))
    links = owners.select("least", F.explode(F.array_union("owners", F.array("doc_id"))).alias("other"))
    return connected_components(links).toDF("doc_id", "class")


def shared_counts(tokens: np.ndarray, row: np.ndarray, n: int) -> np.ndarray:
    """How many tokens each two of n sets share; row names the set of each token."""
    order = np.argsort(tokens, kind="stable")
    tokens, row = tokens[order], row[order]
    first = np.flatnonzero(np.append(True, tokens[1:] != tokens[:-1]))
    uses = np.diff(np.append(first, len(tokens)))
    counts = np.zeros(n * n, np.int64)
    for k in range(2, FEW_USES + 1):  # tokens of few sets: count their pairs
        at = first[uses == k]
        step = COUNTED_AT_ONCE // k**2
        for lo in range(0, len(at), step):
            sets = row[at[lo : lo + step, None] + np.arange(k)]
            counts += np.bincount((sets[:, :, None] * n + sets[:, None, :]).ravel(), minlength=n * n)
    counts = counts.reshape(n, n)
    at = np.flatnonzero(uses > FEW_USES)
    for lo in range(0, len(at), 4096):  # tokens of many sets: multiply their indicator matrix
        part = at[lo : lo + 4096]
        has = np.zeros((n, len(part)), np.float32)
        has[row[np.concatenate([np.arange(first[t], first[t] + uses[t]) for t in part])], np.repeat(np.arange(len(part)), uses[part])] = 1
        counts += (has @ has.T).astype(np.int64)
    return counts


def linked_sets(ids: np.ndarray, lists: list[np.ndarray], split: int) -> np.ndarray:
    """For each set the smallest id that it reaches by links among the given sets.

    split: where above 0, links inside lists[:split] and inside lists[split:] are left out.
    """
    size = np.array([len(x) for x in lists])
    common = shared_counts(np.concatenate(lists), np.repeat(np.arange(len(lists)), size), len(lists))
    linked = 100 * common >= PERCENT * (size[:, None] + size - common)
    if split:
        linked[:split, :split] = False
        linked[split:, split:] = False
    np.fill_diagonal(linked, True)
    label = ids.copy()
    while True:
        lower = np.where(linked, label, np.iinfo(np.int64).max).min(axis=1)
        if (lower == label).all():
            return label
        label = lower


def _near_typical(held: DataFrame, block: int) -> DataFrame:
    """(class, doc_id, typical, near): each document of a large class, and whether it links to the typical one."""
    typical = held.groupBy("class").agg(F.count("*").alias("n"), F.max_by("doc_id", F.struct("shared", "doc_id")).alias("typical")).filter(F.col("n") > block)
    typical = typical.join(held.select(F.col("doc_id").alias("typical"), F.col("tokens").alias("others")), "typical").select("class", "typical", "others")
    both = F.size(F.array_intersect("tokens", "others"))
    near = 100 * both >= PERCENT * (F.size("tokens") + F.size("others") - both)
    return held.join(typical, "class").select("class", "doc_id", "typical", near.alias("near"))


def _dealt(classes: DataFrame, near: DataFrame, block: int) -> DataFrame:
    """(class, doc_id, block, pair): documents once for each pair of blocks that has links to look for.

    Documents near the typical one are in one component already, so their blocks only meet
    those of the others, and these also each other.
    """
    is_near = F.coalesce("near", F.lit(False))
    known = classes.select("class", "doc_id").join(near.select("doc_id", "near"), "doc_id", "left").withColumn("near", is_near)
    sizes = known.groupBy("class").agg(*(F.ceil(F.count_if(x) / block).cast("int").alias(n) for n, x in (("first", F.col("near")), ("rest", ~F.col("near")))), F.count("*").alias("n"))
    sizes = sizes.filter("rest > 0 AND n > 1").drop("n")
    hashed = F.xxhash64("doc_id")
    own = F.when(F.col("near"), F.pmod(hashed, "first")).otherwise(F.col("first") + F.pmod(hashed, "rest")).cast("int")
    begin = F.when(F.col("near"), F.col("first")).otherwise(0)
    others = F.transform(F.sequence(begin, F.col("first") + F.col("rest") - 1), lambda j: F.struct(F.least("block", j).alias("i"), F.greatest("block", j).alias("j")))
    return known.join(sizes, "class").withColumn("block", own).select("class", "doc_id", "block", F.explode(others).alias("pair"))


def _links(held: DataFrame, block: int) -> DataFrame:
    """Links (doc_id, other) that connect what exact comparison connects in each class."""
    near = stored(_near_typical(held, block), "near-typical")
    dealt = _dealt(held, near, block).join(held.select("doc_id", "tokens"), "doc_id").repartition("class", "pair")

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("block", kind="stable")
        ids = rows["doc_id"].to_numpy()
        label = linked_sets(ids, list(rows["tokens"]), int((rows["block"] == rows["block"].iloc[0]).sum()) % len(rows))
        return pd.DataFrame({"doc_id": ids, "other": label})[label != ids]

    return dealt.groupBy("class", "pair").applyInPandas(compare, "doc_id long, other long").union(near.filter("near").select("doc_id", "typical"))


def near_duplicates(docs: DataFrame, block: int = BLOCK) -> DataFrame:
    """doc_id, n_shingles and component_id of each row of docs (doc_id long, text).

    Texts link when their sets of lower-cased (A-Z) five-word shingles have a Jaccard
    similarity of 0.8 or more; component_id is the smallest doc_id reachable by links.
    Null and empty texts have no shingles and link with nothing.  Equal sets are compared
    once, so copies cost nothing; repeated rows are kept and share a component.  The
    shingles of one text must fit into a task's memory.  block: sets that one task
    compares with each other.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    sets = stored(_all_sets(docs), "sets")
    names = ["n_shingles", "set_a", "set_b"]
    distinct = stored(sets.filter("n_shingles > 0").groupBy(names).agg(F.min("doc_id").alias("first")), "distinct")

    def with_partner(found: DataFrame, tokens: DataFrame) -> DataFrame:
        kept = found.join(_own_tokens(tokens), F.col("doc_id") == F.col("owner"), "left").filter(_may_have_partner())
        return stored(kept.select("doc_id", "n_shingles"), "left")

    left = with_partner(distinct.select(F.col("first").alias("doc_id"), "n_shingles"), _prefix_tokens(docs))
    texts = docs.join(left.select("doc_id").hint("shuffle_hash"), "doc_id", "left_semi").dropDuplicates(["doc_id"])
    held = stored(_all_tokens(texts), "held")
    left = with_partner(left, held.select(F.explode("tokens").alias("token"), F.col("doc_id").alias("owner")))
    held = stored(held.join(left, "doc_id"), "held")
    tokens = stored(_prefixes(held), "prefixes")
    classes = tokens.groupBy("doc_id").agg(F.max("shared").alias("shared"), F.lit(0).alias("class"))
    shared = classes.select("doc_id", "shared")
    for order in ORDERS:
        classes = _refined(classes.select("doc_id", "class"), tokens.filter(f"in_{order}").select("doc_id", "token"))
    held = stored(held.join(classes, "doc_id").join(shared, "doc_id").select("class", "doc_id", "shared", "tokens"), "classes")
    found = connected_components(_links(held, block)).toDF("first", "component")
    owner = distinct.join(found, "first", "left").select(*names, F.coalesce("component", "first").alias("component"))
    return sets.join(owner, names, "left").select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))


def keep_first(docs: DataFrame) -> DataFrame:
    """docs without the documents that have a near-duplicate group with a smaller doc_id, and without repeated rows."""
    later = near_duplicates(docs).filter("component_id < doc_id").select("doc_id").distinct()
    return docs.join(later.hint("shuffle_hash"), "doc_id", "left_anti").dropDuplicates(["doc_id", "text"])


def document_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return near_duplicates(spark.read.parquet(f"{tables_dir}/documents.parquet"))
