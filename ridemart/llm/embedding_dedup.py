"""Near-duplicate vectors by cosine, found through binary codes of randomly rotated vectors.

The signs of a vector in rotated coordinates are its code.  Stored beside the code is how
well it matches the vector; dividing by that makes the product of a code and another
vector an unbiased estimate of the cosine, with a known spread.  Candidates share all bits
of one of several keys, of which there are enough to miss one linked pair in a thousand.
They are compared by their codes and a coarse copy of a byte per coordinate.  The vectors
themselves only travel where the confidence interval of some pair reaches the threshold.

Equal vectors are merged first and weigh as many as they are.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridemart.llm.blocks import block_pairs
from ridemart.llm.components import connected_components
from ridemart.llm.stored import stored

COSINE = 0.95
#: Vectors that share a key by chance, on average; more vectors get longer keys.
BUCKET = 256
MISSED = 0.001
BLOCK = 512
#: Rotations whose signs make a vector's code.
TURNS = 2
#: Half the confidence interval, in standard deviations of an estimate.
SPREAD = 5.0
MOST_BITS = 40


@lru_cache(maxsize=64)
def rotation(dims: int, seed: int) -> np.ndarray:
    """A random rotation, the same in every process."""
    q, r = np.linalg.qr(np.random.default_rng([dims, seed]).standard_normal((dims, dims)))
    return q * np.sign(np.diag(r))


def key_plan(n: int, cosine: float = COSINE) -> tuple[int, int]:
    """Bits of a key and number of tables for n vectors."""
    bits = min(MOST_BITS, max(1, int(math.log2(max(n, 1) / BUCKET)) if n > BUCKET else 1))
    agree = (1 - math.acos(cosine) / math.pi) ** bits
    return bits, math.ceil(math.log(MISSED) / math.log(1 - agree))


def table_keys(unit: np.ndarray, bits: int, tables: int) -> np.ndarray:
    """One key per vector and table: the signs of `bits` rotated coordinates, and the dimension."""
    dims = unit.shape[1]
    turns = -(-bits * tables // dims)
    signs = np.hstack([unit @ rotation(dims, TURNS + t) for t in range(turns)])[:, : bits * tables] > 0
    return signs.reshape(len(unit), tables, bits) @ (1 << np.arange(bits)) + (dims << MOST_BITS)


def encoded(unit: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Code, correction factor, coarse copy, its scale and its distance from the vector, for unit vectors."""
    dims = unit.shape[1]
    turned = np.hstack([unit @ rotation(dims, t) for t in range(TURNS)])
    factor = np.abs(turned).sum(axis=1) / math.sqrt(dims) / TURNS
    scale = np.abs(unit).max(axis=1) / 127
    coarse = np.round(unit / scale[:, None]).astype(np.int8)
    return np.packbits(turned > 0, axis=1), factor, coarse, scale, np.linalg.norm(unit - coarse * scale[:, None], axis=1)


def undecided(left: tuple[np.ndarray, ...], right: tuple[np.ndarray, ...], cosine: float = COSINE) -> np.ndarray:
    """Whether the cosine of each two vectors of two sets may reach `cosine`, from what encoded() gives."""
    _, _, coarse, scale, slack = left
    code, factor, *_ = right
    dims = coarse.shape[1]
    signs = np.unpackbits(code, axis=1, count=TURNS * dims).astype(np.float32) * 2 - 1
    query = coarse * scale[:, None]
    turned = np.hstack([query @ rotation(dims, t) for t in range(TURNS)]).astype(np.float32)
    estimate = turned @ signs.T / (math.sqrt(dims) * TURNS * factor)
    spread = np.sqrt(np.maximum(1 - factor**2, 0) / (TURNS * max(dims - 1, 1)))
    return estimate + (SPREAD * spread + slack[:, None]) / factor + 1e-5 >= cosine


def _keyed(vectors: DataFrame, bits: int, tables: int) -> DataFrame:
    """vectors that have a direction, with their keys, what encoded() gives, and the unit vector."""
    kept = ["vec_id", "weight", "same_a", "same_b"]
    names = [*kept, "keys", "code", "factor", "coarse", "scale", "slack", "unit"]

    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in rows:
            lists = part.column("embedding")
            size = lists.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
            flat = lists.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
            first = np.cumsum(size) - size
            for dims in np.unique(size[size > 0]).tolist():
                at = np.flatnonzero(size == dims)
                unit = flat[first[at][:, None] + np.arange(dims)]
                top = np.abs(unit).max(axis=1)
                good = np.isfinite(top) & (top > 0)
                at, unit = at[good], unit[good] / top[good][:, None]
                unit /= np.linalg.norm(unit, axis=1)[:, None]
                code, factor, coarse, scale, slack = encoded(unit)
                keys, units = (pa.ListArray.from_arrays(pa.array(np.arange(len(at) + 1) * v.shape[1], pa.int32()), pa.array(v.ravel())) for v in (table_keys(unit, bits, tables), unit))
                packed = [pa.array([x.tobytes() for x in v], pa.binary()) for v in (code, coarse)]
                made = [keys, packed[0], pa.array(factor), packed[1], pa.array(scale), pa.array(slack), units]
                yield pa.RecordBatch.from_arrays([*(part.column(c).take(pa.array(at)) for c in kept), *made], names)

    schema = "vec_id long, weight long, same_a long, same_b long, keys array<long>, code binary, factor double, coarse binary, scale double, slack double, unit array<double>"
    return vectors.mapInArrow(batches, schema)


PAIR = ["table", "key", "i", "j"]


def _sides(rows: pd.DataFrame) -> tuple[pd.DataFrame, int]:
    """rows sorted by block, and the number in the first of two blocks, or 0 where there is one."""
    rows = rows.sort_values(["block", "vec_id"])
    return rows, int((rows["block"] == rows["i"]).sum()) if rows["i"].iloc[0] < rows["j"].iloc[0] else 0


def _open(rows: pd.DataFrame) -> pd.DataFrame:
    """The vectors of a pair of blocks that may link to some other one in it."""
    rows, split = _sides(rows)
    packed = [np.stack([np.frombuffer(x, kind) for x in rows[c]]) for c, kind in (("code", np.uint8), ("coarse", np.int8))]
    held = packed[0], rows["factor"].to_numpy(), packed[1], rows["scale"].to_numpy(), rows["slack"].to_numpy()
    near = undecided(tuple(x[: split or None] for x in held), tuple(x[split:] for x in held))
    if not split:
        np.fill_diagonal(near, False)
    asked = near.any(axis=1) | near.any(axis=0) if not split else np.append(near.any(axis=1), near.any(axis=0))
    return rows[asked][[*PAIR, "block", "vec_id"]]


def _compare(rows: pd.DataFrame) -> pd.DataFrame:
    """Links of each vector in a pair of blocks, and the smallest vector it reaches there."""
    rows, split = _sides(rows)
    ids, weight, keys, unit = rows["vec_id"].to_numpy(), rows["weight"].to_numpy(), np.stack(rows["keys"].to_list()), np.stack(rows["unit"].to_list())
    i, j = np.nonzero(unit[: split or None] @ unit[split:].T >= COSINE)
    j = j + split
    i, j = i[i < j], j[i < j]
    table = int(rows["table"].iloc[0])
    new = ~(keys[i, :table] == keys[j, :table]).any(axis=1)  # else an earlier table has the pair
    i, j = i[new], j[new]
    links = np.bincount(i, weight[j], len(ids)) + np.bincount(j, weight[i], len(ids))
    label = ids.copy()
    while True:
        before = label.copy()
        np.minimum.at(label, i, before[j])
        np.minimum.at(label, j, before[i])
        if (label == before).all():
            break
    return pd.DataFrame({"vec_id": ids, "n_links": links.astype(np.int64), "other": label})[links > 0]


def near_duplicate_vectors(vectors: DataFrame, block: int = BLOCK) -> DataFrame:
    """vec_id, n_links, component_id and kept (vec_id = component_id) of each row.

    vectors: vec_id (long) and embedding, an array of numbers; other columns are left out.
    Two vectors link when their cosine is 0.95 or more.  Null, empty and zero vectors, and
    those with a null or non-finite component, link with nothing, as do vectors of
    different lengths.  Rows of one vec_id are one vector, the largest of them, and each
    gets its result; rows without vec_id link with nothing.  block: vectors that one task
    compares with each other.
    """
    vectors = vectors.select(F.col("vec_id").cast("long"), "embedding")
    one = vectors.filter("vec_id IS NOT NULL").groupBy("vec_id").agg(F.max("embedding").alias("embedding"))
    one = stored(one.withColumns({"same_a": F.xxhash64("embedding"), "same_b": F.xxhash64(F.lit(1), "embedding")}), "vectors")
    same = ["same_a", "same_b"]
    merged = one.groupBy(same).agg(F.min("vec_id").alias("vec_id"), F.count("*").alias("weight"), F.first("embedding").alias("embedding"))
    keyed = stored(_keyed(merged, *key_plan(one.count())), "codes")
    places = keyed.select("vec_id", F.posexplode("keys").alias("table", "key"))
    dealt = block_pairs(places, ["table", "key"], "vec_id", block).select("vec_id", "table", "key", "block", "pair.i", "pair.j")
    codes = dealt.join(keyed.select("vec_id", "code", "factor", "coarse", "scale", "slack"), "vec_id").repartition(*PAIR)
    asked = stored(codes.groupBy(*PAIR).applyInPandas(_open, "table int, key long, i int, j int, block int, vec_id long"), "undecided")
    full = asked.join(keyed.select("vec_id", "weight", "keys", "unit"), "vec_id").repartition(*PAIR)
    links = stored(full.groupBy(*PAIR).applyInPandas(_compare, "vec_id long, n_links long, other long"), "pairs")
    counts = links.groupBy("vec_id").agg(F.sum("n_links").alias("others"))
    found = connected_components(links.select("vec_id", "other")).toDF("vec_id", "component")
    groups = keyed.select("vec_id", "weight", *same).join(counts, "vec_id", "left").join(found, "vec_id", "left")
    n_links = F.col("weight") - 1 + F.coalesce("others", F.lit(0))
    groups = groups.select(*same, n_links.alias("n_links"), F.coalesce("component", "vec_id").alias("component_id"))
    results = one.select("vec_id", *same).join(groups, same).drop(*same)
    component = F.coalesce("component_id", "vec_id")
    joined = vectors.select("vec_id").join(results, "vec_id", "left")
    return joined.select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"), F.coalesce(component == F.col("vec_id"), F.lit(True)).alias("kept"))


def embedding_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links and near-duplicate group of every embedding."""
    return near_duplicate_vectors(spark.read.parquet(f"{tables_dir}/embeddings.parquet"))
