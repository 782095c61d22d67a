"""Token files against the tokenizer library, on small made-up documents."""

from __future__ import annotations

import os
import random
import zlib

import numpy as np
import pyarrow as pa
from pyarrow import orc

from ridemart.llm import token_files
from tests.llm.test_text import ODD, texts

#: Made-up strings on which cuts between letters and signs could go wrong.
SIGNS = ["it's 'tis (the)end. a'b ''s x'S", "<|endoftext|> a<|endoftext|>b. <|ENDOFTEXT|>", "İstanbul. é.É ×a÷b ŉ.n", "é. áb", "1a2b.3,c", "漢字.abc", " x.　y"]


def tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], token_files.TOKENIZER)


def library_ids(held: list[str | None]) -> list[list[int]]:
    from tokenizers import Tokenizer

    return [x.ids for x in Tokenizer.from_file(tokenizer()).encode_batch([t or "" for t in held], add_special_tokens=False)]


def test_ids_equal_the_library():
    pick = random.Random(6)
    held = texts() + SIGNS + ["".join(pick.choice("aB' .|<>é×1\n") for _ in range(pick.randint(1, 40))) for _ in range(3000)]
    ids, bounds = token_files.TokenEncoder(tokenizer()).encode(pa.array(held))
    assert [ids[a:b].tolist() for a, b in zip(bounds, bounds[1:])] == library_ids(held)


def test_files_hold_all_documents_in_order(spark, tmp_path):
    held = ODD + SIGNS + texts()
    numbers = random.Random(7).sample(range(-50, 900), len(held))
    rows = [(i, t, 0, "x") for i, t in zip(numbers, held)] + [(numbers[0], "again", 0, "x"), (None, "no id", 0, "x"), (None, None, 0, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, file int, tokens string").repartition(4)
    path = f"{tmp_path}/ids"
    token_files.write_token_files(docs, tokenizer(), path)
    got = token_files.read_token_files(spark, path).toPandas().sort_values("start")
    assert got["doc_id"].fillna(-100).is_monotonic_increasing and len(got) == len(rows)
    assert (got["start"] == got["n_tokens"].cumsum() - got["n_tokens"]).all()
    want = sorted((-100 if r[0] is None else r[0], [*ids, 1]) for r, ids in zip(rows, library_ids([r[1] for r in rows])))
    assert sorted((int(i), list(t)) for i, t in zip(got["doc_id"].fillna(-100), got["tokens"])) == want
    sums = {(r["start"], r["n_tokens"], r["ids_crc32"]) for r in token_files.digests(token_files.read_token_files(spark, path)).collect()}
    assert sums == {(s, len(t), zlib.crc32(np.array(t, "<u4").tobytes())) for s, t in zip(got["start"], got["tokens"])}


def test_an_empty_table_gives_no_documents(spark, tmp_path):
    token_files.write_token_files(spark.createDataFrame([], "doc_id long, text string"), tokenizer(), f"{tmp_path}/none")
    assert token_files.digests(token_files.read_token_files(spark, f"{tmp_path}/none")).count() == 0


def test_single_documents_are_found_by_the_index(spark, tmp_path):
    docs = spark.range(0, 40_000, 2).selectExpr("id AS doc_id", "concat('text number ', id) AS text").coalesce(1)
    path = f"{tmp_path}/many"
    token_files.write_token_files(docs, tokenizer(), path)
    assert all(orc.ORCFile(f"{path}/{x}").nstripes for x in os.listdir(path) if x.endswith(".orc"))

    def rows_read(doc_ids: list[int]) -> tuple[int, int]:
        read = spark.read.orc(path).filter(f"doc_id IN ({', '.join(map(str, doc_ids))})")
        found = len(read.collect())
        plan = read._jdf.queryExecution().executedPlan().collectLeaves().head()
        return found, plan.metrics().apply("numOutputRows").value()

    found, read = rows_read([20_000, 20_002])
    assert found == 2 and 2 <= read <= 2 * token_files.INDEX_ROWS
    assert rows_read([20_001]) == (0, 0)  # within an entry's range: only the Bloom filter rules it out
    again = token_files.read_token_files(spark, path, [20_000]).collect()
    assert [r["doc_id"] for r in again] == [20_000] and again[0]["start"] > 40_000
