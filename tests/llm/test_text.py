"""Operators on whole texts against brute-force versions, on small made-up documents."""

from __future__ import annotations

import collections
import hashlib
import os
import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest

from ridemart.llm import jaccard_join, language_id, mixing, packing, quality, repeats, token_counts

WORD = re.compile(r"[^\x20\x09-\x0D]+")
DOCUMENT = "doc_id long, text string, lang string, source string, n_chars long, kept int"
ODD = ["", None, " ", "\n\n a", "a\r\nb;\r", " " * 37, "▁ a▁  b", "<s></s> <|endoftext|>", "aaaa" * 900, "漢字 é é", "\x00 x", "one two three", "a\x0bb\x0cc", "DON'T'S 12x3", "x" + " " * 2500]


def tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def texts(seed: int = 1) -> list[str | None]:
    """Random texts, near copies of them, passages that several share, and odd ones."""
    pick = random.Random(seed)
    vocabulary = ["".join(pick.choice("aeiounrstéß") for _ in range(pick.randint(1, 9))) for _ in range(400)]
    made = [[pick.choice(vocabulary) for _ in range(pick.randint(1, 300))] for _ in range(40)]
    passage = [pick.choice(vocabulary) for _ in range(70)]
    for words in made[:12]:
        at = pick.randrange(len(words))
        words[at:at] = passage[pick.randint(0, 9) : pick.randint(55, 70)]
    for words in made[5:25]:
        copy = list(words)
        for _ in range(len(copy) // pick.choice([40, 60, 90, 400])):
            copy[pick.randrange(len(copy))] = "Edited"
        made.append(copy)
    return [" ".join(w).replace("é ", "é\n") for w in made] + [" ".join(made[3])] * 4 + ["loop " * 200] * 2 + ODD


@pytest.fixture(scope="module")
def documents(spark):
    held = texts()
    order = random.Random(2).sample(range(len(held)), len(held))
    rows = [(7 * i, t, ("en", None)[i % 9 == 0], (None, "a", "b", "é")[i % 4], 0, 1) for i, t in zip(order, held)]
    return spark.createDataFrame(rows, DOCUMENT).repartition(5).cache()


@pytest.fixture(scope="module")
def plain(documents):
    return {r["doc_id"]: r["text"] or "" for r in documents.collect()}


@pytest.fixture
def empty(spark):
    return spark.createDataFrame([], DOCUMENT)


def test_token_counts_equal_the_library(documents, plain, empty):
    from sentencepiece import SentencePieceProcessor

    model = tokenizer(token_counts.MODEL)
    library = SentencePieceProcessor(model_file=model)
    got = {r["doc_id"]: (r["n_bytes"], r["n_tokens"]) for r in token_counts.count_tokens(documents, model).collect()}
    assert got == {i: (len(t.encode()), len(library.encode(t))) for i, t in plain.items()}
    assert token_counts.count_tokens(empty, model).count() == 0


def test_random_strings_merge_like_the_library():
    from sentencepiece import SentencePieceProcessor

    model = tokenizer(token_counts.MODEL)
    library, counter, pick = SentencePieceProcessor(model_file=model), token_counts.TokenCounter(model), random.Random(3)
    made = ["".join(pick.choice("ab  \n\r▁é漢{;}\tthe<=-_0") for _ in range(pick.randint(1, 60))) for _ in range(800)]
    made += ["".join(pick.choice("aeithnosr -=") for _ in range(pick.randint(1500, 2600))) for _ in range(20)]
    assert counter.count(pa.array(made)).tolist() == [len(library.encode(t)) for t in made]


def test_quality_counts(documents, plain, empty):
    def expected(text):
        words, lines = WORD.findall(text), [x for x in text.split("\n") if WORD.search(x)]
        windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
        often = collections.Counter(windows)
        covered = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(3)}
        return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered)

    rows = quality.quality_rules(documents, tokenizer(quality.MODEL)).collect()
    assert {r["doc_id"]: tuple(r[2:7]) for r in rows} == {i: expected(t) for i, t in plain.items()}
    assert all(not r["kept"] for r in rows if r["base_failed"])
    assert quality.keep_good(documents, tokenizer(quality.MODEL)).columns == documents.columns
    assert quality.quality_rules(empty, tokenizer(quality.MODEL)).count() == 0


def test_near_duplicates_equal_all_pairs(documents, plain, empty):
    sets = {}
    for i, text in plain.items():
        words = WORD.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text))
        sets[i] = {tuple(words[j : j + 5]) for j in range(max(1, len(words) - 4))} if words else set()
    group = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    group[a] = min(group[a], group[b])
    assert len(set(group.values())) < len(group) - 10
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in jaccard_join.near_duplicates(documents).collect()}
    want = {i: (len(s), group[i]) for i, s in sets.items()}
    assert got == want
    # Classes of more than two sets then have a typical one, and several blocks.
    for block in (1, 2):
        assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in jaccard_join.near_duplicates(documents, block).collect()} == want
    assert jaccard_join.near_duplicates(empty).count() == 0


def test_repeats_equal_all_windows(documents, plain, empty):
    first, expected = {}, {}
    words = {i: WORD.findall(t) for i, t in plain.items()}
    for i in sorted(words):
        for j in range(len(words[i]) - 49):
            first.setdefault(tuple(words[i][j : j + 50]), i)
    for i, held in words.items():
        gone = {j + k for j in range(len(held) - 49) if first[tuple(held[j : j + 50])] < i for k in range(50)}
        left = " ".join(w for j, w in enumerate(held) if j not in gone)
        expected[i] = (len(held), len(gone), hashlib.sha256(left.encode()).hexdigest())
    rows = repeats.remove_repeats(documents).collect()
    assert {r["doc_id"]: tuple(r[1:4]) for r in rows} == expected
    assert any(n for _, n, _ in expected.values())
    for r in rows:
        assert hashlib.sha256(" ".join(WORD.findall(r["text"] or "")).encode()).hexdigest() == r["kept_sha256"]
    assert repeats.remove_repeats(empty).count() == 0


def test_packing_is_a_round_trip(documents, plain, empty):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(tokenizer(packing.TOKENIZER))
    rows = packing.pack(packing.tokenized_pieces(documents, tokenizer(packing.TOKENIZER), 256), 256).toPandas()
    for i, text in plain.items():
        ids = np.array(library.encode(text, add_special_tokens=False).ids + [1], "<u4")
        own = rows[rows["doc_id"] == i].sort_values("piece")
        assert own["length"].sum() == len(ids) and (own["start"] == own["piece"] * 256).all()
        assert own["ids_crc32"].tolist() == [zlib.crc32(ids[k : k + 256].tobytes()) for k in range(0, len(ids), 256)]
    rows = rows.sort_values(["sequence_id", "offset"])
    by_sequence = rows.groupby("sequence_id")["length"]
    assert (rows["offset"] == by_sequence.cumsum() - rows["length"]).all() and by_sequence.sum().max() <= 256
    assert by_sequence.ngroups <= packing.least_sequences(rows["length"].to_numpy(), 256) + 1
    # Many partitions that exchange their open sequences still place every piece once.
    pieces = packing.tokenized_pieces(documents, tokenizer(packing.TOKENIZER), 256)
    spread = packing.pack(pieces, 256, 40).toPandas().sort_values(["sequence_id", "offset"])
    used = spread.groupby("sequence_id")["length"]
    assert (spread["offset"] == used.cumsum() - spread["length"]).all() and used.sum().max() <= 256
    assert sorted(zip(spread["doc_id"], spread["piece"])) == sorted(zip(rows["doc_id"], rows["piece"]))
    assert used.ngroups <= 1.03 * packing.least_sequences(rows["length"].to_numpy(), 256) + 1
    assert packing.pack(packing.tokenized_pieces(empty, tokenizer(packing.TOKENIZER))).count() == 0


def plain_targets(sizes):
    """Share 150 % of all words by weights 5, 2, 1, ..., with at most twice its size for a source."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(order)}
    left, open_, out = 1.5 * sum(sizes.values()), set(order), {}
    while open_:
        level = left / sum(weight[s] for s in open_)
        full = {s for s in open_ if weight[s] * level > 2 * sizes[s]}
        for s in full or open_:
            out[s] = 2 * sizes[s] if full else weight[s] * level
        left -= sum(2 * sizes[s] for s in full)
        open_ = open_ - full if full else set()
    return out


@pytest.mark.parametrize("sizes", [(10, 10, 10), (1, 500, 3, 0), (100, 1, 1, 900, 2, 40, 7), (0, 0)])
def test_targets_equal_a_plain_loop(spark, sizes):
    rows = [(None if i == 1 else f"s{i}", n) for i, n in enumerate(sizes)]
    got = {r["source"]: r["target"] for r in mixing.source_targets(spark.createDataFrame(rows, "source string, size long")).collect()}
    assert got == pytest.approx(plain_targets(dict(rows)))


def test_mix_meets_targets(documents, plain, empty):
    sized = documents.withColumn("size", mixing.word_count("text"))
    rows = mixing.mix(sized).toPandas()
    assert rows["size"].tolist() == [len(WORD.findall(plain[i])) for i in rows["doc_id"]]
    assert (rows["taken"] <= 2 * rows["size"]).all()
    by_source = rows.groupby("source", dropna=False).agg(taken=("taken", "sum"), target=("target", "first"), size=("size", "sum"))
    assert ((by_source["taken"] - by_source["target"]).abs() <= 1).all()
    assert abs(by_source["target"].sum() - 1.5 * by_source["size"].sum()) < 1e-3
    sizes = {None if s != s else s: n for s, n in zip(by_source.index, by_source["size"])}
    targets = {None if s != s else s: t for s, t in zip(by_source.index, by_source["target"])}
    assert targets == pytest.approx(plain_targets(sizes))
    for again in (mixing.mix(sized.repartition(3)), mixing.mix(sized, range_rows=2)):
        assert again.toPandas().set_index("doc_id")["taken"].to_dict() == rows.set_index("doc_id")["taken"].to_dict()
    assert mixing.mix(empty.withColumn("size", mixing.word_count("text"))).count() == 0


def test_language_of_held_out_texts(spark, empty):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    truth = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "lang")
    tested = language_id.document_languages(spark, tables).filter("held_out").join(truth, "doc_id").toPandas()
    assert (tested["lang"] == tested["lang_pred"]).mean() > 0.98
    blank = spark.createDataFrame([(1, None), (2, "12 — !"), (3, "é")], "doc_id long, text string")
    unknown = language_id.identify(blank, language_id.fit(empty)).collect()
    assert [(r["lang_pred"], r["score"]) for r in unknown] == [("und", 0.0)] * 3


def test_trigrams_of_a_text_do_not_depend_on_others(documents):
    held = pa.array([*texts(), "a", "", None, "ab", "x y"])
    together = language_id.trigram_counts(held)
    for i in range(len(held)):
        assert (language_id.trigram_counts(held.slice(i, 1))[0] == together[i]).all()

    def codes(text):
        padded = f" {text} ".encode()
        return {(int.from_bytes(padded[k : k + 3], "little") * 0x9E3779B1 & 0xFFFFFFFF) >> 20 for k in range(len(text))}

    assert set(np.flatnonzero(together[-2])) == codes("ab") and set(np.flatnonzero(together[-5])) == codes("a")


def test_the_language_sample_is_bounded_and_repeatable(spark):
    rows = spark.range(20_000).selectExpr("id AS doc_id", "'t' AS text", "IF(id % 100 = 0, 'rare', 'often') AS lang")
    one, two = ({r[0] for r in language_id.sample_ids(x, 150).collect()} for x in (rows, rows.repartition(7)))
    assert one == two and len(one) == 300 and sum(i % 100 == 0 for i in one) == 150


def measured(spark, rows):
    """Made-up measures of sound texts, from language, tokens, entropy and words_hash."""
    same = {"base_failed": False, "script": "latin", "chars_per_token": 3.0, "byte_share": 0.0}
    return spark.createDataFrame([same | {"n_words": r[1] // 2} | dict(zip(("lang", "n_tokens", "token_entropy", "words_hash"), r)) for r in rows])


def test_copies_do_not_move_the_medians(spark):
    rows = [("en", 256, 4.0, i) for i in range(40)] + [("en", 256, 4.5, 99)] * 60
    assert quality.judge(measured(spark, rows)).filter("kept").count() == 100


def test_rare_lengths_and_languages_are_held_to_the_entropy_of_others(spark):
    rows = [("en", 2**k, 3.5 + k / 10, 100 * k + i) for k in (8, 9, 10) for i in range(30)]
    good, junk = [("en", 2**13, 4.6, 1), ("de", 2**9, 4.4, 2), ("en", 2**7, 4.2, 3)], [("en", 2**14, 3.9, 4), ("fr", 2**9, 3.7, 5)]
    kept = quality.judge(measured(spark, rows + good + junk)).filter("kept")
    assert {tuple(r) for r in kept.select("lang", "n_tokens", "token_entropy").collect()} == {r[:3] for r in rows + good}


def test_every_language_has_centroids(spark):
    pick = random.Random(4)
    words = {f"l{i}": ["".join(pick.choices("abcdefghijklmnopqrstuvwxyz", k=6)) for _ in range(8)] for i in range(230)}
    rows = [(3 * i + k, " ".join(pick.choices(held, k=40)), lang) for i, (lang, held) in enumerate(words.items()) for k in range(2)]
    labelled = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language_id.fit(labelled)
    assert set(model.languages) == set(words)
    assert model.predict(pa.array([text for _, text, _ in rows]))[0] == [lang for _, _, lang in rows]
