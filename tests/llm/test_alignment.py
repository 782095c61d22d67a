"""Token alignment against both libraries on whole texts, byte by byte."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter
from itertools import accumulate, pairwise

import pytest

from ridemart.llm import alignment
from tests.llm.test_text import ODD, texts
from tests.llm.test_token_files import SIGNS


@pytest.fixture(scope="module")
def files():
    return [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in (alignment.BYTE_TOKENIZER, alignment.PIECE_MODEL)]


def expected(held, files):
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    a, b = Tokenizer.from_file(files[0]), SentencePieceProcessor(model_file=files[1])
    a.encode_special_tokens = True
    alphabet, found = alignment.byte_level_alphabet(), []
    for text in held:
        ids_a, ids_b = a.encode(f" {text or ''}").ids, b.encode(text or "")
        parts_a = [bytes(alphabet[c] for c in a.id_to_token(i)) for i in ids_a]
        parts_b = [bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode() for i in ids_b]
        if not text or b"".join(parts_a) != f" {text}".encode() or b"".join(parts_b) != f" {text}".encode():
            found.append(([], [], [], []))
            continue
        owner_a, owner_b = ([i for i, x in enumerate(parts) for _ in x] for parts in (parts_a, parts_b))
        links = [(ids_a[i], ids_b[j]) for i, j in dict.fromkeys(zip(owner_a, owner_b))]
        end_a, end_b = (list(accumulate(map(len, parts))) for parts in (parts_a, parts_b))
        cuts = [0, *sorted(set(end_a) & set(end_b))]
        groups = [([ids_a[i] for i, e in enumerate(end_a) if x < e <= y], [ids_b[i] for i, e in enumerate(end_b) if x < e <= y]) for x, y in pairwise(cuts)]
        found.append((ids_a, ids_b, groups, links))
    counts = Counter(link for x in found for link in x[3])
    most = Counter()
    for (_, piece), n in counts.items():
        most[piece] = max(most[piece], n)
    for ids_a, ids_b, groups, links in found:
        written = ";".join(f"{','.join(map(str, x))}|{','.join(map(str, y))}" for x, y in groups)
        best = sum(counts[link] == most[link[1]] for link in links)
        digest = hashlib.sha256(written.encode()).hexdigest() if ids_a else ""
        yield len(ids_a), len(ids_b), len(groups), len(links), best, sum(counts[link] for link in links), digest


def test_alignment_equals_both_libraries(spark, files):
    pick = random.Random(10)
    held = texts() + SIGNS + ["".join(pick.choice("ab' .,éß漢𒀀1(\n\t\r 　▁") for _ in range(pick.randint(1, 30))) for _ in range(1500)]
    held += ["".join(pick.choice(["the", "don't", "Über", " ", "  ", ". ", "\n\n", "12", "漢字", "  ", "\x00", "(a)"]) for _ in range(40)) for _ in range(500)]
    docs = spark.createDataFrame([(i, t, 0, "x") for i, t in enumerate(held)] + [(None, "no id", 0, "x")], "doc_id long, text string, chunk int, links string").repartition(4)
    got = alignment.align_tokens(docs, *files)
    assert got.columns == ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]
    rows = {r["doc_id"]: tuple(r)[1:] for r in got.collect()}
    want = dict(zip([*range(len(held)), None], expected([*held, "no id"], files)))
    assert len(rows) == len(want)
    wrong = {i: (held[i] if i is not None else "", rows[i], want[i]) for i in want if rows[i] != want[i]}
    assert not wrong, list(wrong.values())[:5]
    assert sum(r[0] > 0 for r in rows.values()) > 1000 and sum(held[i] is not None and r[0] == 0 for i, r in rows.items() if i is not None) > 100


def test_an_empty_table_and_odd_texts_alone(spark, files):
    schema = "doc_id long, text string"
    assert alignment.align_tokens(spark.createDataFrame([], schema), *files).count() == 0
    for text in (None, "", "▁", ODD[4]):
        row = alignment.align_tokens(spark.createDataFrame([(1, text)], schema), *files).first()
        assert tuple(row)[1:] == next(iter(expected([text], files)))
