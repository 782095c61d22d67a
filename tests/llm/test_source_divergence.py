"""Divergence of sources against a plain count in exact integers, on small made-up documents."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np

from ridemart.llm import source_divergence as sd

TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")


def expected(rows):
    held, docs, groups = defaultdict(Counter), Counter(), set()
    for text, lang, source in rows:
        text, lang, source = text or "", lang or "", source or ""
        terms = TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text))
        groups.add((lang, source))
        held[lang, source].update(terms)
        docs.update((lang, t) for t in set(terms))
    out = set()
    for lang in {g[0] for g in groups}:
        kept = [t for (of, t), n in docs.items() if of == lang and n >= sd.LEAST_DOCS]
        own = sorted(s for of, s in groups if of == lang)

        def shares(counts):
            total = sum(counts[t] for t in kept)
            return {t: 1 + 10**9 * (counts[t] + 5) // (total + 5 * len(kept)) for t in kept}

        p = {s: shares(held[lang, s]) for s in own}
        q = shares(sum((held[lang, s] for s in own), Counter()))
        for s in own:
            parts = {
                "pair": [(-sum(abs(p[s][t] - p[o][t]) for t in kept), o) for o in own if o != s],
                "term": [(q[t] - p[s][t], t) for t in kept if held[lang, s][t] and p[s][t] > q[t]],
            }
            for part, found in parts.items():
                found = sorted(found, key=lambda x: (x[0], x[1].encode()))[: None if part == "pair" else sd.TERMS]
                out |= {(lang, s, part, item, -value, k + 1) for k, (value, item) in enumerate(found)}
    return out


def test_divergence_equals_a_plain_count(spark):
    pick = random.Random(8)
    words = ["".join(pick.choice("abcdéß漢") for _ in range(pick.choice([1, 2, 3, 9, 20]))) for _ in range(150)] + ["y" * 70 + "a", "y" * 70 + "b", "y" * 64]
    rows = [(None, None, None), ("", "en", "silent"), ("rare", "xx", "a"), ("rare", "xx", "b"), ("The THE the", "en", None)]
    for i in range(400):
        skew = pick.choice([0, 60])
        text = "".join(pick.choice(words[skew : skew + 93]) + pick.choice([" ", ", ", "1", "_", "\n", "'"]) for _ in range(pick.randint(0, 60)))
        rows.append((text.title() if i % 3 else text, pick.choice(["en", "en", "de", None]), pick.choice(["a", "b", "É", None])))
    rows += rows[5:45]
    docs = spark.createDataFrame([(*r, 1, "x") for r in rows], "text string, lang string, source string, n long, term string").repartition(5)
    got = sd.source_divergence(docs)
    assert got.columns == ["lang", "source", "part", "item", "value", "rank"]
    assert {tuple(r) for r in got.collect()} == expected(rows)
    assert len({r[:2] for r in expected(rows) if r[2] == "term"}) > 5
    assert sd.source_divergence(docs.limit(0)).count() == 0


def test_pointers_are_sorted_by_their_bytes():
    pick = random.Random(9)
    terms = [bytes(pick.choice(b"ab\xff") for _ in range(pick.choice([1, 3, 8, 9, 16, 17]))) for _ in range(500)]
    terms += [b"c" * n for n in (7, 8, 9, 63, 64, 65, 200, 200, 64)] + [b"c" * 90 + x for x in (b"a", b"b", b"a")]
    pick.shuffle(terms)
    end = np.cumsum([len(t) for t in terms])
    order, run = sd.sort_pointers(np.frombuffer(b"".join(terms), np.uint8), end - [len(t) for t in terms], end)
    assert [terms[i] for i in order] == sorted(terms)
    assert run.tolist() == [sorted(set(terms)).index(t) for t in sorted(terms)]


def test_shares_are_exact():
    for count, total in ((5, 5), (5, 10**15), (10**15 - 3, 10**15), (123_456_789_012_345, 987_654_321_098_765)):
        assert sd.shares(np.array([count]), total)[0] == 1 + 10**9 * count // total
