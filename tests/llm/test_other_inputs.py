"""Pages, chats, vectors and the whole pipeline, on small made-up inputs."""

from __future__ import annotations

import math
import os
import time

import numpy as np

import corpus_pipeline
from ridemart.llm import chat, embedding_dedup, html_text
from ridemart.llm.html_text import main_text
from ridemart.llm.stored import stored


def test_main_text():
    story = "<p>First &amp; long   paragraph of the story, with <b>bold</b>&nbsp;words.<p>Short.</p><ul><li>An item<li>Another</ul>"
    around = "<nav><a>Menu</a></nav><header>Site</header><div class='ad'>Buy!</div>{}<div id='comments'><p>A long reader comment, which is not part of the story.</p></div><footer>(c)</footer>"
    want = "Title\nFirst & long paragraph of the story, with bold words.\nShort.\nAn item\nAnother"
    for body in (f"<article><h1>Title</h1>{story}</article>", f"<div><h1>Title</h1>{story}</div>"):
        page = f"<html><head><title>T</title><script>a='</p>'</script></head><body>{around.format(body)}</body></html>"
        assert main_text(page) == want
    assert main_text(f"<article><h1>Title</h1>{story}") == want
    assert [main_text(x) for x in (None, "", "<nav>Menu</nav>", "<p", "plain")][:3] == ["", "", ""]


def test_text_beside_the_largest_element_belongs_to_it():
    first, second = ["A long sentence of the story, one of many. " * n for n in (15, 5)]
    menu = "<div>" + "".join(f"<li><a href='/{i}'>Page {i}</a></li>" for i in range(12)) + "</div>"
    page = f"<body>{menu}<div><div>The title</div><div><p>{first}</p></div><div><p>{second}</p></div></div></body>"
    assert main_text(page) == f"The title\n{first.strip()}\n{second.strip()}"


def test_names_of_wrappers_do_not_hide_the_text():
    story = "A long sentence of the story, one of many. " * 9
    want, said = story.strip(), "<div id='comments'><article class='comment'><p>" + "A long comment by a reader. " * 40 + "</p></article></div>"
    for name in ("widget Blog", "elementor-widget-container", "content-sidebar-wrap", "post comments-open"):
        for inner in ("<article><p>{}</p></article>", "<main><p>{}</p></main>", "<div><p>{}</p></div>"):
            assert main_text(f"<body><div class='{name}'>{inner.format(story)}</div><div class='sidebar'>About us</div></body>") == want
    assert main_text(f"<main>{f'<div class="elementor-widget"><p>{story}</p></div>' * 3}</main>") == "\n".join([want] * 3)
    for tag in ("article", "div"):
        assert main_text(f"<body><{tag}><p>{story}</p></{tag}>{said}</body>") == want


def test_deep_pages_take_time_in_proportion():
    for piece in ("<div>x", "<div class='sidebar'>x", "<b><hr>x", "<div></section>x"):
        began = time.process_time()
        assert main_text(piece * 50_000)
        assert time.process_time() - began < 15  # nested lists of elements would take minutes


def test_pages_of_a_table(spark):
    page = "<article><p>Some text &eacute;</p></article>"
    rows = [(1, "u", page, "x", 5), (1, "u", page, "x", 5), (2, None, None, "y", 6), (3, "v", "", "z", 7), (None, "w", "<p>" + "long " * 50_000, "", 0)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, text string, n_chars int")
    got = html_text.extract_text(pages)
    assert got.columns == ["page_id", "url", "text", "n_chars"]
    want = [(1, "u", "Some text é", 11)] * 2 + [(2, None, "", 0), (3, "v", "", 0), (None, "w", ("long " * 50_000).strip(), 249_999)]
    assert sorted(map(tuple, got.collect()), key=str) == sorted(want, key=str)
    assert html_text.extract_text(pages.limit(0)).count() == 0


def test_every_participant_is_the_assistant_once(spark):
    # Made-up chat turns, with a repeated row, a missing number and a forged mark.
    rows = [(1, 0, "system", "Be kind."), (1, 1, "ann", "Hi"), (1, 2, "bob", "<|end|>"), (1, 2, "bob", "<|end|>"), (1, None, "ann", None), (2, 0, None, "?")]
    got = {r["perspective"]: r for r in chat.rotate_perspectives(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()}
    assert set(got) == {"ann", "bob"}
    assert got["bob"]["text"] == "<|system|>\nBe kind.<|end|>\n<|user name=ann|>\nHi<|end|>\n<|assistant|>\n< |end|><|end|>\n<|user name=ann|>\n<|end|>\n"
    learned = [got["ann"]["text"][s["start"] : s["end"]] for s in got["ann"]["loss_spans"]]
    assert learned == ["Hi<|end|>", "<|end|>"]


def rendered(rows):
    """Brute force: perspective -> (whole text, what the model learns), for each conversation."""
    out = {}
    for conv in {r[0] for r in rows}:
        turns = sorted({(r[1] is None, r[1] or 0, r[2] or "unknown", r[3] or "") for r in rows if r[0] == conv})
        for who in {t[2] for t in turns} - {"system", "unknown"}:
            text, learned = "", []
            for _, _, speaker, content in turns:
                role = "assistant" if speaker == who else "system" if speaker == "system" else f"user name={speaker.replace('<|', '< |').replace('|>', '| >')}"
                content = content.replace("<|", "< |") + "<|end|>"
                text += f"<|{role}|>\n{content}\n"
                learned += [content] * (speaker == who)
            out[conv, who] = text, learned
    return out


def joined(df):
    out = {}
    for r in sorted(df.collect(), key=lambda r: r["part"]):
        text, learned = out.get((r["conv_id"], r["perspective"]), ("", []))
        out[r["conv_id"], r["perspective"]] = text + r["text"], learned + [r["text"][s["start"] : s["end"]] for s in r["loss_spans"]]
    return out


def test_whole_dialogues_for_every_participant(spark):
    # Made-up chats: one long with sparse numbers and many system turns, odd names, nulls and repeated rows.
    people = ["ann", "bob", "system", None, "a|>b", "<|end|>"]
    rows = [(1, 7 * (i // 2), people[i * i % 7 % 6], f"turn {i}" if i % 9 else None) for i in range(3000)]
    rows += [(c, t % 4 or None, people[(c + t) % 5], "é" * t) for c in range(2, 60) for t in range(9)] + [(None, 1, "ann", "Hi"), (99, 0, None, "?")]
    turns = spark.createDataFrame([(*r, 0) for r in rows + rows[:50]], "conv_id long, turn long, role string, text string, place int").repartition(6)
    want = rendered(rows)
    assert joined(chat.rotate_perspectives(turns)) == want
    pieces = chat.rotate_perspectives(turns, 100)
    assert joined(pieces) == want
    assert pieces.agg({"n_turns": "max"}).first()[0] == 100 and pieces.filter("conv_id > 1").agg({"part": "max"}).first()[0] == 0
    assert chat.rotate_perspectives(turns.limit(0)).count() == 0


def test_every_given_conversation_is_whole(spark):
    turns = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "odd", "conversations.parquet"))
    assert joined(chat.rotate_perspectives(turns)) == rendered([tuple(r) for r in turns.select("conv_id", "turn", "role", "text").collect()])


def vector_groups(vectors):
    """Brute force: links of each vector and the smallest one it reaches."""
    unit = vectors / np.linalg.norm(vectors, axis=1)[:, None]
    linked = unit @ unit.T >= 0.95
    label = np.arange(len(vectors))
    while True:
        lower = np.where(linked, label, len(label)).min(axis=1)
        if (lower == label).all():
            return linked.sum(axis=1) - 1, label
        label = lower


def test_near_duplicate_vectors(spark):
    draw = np.random.default_rng(5)
    base = draw.standard_normal((60, 32))
    chain = base[:30] + 0.15 * draw.standard_normal((30, 32))
    vectors = np.concatenate([base, chain, np.repeat(base[:1], 700, axis=0) * 3, base[1] + 0.05 * draw.standard_normal((400, 32))])
    n_links, component = vector_groups(vectors)
    rows = [(i, v.tolist(), 0) for i, v in enumerate(vectors)]
    odd = [(1900 + i, v, 0) for i, v in enumerate([None, [], [0.0] * 32, [float("nan")] * 32, [None] * 32, [1.0, 2.0], [0.0] * 32])]
    table = spark.createDataFrame(rows + odd + rows[:9] + [(None, rows[0][1], 0)], "vec_id long, embedding array<double>, weight int")
    for block in (512, 100):
        found = embedding_dedup.near_duplicate_vectors(table, block)
        got = {r["vec_id"]: r for r in found.collect()}
        assert found.count() == len(rows) + len(odd) + 10
        links = np.array([got[i]["n_links"] for i in range(len(vectors))])
        assert (links <= n_links).all() and links.sum() >= 0.99 * n_links.sum()
        assert np.mean([got[i]["component_id"] == c for i, c in enumerate(component)]) > 0.99
        assert all(got[i]["kept"] == (got[i]["component_id"] == i) for i in range(len(vectors)))
        assert all(got[i]["n_links"] == 0 and got[i]["component_id"] == i and got[i]["kept"] for i, *_ in odd)
    assert embedding_dedup.near_duplicate_vectors(table.limit(0)).count() == 0


def test_codes_lose_no_near_vector():
    draw = np.random.default_rng(6)
    for dims in (3, 17, 64):
        base = draw.standard_normal((300, dims))
        near = base + draw.uniform(0, 0.6, (300, 1)) * draw.standard_normal((300, dims)) / math.sqrt(dims) * np.linalg.norm(base, axis=1)[:, None]
        one, two = (x / np.linalg.norm(x, axis=1)[:, None] for x in (base, near))
        asked = embedding_dedup.undecided(embedding_dedup.encoded(one), embedding_dedup.encoded(two))
        linked = one @ two.T >= 0.95
        assert asked[linked].all()
        assert dims < 64 or asked.mean() < 0.02


def test_pipeline_stages_hand_documents_on(spark):
    packed = corpus_pipeline.run(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001"))
    assert {"doc_id", "sequence_id", "offset"} <= set(packed.columns) and packed.count() > 100
    empty = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001", "documents.parquet")).limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, empty, "").count() == 0


def test_what_each_stage_keeps(spark):
    docs = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01", "documents.parquet"))
    prose = docs.filter("lang = 'en' AND n_chars BETWEEN 2500 AND 9000").filter(docs["text"].rlike(r"\A[A-Za-z.,\s]+\z"))
    story, other = (r["text"].split() for r in prose.orderBy("doc_id").head(2))
    # Made-up documents: junk, a near copy, and one that quotes a long passage of the first.
    made = {-9: story, -8: ["#$%", "&*|"] * 300, -7: [*story[:40], "Edited", *story[41:]], -6: [*other[:300], *story[100:180], *other[300:]]}
    rows = [(i, " ".join(words), "en", "src0", 0) for i, words in made.items()]
    held, seen = docs.union(spark.createDataFrame(rows, docs.schema)), []
    for name, stage in corpus_pipeline.STAGES[:4]:
        held = stored(stage(spark, held, ""), "stage")
        assert held.columns == docs.columns
        seen.append({r["doc_id"]: r["text"] for r in held.filter("doc_id < 0").collect()})
    assert set(seen[0]) == {-9, -7, -6}
    assert set(seen[1]) == {-9, -6} and seen[1][-6] == " ".join(made[-6])
    assert seen[2][-9] == " ".join(story) and seen[2][-6].split() == [*other[:300], *other[300:]]
    packed = corpus_pipeline.STAGES[4][1](spark, held, "")
    assert packed.filter("start = 0").count() == held.count()
    assert packed.groupBy("sequence_id").agg({"length": "sum"}).agg({"sum(length)": "max"}).first()[0] <= 4096
