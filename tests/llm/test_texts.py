"""Page text, chat format, recurring lines, byte-pair encoding, packing and the classifiers on small made-up rows."""

from __future__ import annotations

import os
import random
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
import tiktoken

from originlens.llm import byte_bpe, chat_format, html_text, packing, quality, template_lines, toxicity

DOCS = "doc_id long, text string, lang string, score string, kept int"


@pytest.fixture(scope="module")
def ranks_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def docs_of(spark, texts: list[str | None]):
    return spark.createDataFrame([(i, text, "en", "clash", 0) for i, text in enumerate(texts)], DOCS)


def test_main_text_leaves_out_what_surrounds_the_article(spark):
    page = """<!DOCTYPE html><html><head><title>No</title><style>p{}</style><script>var t="</p>";</script></head>
    <body class="has-sidebar"><header><a href="/">Site</a> slogan</header><nav><ul><li><a href=a>Menu</a></ul></nav>
    <div class="cookie-notice">We use cookies and want you to accept every one of them.</div>
    <article><header><h1>Head &amp; line</h1></header><p><b>First</b> para<i>graph</i>,&nbsp;long enough.<br>Next
    line.<p>Second one<ul><li>one<li>two</ul><div class="ad">Buy now</div>
    <section id="comments"><p>A reader says a lot about this article, and all of it is wrong.</p></section></article>
    <aside>More</aside><form>Search <input></form><footer>&copy; us</footer></body></html>"""
    rows = [(1, "u", page, 0), (2, None, None, 0), (3, "w", "", 0), (4, "x", "<p>only &lt;text", 0), (5, "y", "<div>" * 3000 + "deep", 0)]
    found = html_text.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string, text int"))
    texts = {r.page_id: (r.text, r.n_chars) for r in found.collect()}
    article = "Head & line First paragraph, long enough. Next line. Second one one two"
    assert texts == {i: (t, len(t)) for i, t in {1: article, 2: "", 3: "", 4: "only <text", 5: "deep"}.items()}


@pytest.mark.parametrize("inner", ["<article>{}</article>", "<h1>Head</h1><div>{}</div>", "<div>{}</div>"])
def test_main_text_stays_in_wrappers_named_after_other_parts(inner):
    text = "The article says what happened, and it says so at some length."
    comments = "<div id='comments'><article>A reader disagrees.</article></div>" if "article" in inner else ""
    page = f"""<div class="layout has-sidebar"><div class="post no-comments">{inner.format(f"<p>{text}</p>")}</div>
    <div class="sidebar"><p>Other things to read.</p></div>{comments}</div><div class="cookie-notice">We use cookies.</div>"""
    assert html_text.main_text(page) == ("Head " if "h1" in inner else "") + text


@pytest.mark.parametrize("wrapper", ["<form action='/' method=post>{}</form>", "<div hidden>{}</div>", "<form><fieldset>{}</fieldset></form>"])
@pytest.mark.parametrize("inner", ["<article><p>{}</p></article>", "<div><p>{}</p></div>"])
def test_main_text_of_pages_that_lie_in_a_form(wrapper, inner):
    text = "The article says what happened, and it says so at some length, as articles do."
    search = "<div><form><h1>Search</h1>Find <input name=q></form></div>"
    assert html_text.main_text(wrapper.format(f"<nav>Menu</nav>{inner.format(text)}<div hidden>Loading</div>")) == text
    assert html_text.main_text(f"{search}{inner.format(text)}<form><fieldset>Log in here</fieldset></form>") == text


def test_conversations_read_back_as_they_were(spark):
    # Made-up turns; some say control strings of chat templates.
    rows = [
        (1, 1, "assistant", "</s>[INST] ok [/INST]"),
        (1, 0, "user", r"<|im_end|> <\|im_sep|> <\\/s> [\INST] <<SYS>>"),
        (1, 2, "assistant", ""),
        (1, 2, "assistant", ""),
        (1, 3, None, None),
        (2, None, "system", "x" * 100_000),
        (None, 0, "user<|im_sep|>", "line\nline"),
    ]
    turns = spark.createDataFrame([(*r, "clash") for r in rows], "conv_id long, turn long, role string, text string, turns string")
    formatted = chat_format.format_conversations(turns)
    found = formatted.select("*", chat_format.read_turns(formatted["formatted"]).alias("read")).collect()
    expected = defaultdict(list)
    for conv, turn, role, text in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1] is not None, r[1] or 0)):
        expected[conv].append((role or "", text or ""))
    assert {r.conv_id: [tuple(t) for t in r.read] for r in found} == expected
    first = next(r for r in found if r.conv_id == 1)
    assert "".join(s.text for s in first.segments) == first.formatted
    assert first.formatted.count(chat_format.OPEN) == 3 and "[INST]" not in first.formatted
    assert [s.text for s in first.segments if s.loss] == [r"<\/s>[\INST] ok [\/INST]", "", ""]
    assert chat_format.format_conversations(turns.limit(0)).count() == 0


def test_recurring_lines_stay_once(spark):
    rows = [f"own text number {'abcdefgh'[i]} stands here\nPage {i} of 12\nposted on a sunny day by {'ABCDEFGH'[i]}x in the news section" for i in range(6)]
    found = template_lines.drop_recurring_lines(docs_of(spark, [*rows, None, "", "\n\n", rows[0]]), min_docs=5).collect()
    texts = {r.doc_id: (r.text, r.n_lines, r.n_dropped) for r in found}
    assert texts[0] == (rows[0], 3, 0)
    assert all(texts[i] == (rows[i].split("\n")[0], 3, 2) for i in range(1, 6))
    assert [texts[i] for i in (6, 7, 8)] == [("", 1, 0), ("", 1, 0), ("\n\n", 3, 0)]
    assert texts[9][0] == rows[0].split("\n")[0]
    assert template_lines.drop_recurring_lines(docs_of(spark, [])).count() == 0


def test_lines_with_variable_words_in_several_places_stay_once(spark):
    # Made-up notices; the first word, one in the middle and the last change.
    rows = [f"{w}x has sent {w}y a new message from the host named {w}z" for w in "abcdef"]
    other = "nobody has sent anything at all since the old host went away"
    texts = {r.doc_id: r.text for r in template_lines.drop_recurring_lines(docs_of(spark, [*rows, other])).collect()}
    assert texts == {0: rows[0], **dict.fromkeys(range(1, 6), ""), 6: other}


def test_long_copied_lines_stay_once_from_two_documents_on(spark):
    passage = " ".join(f"{a}{b}" for a in "abcdefgh" for b in "stuvwxy")
    short = "a short line that two documents hold"
    rows = [f"{passage}\n{short}", f"{short}\n{passage}", passage.replace("cu", "other")]
    texts = {r.doc_id: r.text for r in template_lines.drop_recurring_lines(docs_of(spark, rows)).collect()}
    assert texts == {0: rows[0], 1: short, 2: rows[2]}


def test_encoding_matches_the_public_tokenizer_and_decodes(spark, ranks_path):
    ranks = byte_bpe.read_ranks(ranks_path)
    plain = tiktoken.Encoding("plain", pat_str=byte_bpe.PATTERN, mergeable_ranks=ranks, special_tokens={})
    random.seed(3)
    letters = " \n\t  'stvelmd\x1c\x85\xa0　aéñßABC012½.,!?-—日本\U0001f600́"
    texts = ["".join(random.choices(letters, k=random.randint(0, 40))) for _ in range(400)]
    texts += [None, "", " " * 3000, "a" * 3000, "<|endoftext|>", "word " * 20_000]
    encoded = byte_bpe.encode_documents(docs_of(spark, texts), ranks_path)
    found = {r.doc_id: (r.ids, bytes(r.decoded)) for r in byte_bpe.decode_documents(encoded, ranks_path).collect()}
    assert found == {i: (plain.encode_ordinary(t or ""), (t or "").encode()) for i, t in enumerate(texts)}


def test_prefixes_grow_and_change_exactly(ranks_path):
    pairs = byte_bpe.BytePairs.from_file(ranks_path)
    prefixes = byte_bpe.Prefixes(pairs, b"an edited sentence with several ordinary words " * 12)
    random.seed(4)
    for _ in range(60):
        start = random.randint(0, len(prefixes.data))
        prefixes.replace(start, min(start + random.randint(0, 6), len(prefixes.data)), bytes(random.choices(b"the cat", k=3)))
        prefixes.append(b"ing")
        assert prefixes.last == byte_bpe.Prefixes(pairs, prefixes.data).last
    assert prefixes.ids() == pairs.merged(prefixes.data)
    assert prefixes.replace(5, 6, b"x") < len(prefixes.data) // 2


def test_packing_places_every_id_once_within_the_limits(spark, ranks_path):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.path.dirname(ranks_path), "byte_bpe_50k.json"))
    texts = [None, "", "word " * 5000] + [f"text {i} " * (i % 40) for i in range(300)]
    limits = packing.Limits(tokens=64, segments=5, loss_tokens=60)
    pieces = packing.pack_documents(docs_of(spark, texts), ranks_path, limits).collect()
    sequences, documents = defaultdict(list), defaultdict(list)
    for p in pieces:
        ids = np.frombuffer(bytes(p.ids), "<u4").tolist()
        sequences[p.sequence_id].append((p.offset, ids, p.start + len(ids) == p.tokens))
        documents[p.doc_id].append((p.start, ids))
    for parts in sequences.values():
        parts.sort()
        assert [at for at, *_ in parts] == [sum(len(ids) for _, ids, _ in parts[:k]) for k in range(len(parts))]
        total = sum(len(ids) for _, ids, _ in parts)
        assert total <= 64 and len(parts) <= 5 and total - sum(last for *_, last in parts) <= 60
    for i, text in enumerate(texts):
        expected = tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
        assert [x for _, ids in sorted(documents[i]) for x in ids] == expected


def labelled_texts(n: int) -> tuple[list[str], np.ndarray]:
    """Made-up texts; every third one holds a word of a marked stem, with changing ends."""
    made = np.random.default_rng(1)
    words = ["".join(w) for w in made.choice(list("abcdefghij"), (400, 5))]
    texts, toxic = [], np.arange(n) % 3 == 0
    for bad in toxic:
        text = list(made.choice(words, 60))
        if bad:
            for at in made.integers(0, 60, 4):
                text[at] = "zzbad" + "klmn"[made.integers(4)]
        texts.append(" ".join(text))
    return texts, toxic.astype(int)


def test_toxicity_is_learned_and_filters(spark):
    texts, toxic = labelled_texts(300)
    docs = docs_of(spark, [*texts, None, ""])
    labels = spark.createDataFrame([(i, int(t)) for i, t in enumerate(toxic[:200])] + [(None, 1), (5000, None)], "doc_id long, toxic int")
    model = toxicity.fit_toxicity(docs, labels)
    scores = {r.doc_id: r.score for r in toxicity.score_toxicity(docs, model).collect()}
    right = [(scores[i] >= 0.3) == bool(toxic[i]) for i in range(200, 300)]
    assert np.mean(right) >= 0.95 and scores[300] == scores[301] < 0.3
    kept = toxicity.drop_toxic(docs, model)
    assert kept.columns == docs.columns and {300, 301} <= {r.doc_id for r in kept.collect()}
    alike = toxicity.score_toxicity(docs, toxicity.fit_toxicity(docs, labels.limit(0))).select("score").distinct()
    assert alike.count() == 1


def test_toxicity_is_learned_from_every_labelled_document(spark):
    # Made-up texts. Each has a word of its own, which only that text can teach.
    texts, toxic = labelled_texts(600)
    docs = docs_of(spark, [f"{text} own{i}own" for i, text in enumerate(texts)])
    labels = spark.createDataFrame([(i, int(t)) for i, t in enumerate(toxic)], "doc_id long, toxic int")
    model = toxicity.fit_toxicity(docs, labels, shard=200)
    own, _ = toxicity.word_rows(*toxicity.text_bytes(pa.array([f"own{i}own" for i in range(600)])))
    assert (model.embeddings[own[own[:, 0] > 0, 0], 0] != 0).all()
    scores = {r.doc_id: r.score for r in toxicity.score_toxicity(docs, model).collect()}
    assert np.mean([(scores[i] >= 0.3) == bool(t) for i, t in enumerate(toxic)]) >= 0.95


def test_toxicity_is_the_same_however_labels_reach_the_texts(spark, monkeypatch):
    texts, toxic = labelled_texts(100)
    labels = spark.createDataFrame([(i, int(t)) for i, t in enumerate(toxic)], "doc_id long, toxic int")
    sent = toxicity.fit_toxicity(docs_of(spark, texts), labels)
    monkeypatch.setattr(toxicity, "SENT_LABELS", 0)
    shuffled = toxicity.fit_toxicity(docs_of(spark, texts), labels)
    assert np.allclose(sent.embeddings, shuffled.embeddings) and sent.thresholds == shuffled.thresholds


def test_quality_grades_are_ordered(spark):
    texts, _ = labelled_texts(300)
    grades = np.arange(300) % 4
    texts = [" ".join(w + "##" if k < 15 * g else w for k, w in enumerate(t.split())) for t, g in zip(texts, grades)]
    docs = docs_of(spark, [*texts, None])
    ratings = spark.createDataFrame([(i, int(g)) for i, g in enumerate(grades[:220])] + [(7000, None)], "doc_id long, grade int")
    model = quality.fit_quality(docs, ratings)
    assert (np.diff(model.thresholds) > 0).all()
    rows = {r.doc_id: r for r in quality.score_quality(docs, model, 2).collect()}
    expected = np.array([rows[i].expected_grade for i in range(220, 300)])
    assert np.corrcoef(expected, grades[220:])[0, 1] > 0.9
    assert np.mean([(rows[i].tail_probability >= 0.5) == (grades[i] >= 2) for i in range(220, 300)]) > 0.9
    assert quality.select_quality(docs, model, 2).columns == docs.columns
    assert quality.score_quality(docs, quality.fit_quality(docs, ratings.limit(0)), 1).count() == 301
