"""Classifiers on documents held out from training, secrets, token counts and page text."""

from __future__ import annotations

import time
import base64
import json
import os
import random

import pyarrow as pa
import pytest

from salesmart.llm.main_text import extract_main_text, page_texts
from salesmart.llm.quality_classifier import quality_scores
from salesmart.llm.queries import document_token_counts
from salesmart.llm.secret_scan import find_spans, secret_report
from salesmart.llm.token_counts import count_tokens, token_counter
from salesmart.llm.toxicity import TOXIC, _document_terms, _probability, fit_toxicity, toxicity_scores

from .documents import documents, words

ODD = [None, "", " \n", "é" * 10, "x" * 200_000]


def _labelled(spark, make, column):
    """400 made-up documents, every third with label 1, and some odd ones."""
    labels = [int(i % 3 == 0) for i in range(400)]
    docs = documents(spark, [make(i, label) for i, label in enumerate(labels)] + ODD)
    rows = [(i, label) for i, label in enumerate(labels)] + [(None, 1), (400, None)]
    return docs, spark.createDataFrame(rows, f"doc_id long, {column} int"), labels


def _held_out_accuracy(rows, labels):
    scored = [(r.predicted, labels[r.doc_id]) for r in rows if r.held_out and r.doc_id < len(labels)]
    assert len(scored) > 50 and all(0 <= r.score <= 1 for r in rows)
    return sum(a == b for a, b in scored) / len(scored)


def test_quality_is_told_on_held_out_documents(spark):
    def make(i, good):
        own = words(i, 60)
        return " ".join(own) if good else " ".join(w.upper() + "!!" for w in own)

    docs, labels, truth = _labelled(spark, make, "quality")
    rows = quality_scores(docs, labels).collect()
    assert len(rows) == 405 and _held_out_accuracy(rows, truth) > 0.95
    assert quality_scores(docs, labels.limit(0)).count() == 405


def test_toxicity_is_told_on_held_out_documents(spark):
    def make(i, toxic):  # one made-up insult, inflected, in a long text
        own = words(i, 300)
        own[i % 300] = "zorblat" + random.Random(i).choice(["", "s", "ish", "ed"]) + "," if toxic else "table"
        return " ".join(own)

    docs, labels, truth = _labelled(spark, make, "toxic")
    rows = toxicity_scores(docs, labels).collect()
    assert len(rows) == 405 and _held_out_accuracy(rows, truth) > 0.95
    assert toxicity_scores(docs.limit(0), labels).count() == 0


def test_toxicity_of_a_pair_whose_terms_are_harmless_alone():
    def make(i):  # made-up words: toxic with both of the first two, or with the third
        kind, own = i % 50, words(i, 20)
        own[3] = "zorblat" if kind < 10 else own[3]
        own[9] = "quimfolk" if kind < 1 or 10 <= kind < 19 else own[9]
        own[5] = "grumfle" if kind > 45 else own[5]
        return int(kind < 1 or kind > 45), " ".join(own)

    labels, texts = zip(*map(make, range(3000)))
    model = fit_toxicity([(label, terms, None) for label, (terms, _) in zip(labels, _document_terms(pa.array(texts)))])
    others = ["zorblat table quimfolk", "zorblat table", "table quimfolk", "grumfle", "table"]
    scores = [_probability(model, terms) for terms, _ in _document_terms(pa.array(others))]
    assert [score >= TOXIC for score in scores] == [True, False, False, True, False]


def _der(tag, content):
    length = len(content)
    size = bytes([length]) if length < 128 else b"\x82" + length.to_bytes(2, "big")
    return bytes([tag]) + size + content


def test_secrets_are_confirmed_by_their_structure(spark):
    # All keys and tokens here are made up for the test.
    numbers = b"".join(_der(2, bytes([n]) * 30) for n in range(1, 9))
    key = _der(0x30, _der(2, b"\0") + numbers)
    good, broken = base64.b64encode(key).decode(), base64.b64encode(key[:-1]).decode()
    part = lambda value: base64.urlsafe_b64encode(json.dumps(value).encode()).decode().rstrip("=")
    signed = f"{part({'alg': 'HS256', 'typ': 'JWT'})}.{part({'sub': 'someone'})}.c2lnbmF0dXJl"
    assert [s for s in find_spans(f"é {good} end") if s[1] == 3] == [(2, 3, 2 + len(good))]
    assert not find_spans(f"é {broken} end")
    lines = "\n".join(good[i : i + 64] for i in range(0, len(good), 64))
    assert find_spans(f"-----BEGIN RSA PRIVATE KEY-----\n{lines}\n-----END") == [(32, 3, 32 + len(lines))]
    for between in ("\\n", "\\r\\n", "\n    ", " ", "\\\\n"):
        body = between.join(good[i : i + 64] for i in range(0, len(good), 64)).replace("/", "\\/" if "\\" in between else "/")
        text = f"-----BEGIN PRIVATE KEY-----{between}{body}{between}-----END PRIVATE KEY-----"
        assert find_spans(text) == [(27 + len(between), 3, 27 + len(between) + len(body))]
    assert find_spans(f"{good}\nThe next line") == [(0, 3, len(good))]
    assert (1, 3, 1 + 2 * len(key)) in find_spans(f" {key.hex()} ")
    assert find_spans(f"<{signed}>") == [(1, 4, 1 + len(signed))]
    assert not find_spans(f"{part(['alg'])}.{part({})}.c2lnbmF0dXJl")
    texts = [*ODD, 'é PASSWORD = "abc123" token:short', "AKIA" + "Q" * 16 + " AKIA" + "Q" * 15, "secret=" + "0a" * 12]
    rows = {r.doc_id: r for r in secret_report(documents(spark, texts)).collect()}
    assert [(rows[i].n_assign, rows[i].n_access, rows[i].n_hex) for i in range(8)] == [(0, 0, 0)] * 5 + [(1, 0, 0), (0, 1, 0), (1, 0, 1)]
    assert rows[5].spans == "assign:2:20" and rows[7].spans == "assign:0:31,hex:7:31"


@pytest.fixture
def vocabularies():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.environ["TOKENIZER_DIR"]


def test_both_libraries_count_alike(vocabularies):
    fast, plain = (token_counter(os.path.join(vocabularies, f"byte_bpe_50k.{kind}")) for kind in ("tiktoken", "json"))
    random_ = random.Random(1)
    alphabet = ["a", "B", " ", "  ", "\n", "'ll", "1", "é", "日本", " ", "!", "<|endoftext|>", "\t", "​", "🙂", "²"]
    for _ in range(500):
        text = "".join(random_.choices(alphabet, k=random_.randrange(30)))
        assert fast(text) == plain(text), repr(text)


def test_very_long_white_space_is_counted(vocabularies):
    fast, plain = (token_counter(os.path.join(vocabularies, f"byte_bpe_50k.{kind}")) for kind in ("tiktoken", "json"))
    spaces = " " * 1_200_000
    for text in (spaces, f"a{spaces}b{spaces}", f"{spaces}\n!", f"\x1c{spaces}<|endoftext|>{spaces}\x1c", "a" + "\n" * 1_200_001 + "'ll"):
        assert fast(text) == plain(text)


def test_a_second_run_encodes_nothing(spark, small_dir, tmp_path, vocabularies):
    cache = str(tmp_path / "cache")
    first = sorted(map(tuple, document_token_counts(spark, small_dir, cache).collect()))
    stored = spark.read.parquet(cache).count()
    assert sorted(map(tuple, document_token_counts(spark, small_dir, cache).collect())) == first
    assert spark.read.parquet(cache).count() == stored


def test_stored_counts_are_used_and_missing_ones_added(spark, tmp_path, vocabularies):
    path = os.path.join(vocabularies, "byte_bpe_50k.tiktoken")
    cache = str(tmp_path / "cache")
    texts = [*ODD, "a copy", "a copy", "alone <|endoftext|>"]
    count = token_counter(path)
    want = {(i, len((t or "").encode()), count(t or "")) for i, t in enumerate(texts)}
    for _ in range(2):
        assert {tuple(r) for r in count_tokens(documents(spark, texts), path, cache).collect()} == want
        assert spark.read.parquet(cache).count() == len({t or "" for t in texts})
    count_tokens(documents(spark, ["new", "a copy"]), path, cache).collect()
    assert spark.read.parquet(cache).count() == len({t or "" for t in texts}) + 1


PAGE = """<!DOCTYPE html><html><head><title>No</title><style>p{}</style></head><body><header><h1>Site name</h1></header>
<nav><a href="/a">Menu entry</a></nav><div class="cookie-notice"><p>We use cookies, a long notice about them follows here.</p></div>
<div id="page"><article><header><h2>The   title</h2></header><section><p><b>First &amp; best<br>paragraph with enough text to be dense.
<p>Second &lt;one&gt; with a <a href="x">link</a>, a < b.</section><section><ul><li>Item one<li>Item two</ul><p>Last section, also of some length.</p>
</section><script>var t = "</p>";</script></article><aside>Related things</aside></div>
<div class="comments"><p>A reader's comment that is long, long, long and dense enough to win over others.</p></div><footer>Imprint</footer>"""


def test_main_text_leaves_out_everything_around_the_article(spark):
    assert extract_main_text(PAGE).split("\n\n") == [
        "The title", "First & best paragraph with enough text to be dense.", "Second <one> with a link, a < b.",
        "Item one", "Item two", "Last section, also of some length.",
    ]
    pages = spark.createDataFrame([(1, "u", None), (2, None, ""), (3, "u", "plain text"), (4, "u", "<p>" * 5000 + "deep")], "page_id long, url string, html string")
    assert {(r.page_id, r.text, r.n_chars) for r in page_texts(pages).collect()} == {(1, "", 0), (2, "", 0), (3, "plain text", 10), (4, "deep", 4)}
    assert extract_main_text("<div>" * 20_000 + "deep &nbsp; text") == "deep text"


def test_main_text_takes_in_all_sections_under_the_body():
    sections = [[f"{name}{i} " + "made-up text " * 15 for i in range(4)] for name in "ab"]
    one, two = ("<section>" + "".join(f"<p>{p}</p>" for p in section) + "</section>" for section in sections)
    want = [" ".join(p.split()) for section in sections for p in section]
    links = "<ul>" + '<li><a href="x">Another page</a></li>' * 5 + "</ul>"
    assert extract_main_text(f"<body>{links}{one}{two}{links}</body>").split("\n\n") == want
    assert extract_main_text(f"{one}<p>Between.</p>{links}{two}").split("\n\n") == [*want[:4], "Between.", *want[4:]]
    for page in (f"<body>{links}<h1>Title</h1>{one}{links}</body>", f"<body><div><h1>Title</h1><div>{one}</div></div>{links}</body>"):
        assert extract_main_text(page).split("\n\n") == ["Title", *want[:4]]


def test_main_text_goes_on_after_a_self_closing_icon():
    article = "<article><p>Made-up text <svg class='share'/>around an icon.</p><svg><text>No</text></svg><p>The end.</p></article>"
    assert extract_main_text(f'<body><svg class="icon" />{article}').split("\n\n") == ["Made-up text around an icon.", "The end."]


ARTICLE = "".join(f"<p>Paragraph {i} of an article, long enough to outweigh all that stands around it on the page.</p>" for i in range(15))


@pytest.mark.parametrize("wrapper", [
    "content has-sidebar", "no-sidebar", "elementor-widget-container", "post social-history", "entry-content share-enabled", "widget-area main",
])
def test_wrappers_whose_class_mentions_other_parts_keep_their_article(wrapper):
    around = '<div class="{}"><p>Something else entirely, in a small block.</p></div>'
    others = "".join(around.format(c) for c in ("sidebar", "ad-slot", "site-footer", "cookie-notice"))
    comments = '<div class="comment-list">' + "<p>I have read this and say so at length, as every reader here does.</p>" * 60 + "</div>"
    got = extract_main_text(f'<body>{others}<div class="{wrapper}">{ARTICLE}</div><div class="teaser">Next</div>{comments}</body>').split("\n\n")
    assert len(got) == 15 and got[0].startswith("Paragraph 0 of")


def test_an_article_in_several_widgets_stays_whole():
    parts = "".join(f'<div class="page-widget">{ARTICLE[:len(ARTICLE) // 3]}</div>' for _ in range(3))
    assert extract_main_text(f"<body>{parts}</body>").count("Paragraph 0") == 3


@pytest.mark.parametrize("broken", [
    "<a " * 330_000, '<a b="' * 160_000, "<a b='\">" * 120_000, "<div>" * 60_000 + "</ul>" * 140_000, "<b>" * 150_000 + "</i>" * 150_000, "<!x" * 330_000 + "<b>" * 9 + '"',
])
def test_broken_pages_of_a_megabyte_are_read_in_seconds(broken):
    begin = time.monotonic()
    extract_main_text(f"<body><p>Text</p>{broken}")
    assert time.monotonic() - begin < 10
