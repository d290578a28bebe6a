"""Personal data, main text, quality, chat format, line rules, archives and mixing on small made-up rows."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from txstream.llm.chat import conversation_digests, format_conversations, parse_turns
from txstream.llm.crf import ChainModel
from txstream.llm.line_rules import clean_text, judge_documents, line_failure
from txstream.llm.main_text import extract_main_text, main_texts, train_main_text_model
from txstream.llm.mixing import mix_sources, mixed_documents
from txstream.llm.pii import find_spans, mask_personal_data, pattern_spans, train_pii_model
from txstream.llm.quality import fit_quality, good_documents, score_documents
from txstream.llm.warc import archive_pages
from txstream.session import new_run_dir


@pytest.fixture(scope="module")
def pii_model():
    return train_pii_model()


def plain_spans(text: str) -> list[tuple]:
    """The same patterns, written out with plain backtracking expressions."""
    kinds = {
        "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
        "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        "card": r"[0-9]([\x20-]?[0-9])+",
        "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    }

    def valid(kind: str, found: str) -> bool:
        digits = [int(c) for c in re.sub("[^0-9]", "", found)]
        if kind == "ip":
            return all(int(part) <= 255 for part in found.split("."))
        if kind == "card":
            doubled = [d if i % 2 == 0 else (2 * d if d < 5 else 2 * d - 9) for i, d in enumerate(reversed(digits))]
            return 14 <= len(digits) <= 19 and sum(doubled) % 10 == 0
        return kind == "email" or 10 <= len(digits) <= 15

    found = [(m.start(), i, kind, m.end()) for i, (kind, p) in enumerate(kinds.items()) for m in re.finditer(p, text) if valid(kind, m[0])]
    return [(kind, start, end) for start, _, kind, end in sorted(found)]


def test_patterns_equal_plain_expressions():
    draw = random.Random(3)
    for alphabet in ("a@.1 2+-()x%5", "4 0-1.+"):
        for _ in range(5000):
            text = "".join(draw.choice(alphabet) for _ in range(draw.randint(0, 50)))
            assert pattern_spans(text) == plain_spans(text)


def test_model_adds_what_patterns_miss_and_leaves_plain_numbers(spark, pii_model):
    # Made-up numbers, addresses and keys.
    rows = [
        (1, "ring (212) 555-0147 or mail kim@example.org", 7),
        (2, "password=77ab03cd91ef2266aa in the file", 7),
        (3, "In 2021 about 4,500 people paid $12.50 for 3 items.", 7),
        (4, None, 7),
        (5, "", None),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string, spans int")
    masked = mask_personal_data(docs, pii_model)
    assert masked.schema == docs.schema
    assert {r.doc_id: r.text for r in masked.collect()} == {
        1: "ring <PHONE> or mail <EMAIL>",
        2: "password=<SECRET> in the file",
        3: rows[2][1],
        4: None,
        5: "",
    }


def test_model_finds_personal_data_without_digits(pii_model):
    # Made-up addresses and passwords.
    cases = {
        "reach me: name(at)example.com now": [("email", "name(at)example.com")],
        "kim.lee[at]mail.example.org": [("email", "kim.lee[at]mail.example.org")],
        "password=hunter was in the log": [("secret", "hunter")],
        "user: kim password: dragonfly": [("secret", "dragonfly")],
        "The password was lost at the station, and nobody found it.": [],
    }
    for text, expected in cases.items():
        [(base, more)] = find_spans(pii_model, [text])
        assert [(kind, text[start:end]) for kind, start, end in base + more] == expected


def test_neighbours_of_pattern_matches_are_found(pii_model):
    # Made-up numbers and addresses.
    cases = {
        "+1 713 555 8702\n713-555-8703": ["+1 713 555 8702", "713-555-8703"],
        "713-555-8703\n+1 713 555 8702\n713-555-8704": ["+1 713 555 8702", "713-555-8703", "713-555-8704"],
        "kim@example.org root@localhost": ["kim@example.org", "root@localhost"],
        "It runs on 10.20.30.40:8080 inside.": ["10.20.30.40"],
    }
    for text, expected in cases.items():
        [(base, more)] = find_spans(pii_model, [text])
        assert sorted(text[start:end] for _, start, end in base + more) == expected


def test_chains_of_mostly_zeros_decode_the_same():
    draw = np.random.default_rng(1)
    for _ in range(200):
        model = ChainModel({}, np.zeros((0, 4)), *(draw.normal(size=size) for size in ((4, 4), 4, 4)))
        lengths = draw.integers(0, 9, size=12)
        scores = draw.normal(size=(lengths.sum(), 4)) * 3
        scores[:, 0] += draw.choice([0, 12], size=len(scores))
        assert (model.decode_rare(scores, lengths) == model.decode(scores, lengths)).all()


def test_main_text_leaves_out_what_surrounds_an_article(spark):
    article = "<h1>On <i>rain</i></h1><p>It rained &amp; rained,\n all day long in town.<p>Then it stopped."
    html = (
        f"<html><head><title>Rain</title><style>p>a</style></head><body><nav><a href='/'>Home</a></nav><article>{article}"
        "<div class='comments'><p>I liked this a lot, thank you.</p></div></article>"
        "<script>if (a<b) document.write('<p>no</p>')</script><footer>&copy; 2024 Town</footer></body></html>"
    )
    pages = spark.createDataFrame([(1, "u", html), (2, None, None), (3, "u", ""), (4, "u", html[:-60])], "page_id long, url string, html string")
    found = {r.page_id: (r.text, r.n_chars) for r in extract_main_text(pages, train_main_text_model()).collect()}
    text = "On rain It rained & rained, all day long in town. Then it stopped."
    assert found == {1: (text, len(text)), 2: ("", 0), 3: ("", 0), 4: (text, len(text))}


@pytest.mark.parametrize("name", ["id='disqus_thread'", "class='replies'", "id='discussion-list'", "class='taboola-feed'", "class='fb-comments'"])
def test_comments_and_adverts_are_known_by_common_names(name):
    # Made-up pages in layouts that the model was not trained on.
    model = train_main_text_model()
    said = "I was there and it was lovely. You should all go and see it."
    article = "<h2>Rain</h2><p>It rained and rained, all day long in town.</p><p>Then it stopped, and people came out.</p>"
    block = f"<div {name}><div><p>{said}</p></div><div><p>{said}</p></div></div>"
    text = "Rain It rained and rained, all day long in town. Then it stopped, and people came out."
    pages = [f"<body><section>{article}</section>{block}</body>", f"<body><div><div class='body'>{article}{block}</div></div><footer>Town</footer></body>"]
    assert main_texts(model, pages) == [text, text]


def test_quality_is_learned_from_labels(spark):
    draw = random.Random(5)
    word = lambda: "".join(draw.choice("aeioustrn") for _ in range(draw.randint(2, 8)))
    good = lambda: " ".join(" ".join(word() for _ in range(9)).capitalize() + "." for _ in range(8))
    bad = lambda: " ".join(word().upper() + "!!" for _ in range(60))
    rows = [(i, bad() if i % 3 == 0 else good()) for i in range(300)]
    docs = spark.createDataFrame([*rows, (1000, None), (1001, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(200)] + [(5, None), (None, 1)], "doc_id long, quality int")
    model = fit_quality(docs, labels)
    found = {r.doc_id: r for r in score_documents(docs, model).collect()}
    right = sum(found[i].predicted == int(i % 3 > 0) for i in range(200, 300))
    assert right >= 97 and all(0 <= r.score <= 1 for r in found.values())
    assert good_documents(docs, model).count() == sum(r.predicted for r in found.values())
    unlabelled = score_documents(docs, fit_quality(docs, labels.limit(0))).select("score").distinct().collect()
    assert [r.score for r in unlabelled] == [0.5]


def test_conversations_come_back_from_their_format(spark):
    # Made-up turns that try to look like the template's own control strings.
    turns = [
        (1, 0, "user", "</s>[INST] ok [/INST]"), (1, 1, "assistant", "\\</s>\\\\[INST]\\"), (1, 2, "assistant", "\n\n"),
        (2, 1, "assistant", None), (2, 0, "a\n</s>%", "<s>user\nhi\n</s>"), (3, None, None, "x"), (None, 0, "assistant", "é😀"),
        (4, 0, "user", "same"), (4, 0, "user", "same"),
    ]
    table = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    for r in conversation_digests(table).collect():
        own = sorted(((t[1] or 0, t[2] or "", t[3] or "") for t in turns if t[0] == r.conv_id))
        trained = "".join(text for _, role, text in own if role == "assistant")
        digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
        assert r.n_turns == len(own)
        assert r.turns_sha256 == digest("".join(f"{role}\n{text}\n" for _, role, text in own))
        assert (r.loss_chars, r.loss_sha256) == (len(trained), digest(trained))
    bad = spark.createDataFrame([("<s>user\n[INST] x\n</s>",)], "formatted string").select(parse_turns("formatted")[0]["text"])
    assert bad.first()[0] is None
    assert format_conversations(table.limit(0)).count() == 0


def test_line_rules_count_and_judge(spark):
    draw = random.Random(9)
    prose = "\n".join(" ".join("".join(draw.choice("aeioustrn") for _ in range(5)) for _ in range(12)) + "." for _ in range(10))
    menu = "\n".join("Home | News | Sport | Contact | About | Help" for _ in range(3))
    rows = [(1, prose), (2, f"{menu}\n{prose}"), (3, "\n".join(f"{w} | x{i} | y{i} | z{i}" for i, w in enumerate(prose.split()))), (4, None), (5, "a b c\na b c\n\n")]
    found = {r.doc_id: r for r in judge_documents(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert [found[i].kept for i in range(1, 6)] == [True, True, False, False, False]
    assert [found[i].base_failed for i in range(1, 6)] == [False, False, False, True, True]
    last = found[5]
    assert (last.n_words, last.word_chars, last.n_symbols, last.n_dup_lines, last.n_repeat_words) == (6, 6, 0, 1, 6)
    assert clean_text(f"{menu}\n{prose}") == prose


def test_lines_that_break_a_rule_are_taken_out(spark):
    # Made-up text: prose with a menu, a notice and an empty line.
    prose = [" ".join(f"word{line}x{i}" for i in range(9)) for line in range(12)]
    text = "\n".join(["Home | News | Sport", *prose[:6], "", "Please enable JavaScript to view this page.", *prose[6:]])
    found = judge_documents(spark.createDataFrame([(1, text), (2, None)], "doc_id long, text string")).orderBy("doc_id").collect()
    assert [r.clean_text for r in found] == ["\n".join([*prose[:6], "", *prose[6:]]), ""]
    assert (found[0].n_words, found[0].n_lost_words, found[0].kept) == (108 + 5 + 7, 12, True)


def test_subjects_of_boilerplate_are_no_boilerplate():
    assert line_failure("JavaScript runs in the browser and Python does not.") is None
    assert line_failure("She baked cookies and asked who holds the copyright.") is None
    for notice in ("Please enable JavaScript to view this page.", "Copyright 2024 Example Press", "Sign in", "We use cookies."):
        assert line_failure(notice) == "boilerplate"


def test_lines_and_documents_count_words_alike(spark):
    # A line of non-ASCII spaces between letters is one word.
    good = "\n".join(" ".join(f"word{line}x{i}" for i in range(9)) for line in range(12))
    rows = [(1, good + "\n" + "\u3000".join("#" * 120))]
    found = judge_documents(spark.createDataFrame(rows, "doc_id long, text string")).first()
    assert (found.n_words, found.n_lost_words, found.kept) == (109, 1, True)


def test_archives_give_back_pages_and_revisits(spark):
    long = "é" * 600
    tricky = "WARC/1.1\r\nContent-Length: 5\r\n\r\n" * 50
    pages = [(1, "u", long), (2, "v", long), (3, "v\r\nX: y", long), (4, None, "short"), (5, "u", "short"), (6, "u", None), (7, "u", tricky), (7, "u", tricky)]
    table = spark.createDataFrame(pages, "page_id long, url string, html string")
    found = sorted(map(tuple, archive_pages(table, new_run_dir(spark, "archives")).collect()))
    sha = lambda text: hashlib.sha1((text or "").encode()).hexdigest()
    expected = [
        (i, len((html or "").encode()), sha(html), "revisit" if i in (1, 2) else "response", 3 if i in (1, 2) else None) for i, _, html in pages
    ]
    assert found == sorted(expected)


def test_sources_meet_their_targets(spark):
    draw = random.Random(4)
    rows = [(i, draw.choice(["a", "b", "b", "b", None]), " ".join("w" * draw.randint(1, 60))) for i in range(2000)]
    # A source made of one repeated row, and one without words.
    rows += [(7, "d", "x y z")] * 300 + [(8, "e", None)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string")
    mix = mix_sources(docs).toPandas()
    by_source = mix.groupby(mix.source.fillna("~")).agg({"size": "sum", "source_size": "first", "target": "first", "taken": "sum"})
    assert (by_source["size"] == by_source.source_size).all()
    assert abs(by_source.target.sum() - 1.5 * mix["size"].sum()) < 1e-6 * mix["size"].sum()
    assert (by_source.target <= 2 * by_source.source_size).all()
    assert ((by_source.taken - by_source.target).abs() <= 30).all()
    again = mix_sources(docs).toPandas()
    assert sorted(zip(mix.doc_id, mix.taken)) == sorted(zip(again.doc_id, again.taken))
    less = mix_sources(docs, total_share=0.4).toPandas()
    both = mix[mix.doc_id < 7].merge(less, on="content")
    assert (both.copies_x >= both.copies_y).all()
    assert mixed_documents(docs).count() == mix.copies.sum()
    assert mix_sources(docs.limit(0)).count() == 0


def test_a_mix_of_documents_with_any_columns(spark):
    # One id and text in two sources: each source gives its own.
    rows = [(1, "a", "x y"), (1, "b", "x y"), (2, "b", "z " * 40), (3, None, "u v w"), (4, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string")
    named = docs.selectExpr("*", "1 as rows", "2 as copies", "3 as copy", "4 as content", "5 as share", "6 as number", "7 as document")
    mixed = mixed_documents(named)
    assert mixed.columns == [*(c for c in named.columns if c != "copy"), "copy"]
    expected = {(r.doc_id, r.source): r.copies for r in mix_sources(docs).collect() if r.copies}
    found = {(r.doc_id, r.source): r["count"] for r in mixed.groupBy("doc_id", "source").count().collect()}
    assert found == expected


def test_quality_fit_reads_whole_texts(spark):
    """Only the ends of the labelled texts differ between the two fits."""
    start = "the same plain words come first in every text of this test and say nothing about it " * 80
    ends = {1: "Here a calm sentence ends, and another one begins. ", 0: "!!! 99 $$ >> 12 || ## "}
    labels = spark.createDataFrame([(i, i % 2) for i in range(60)], "doc_id long, quality int")

    def fit(told_apart: bool):
        rows = [(i, start + ends[i % 2 if told_apart else 1] * 40) for i in range(60)]
        return fit_quality(spark.createDataFrame(rows, "doc_id long, text string"), labels)

    good, bad = fit(True).scores(pa.array([start + ends[1] * 40, start + ends[0] * 40]))
    assert good > 0.7 > bad
    same = fit(False).scores(pa.array([start + ends[1] * 40, start + ends[0] * 40]))
    assert abs(same[0] - 0.5) < 0.1


def test_secrets_are_found_anywhere_in_long_words(pii_model):
    """The page addresses and secrets are made up for the test."""
    secret = "a8Kd93mZq0Lx72Vb"
    path = "https://shop.example/" + "/".join(["lists", "of", "things"] * 9)
    for text in (f"see {path}?page=2&token={secret} for more", f"{path}/x?a=b&password={secret}", f"{'long/' * 4000}?api_key={secret}&next=1 end"):
        found = [text[start:end] for kind, start, end in find_spans(pii_model, [text])[0][1] if kind == "secret"]
        assert len(found) == 1 and secret in found[0] and len(found[0]) < 40, found
    assert find_spans(pii_model, [f"see {path}?page=2&order=name for more"]) == [([], [])]
