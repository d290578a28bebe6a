"""The main text of web pages, found by a conditional random field over a page's blocks.

A page is cut into blocks: runs of text without a block-level tag in between. Each block is described by the
tags, classes and ids around it and by its text; a linear chain over the blocks, trained on labelled pages,
decides which belong to the article.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html import unescape

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from txstream.llm.crf import ChainModel, train_chain
from txstream.llm.html_examples import PAGES
from txstream.llm.words import text_slices

VARIANTS = 6

_TAG = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<close>/?)(?P<name>[a-zA-Z][a-zA-Z0-9:-]*)(?P<rest>(?:[^>\"']|\"[^\"]*\"|'[^']*')*+(?=>|\Z)|[^>]*+)>?"
    r"|<[!?/][^>]*+>?",
    re.DOTALL,
)
_NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.IGNORECASE)
# Elements whose content is no text of the page.
_SKIPPED = frozenset("script style noscript template title textarea select svg iframe object".split())
_VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
_INLINE = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong "
    "sub sup time tt u var wbr img br".split()
)
# An element of the left kind ends where one of the right kinds begins inside it.
_ENDED_BY = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "td": {"td", "th", "tr"}, "th": {"td", "th", "tr"}, "tr": {"tr"}}

Block = tuple[str, frozenset, float]


def blocks(html: str) -> Iterator[Block]:
    """Text, features of the elements around it, and share of link text, for each block that has text."""
    stack: list[tuple[str, frozenset]] = [("", frozenset())]
    parts: list[str] = []
    linked = 0
    around: frozenset = frozenset()
    place = 0

    def ended() -> Iterator[Block]:
        text = " ".join(unescape("".join(parts)).split())
        if text:
            yield text, around, linked / max(1, sum(map(len, parts)))

    def add(text: str) -> None:
        nonlocal around, linked
        if text and not parts:
            around = stack[-1][1]
        if text:
            parts.append(text)
            linked += len(text) if "tag=a" in stack[-1][1] else 0

    def leave(name: str) -> None:
        for depth in range(len(stack) - 1, 0, -1):
            if stack[depth][0] == name:
                del stack[depth:]
                return

    while (match := _TAG.search(html, place)) is not None:
        add(html[place : match.start()])
        place = match.end()
        name = (match["name"] or "").lower()
        if not name:
            continue
        if name not in _INLINE:
            yield from ended()
            parts, linked = [], 0
        elif name == "br":
            add(" ")
        if match["close"]:
            leave(name)
        elif name in _SKIPPED:
            end = re.compile(rf"</{name}\b[^>]*>?", re.IGNORECASE).search(html, place)
            place = end.end() if end else len(html)
        elif name not in _VOID:
            open_names = [opened for opened, _ in stack[-4:]]
            if name not in _INLINE and "p" in open_names:
                leave("p")
            for opened in open_names:
                if name in _ENDED_BY.get(opened, ()):
                    leave(opened)
            words = {w for found in _NAMES.findall(match["rest"]) for w in re.split(r"[^a-z]+", "".join(found).lower()) if w}
            stack.append((name, stack[-1][1] | {f"tag={name}"} | {f"name={w}" for w in words}))
    add(html[place:])
    yield from ended()


def _text_features(text: str, link_share: float) -> tuple[str, ...]:
    words = text.count(" ") + 1
    return (
        f"words={min(int(np.log2(words)), 6)}",
        f"linked={link_share > 0.5}",
        f"sentence={text[-1] in '.!?…'}",
        f"rights={text[0] == '©'}",
    )


def train_main_text_model(pages: list[str] = PAGES) -> ChainModel:
    """Train on pages whose article blocks start with ``*``, each with several draws of text lengths."""
    random = np.random.default_rng(11)
    draw = {
        "{p}": lambda: ("lorem ipsum dolor " * int(random.integers(2, 30))).strip() + str(random.choice([".", ".", "!", ""])),
        "{w}": lambda: str(random.choice(["lorem", "lorem ipsum", "ipsum dolor sit"])),
    }
    sequences, labels = [], []
    for page in pages:
        for _ in range(VARIANTS):
            filled = re.sub(r"\{[pw]\}", lambda match: draw[match[0]](), page)
            found = list(blocks(filled))
            sequences.append([[*around, *_text_features(text.lstrip("*"), share)] for text, around, share in found])
            labels.append([int(text.startswith("*")) for text, _, _ in found])
    return train_chain(sequences, labels, 2)


def main_texts(model: ChainModel, pages: list[str]) -> list[str]:
    """The article of each page: its blocks in page order, joined by one space; empty if there is none."""
    found = [list(blocks(page)) for page in pages]
    known: dict[object, np.ndarray] = {}

    def score(features: frozenset | tuple) -> np.ndarray:
        if features not in known:
            known[features] = model.score(features)
        return known[features]

    scores = np.array([score(around) + score(_text_features(text, share)) for page in found for text, around, share in page])
    lengths = np.array([len(page) for page in found], dtype=np.int64)
    labels = model.decode(scores.reshape(-1, 2), lengths)
    own = np.split(labels, np.cumsum(lengths)[:-1])
    return [" ".join(block[0] for block, kept in zip(page, keep, strict=True) if kept) for page, keep in zip(found, own, strict=True)]


def extract_main_text(pages: DataFrame, model: ChainModel) -> DataFrame:
    """``page_id, url, text, n_chars`` for each row of ``pages`` (``page_id``, ``url``, ``html``).

    Character references are decoded and white space becomes one space. Null html and pages without an
    article give an empty text. Other columns are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "html"):
                texts = main_texts(model, pc.fill_null(part["html"], "").to_pylist())
                yield pa.RecordBatch.from_arrays(
                    [part["page_id"], part["url"], pa.array(texts, pa.string()), pa.array([len(t) for t in texts], pa.int64())],
                    names=["page_id", "url", "text", "n_chars"],
                )

    pages = pages.selectExpr("cast(page_id as long) as page_id", "cast(url as string) as url", "cast(html as string) as html")
    return pages.mapInArrow(run, "page_id long, url string, text string, n_chars long")
