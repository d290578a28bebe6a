"""Personal data in text: patterns for plain forms, and a conditional random field for the others.

Patterns find e-mail addresses, IP addresses, card numbers and phone numbers in their usual forms. A
linear-chain conditional random field over the shapes of words adds what they miss: numbers without a
country code, spelled-out addresses, passwords and keys. It labels every word of a text. What a word says for
each label depends on the word alone, so it is computed once for all places where the word stands.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from hashlib import sha256
from itertools import chain
from string import ascii_lowercase, ascii_uppercase, digits, whitespace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from txstream.llm.crf import ChainModel, train_chain
from txstream.llm.pii_examples import EXAMPLES
from txstream.llm.words import text_slices

PATTERN_KINDS = ("email", "ip", "card", "phone")
KINDS = (*PATTERN_KINDS, "secret")
VARIANTS = 6

Span = tuple[str, int, int]

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A match starts at the first of a run of digits and takes the whole run; saying so keeps long runs cheap.
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_WORD = re.compile(r"\S+")
# Longer words, such as addresses of web pages, are judged part by part.
LONGEST_WORD = 80
_PARTS = re.compile(r"[^/?&;,|]+")
_SIGNS = str.maketrans(digits + ascii_uppercase + ascii_lowercase, "9" * 10 + "A" * 26 + "a" * 26)
# Shapes that say all about a word, unless it is a cue.
_PLAIN_SHAPE = re.compile(r"[^0-9=:(\[{]{3,}")
_SPELLED_AT = re.compile(r"(?<=\w)[(\[{]at[)\]}](?=\w)", re.IGNORECASE)
_NAMES_SECRET = re.compile(r"(?:passw(?:or)?d|passphrase|pwd|secret|token|api_?key)[\"']?[=:]", re.IGNORECASE)
# Words that only link the one before them to the next.
_LINKS = frozenset(("=", ":", "is", "at"))
_PART_ENDS = re.compile(r"[\s,;|]|\Z")
_EDGES = "\"'()[]{}<>,;:!?."


def _emails(text: str) -> Iterator[tuple[int, int]]:
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            done = domain.end()
            yield start, done
        at = text.find("@", max(done, at + 1))


def _passes_luhn(digits: str) -> bool:
    total = sum(int(d) for d in digits[-1::-2]) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return total % 10 == 0


def pattern_spans(text: str) -> list[Span]:
    """Personal data in its usual forms, by place, then kind. Kinds may overlap each other."""
    found = [("email", *span) for span in _emails(text)]
    for match in _IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part) <= 255 for part in match[0].split(".")):
            found.append(("ip", *match.span()))
    for match in _CARD.finditer(text):
        digits = re.sub("[ -]", "", match[0]) if match.end() - match.start() < 40 else ""
        if 14 <= len(digits) <= 19 and _passes_luhn(digits):
            found.append(("card", *match.span()))
    for match in _PHONE.finditer(text):
        if 10 <= sum(c.isdigit() for c in match[0]) <= 15:
            found.append(("phone", *match.span()))
    return sorted(found, key=lambda span: (span[1], PATTERN_KINDS.index(span[0])))


def _shape(word: str) -> str:
    """``(713)`` becomes ``(999)``, ``Mail4`` ``Aaaa9``; non-ASCII letters count as small ones."""
    word = word.translate(_SIGNS)
    return word if word.isascii() else re.sub(r"[^\W\d_A]", "a", word)


def _word_features(word: str) -> list[str]:
    word = _SPELLED_AT.sub("@", word)
    shape = _shape(word)
    short = re.sub(r"(.)\1+", r"\1", shape)
    n_digits = shape.count("9")
    # How many letters a word has says nothing: passwords are as long as other words.
    shape = shape if n_digits else short
    bare = shape.strip(_EDGES)
    mixed = len(bare) >= 12 and n_digits and ("a" in bare or "A" in bare)
    return [
        f"shape={shape[:24]}",
        f"bare={bare[:24]}",
        f"short={short[:16]}",
        f"digits={min(n_digits, 20)}",
        f"length={min(len(word) // 4, 6)}",
        f"at={'@' in word}",
        f"assigned={bool(re.search(_NAMES_SECRET.pattern + '.', word, re.IGNORECASE))}",
        f"mixed={bool(mixed)}",
        f"dots={min(word.count('.'), 4)}",
    ]


def _near_features(side: str, word: str) -> list[str]:
    shape = re.sub(r"(.)\1+", r"\1", _shape(word[-16:] if side == "before" else word[:16]))
    cue = word.lower().strip(_EDGES + "=") if len(word) < 12 else ""
    return [f"{side}={shape}", f"{side}:{cue}", f"{side} names={bool(_NAMES_SECRET.search(word[-16:]))}"]


def _before_features(word: str) -> list[str]:
    return _near_features("before", word)


def _after_features(word: str) -> list[str]:
    return _near_features("after", word)


def _words_before(words: list[str]) -> list[str]:
    """The word before each; a link comes with the word before it."""
    return ["", *(one + two if two in _LINKS else two for one, two in zip(["", *words], words[:-1]))][: len(words)]


def _words_after(words: list[str]) -> list[str]:
    return [*words[1:], ""][: len(words)]


def train_pii_model(examples: list[str] = EXAMPLES) -> ChainModel:
    """Train on sentences with ``[kind|text]`` marks, each with several draws of random digits."""
    random = np.random.default_rng(7)
    sequences, labels = [], []
    for example in examples:
        for variant in range(VARIANTS):
            text, spans = "", []
            for plain, kind, marked in re.findall(r"([^\[]*)(?:\[(\w+)\|([^\]]*)\])?", example):
                text += plain
                if kind:
                    spans.append((len(text), len(text) + len(marked), 1 + KINDS.index(kind)))
                    text += marked
            if variant:
                text = re.sub(r"[0-9]", lambda _: str(random.integers(10)), text)
                # The same address with other brackets.
                text = text.replace("(at)", ("(at)", "[at]", "{at}")[variant % 3])
            words = text.split()
            around = zip(words, _words_before(words), _words_after(words), strict=True)
            sequences.append([_word_features(word) + _before_features(before) + _after_features(after) for word, before, after in around])
            places = [match.span() for match in _WORD.finditer(text)]
            labels.append([next((label for a, b, label in spans if a < end and start < b), 0) for start, end in places])
    return train_chain(sequences, labels, len(KINDS) + 1)


class _Vocabulary(dict):
    """A number for each word, and what words of this number say for each label of themselves and their neighbours.

    A new word is scored when it is first looked up.
    """

    def __init__(self, model: ChainModel):
        super().__init__()
        self.model = model
        self.cues = {name.partition(":")[2] for name in model.features if name.startswith(("before:", "after:"))}
        self.rows: list[list[np.ndarray]] = []

    def __missing__(self, word: str) -> int:
        shape = _shape(word)
        if shape != word and _PLAIN_SHAPE.fullmatch(shape) and word.lower().strip(_EDGES) not in self.cues:
            place = self[shape]
        else:
            place = len(self.rows)
            self.rows.append([self.model.score(features(word)) for features in (_word_features, _before_features, _after_features)])
        self[word] = place
        return place


def _words(text: str) -> list[str]:
    words = text.split()
    if max(map(len, words), default=0) <= LONGEST_WORD:
        return words
    return [part for word in words for part in (_PARTS.findall(word) if len(word) > LONGEST_WORD else [word])]


def _places(text: str) -> list[tuple[int, int]]:
    """Where each of ``_words`` stands."""
    places = [match.span() for match in _WORD.finditer(text)]
    if max((end - start for start, end in places), default=0) <= LONGEST_WORD:
        return places
    return [
        part
        for start, end in places
        for part in ([match.span() for match in _PARTS.finditer(text, start, end)] if end - start > LONGEST_WORD else [(start, end)])
    ]


def _labels(model: ChainModel, texts: list[str]) -> list[np.ndarray]:
    """The label of each word of each text."""
    by_text = [_words(text) for text in texts]
    lengths = np.array([len(own) for own in by_text], dtype=np.int64)
    words = list(chain.from_iterable(by_text))
    if not words:
        return [np.empty(0, np.int64) for _ in texts]
    known = _Vocabulary(model)
    own = np.fromiter(map(known.__getitem__, words), np.int64, len(words))
    ends = np.cumsum(lengths)
    starts, ends = (ends - lengths)[lengths > 0], ends[lengths > 0]
    before, after = np.roll(own, 1), np.roll(own, -1)
    before[starts] = after[ends - 1] = known[""]
    linked = np.isin(own, [known[link] for link in _LINKS])
    linked[starts] = linked[ends - 1] = False
    for place in np.flatnonzero(linked):
        before[place + 1] = known[words[place - 1] + words[place]]
    rows = np.array(known.rows)
    scores = rows[own, 0] + rows[before, 1] + rows[after, 2]
    return np.split(model.decode_rare(scores, lengths), np.cumsum(lengths)[:-1])


def _matched_parts(text: str, by_pattern: list[Span]) -> list[tuple[int, int]]:
    """Where patterns matched, with what hangs on to the matches, such as a port; by place, without overlaps."""
    parts, done = [], 0
    for _, start, end in by_pattern:
        if end > done:
            start = max(start, done)
            while start > done and not _PART_ENDS.match(text, start - 1, start):
                start -= 1
            done = _PART_ENDS.search(text, end).start()
            parts.append((start, done))
    return parts


def _model_spans(text: str, labels: np.ndarray, by_pattern: list[Span]) -> Iterator[Span]:
    """Neighbouring words with the same label, as spans; pattern matches are cut out of them."""
    places = _places(text)
    matched = _matched_parts(text, by_pattern)
    marked = np.flatnonzero(labels)
    at = 0
    for group in np.split(marked, np.flatnonzero((np.diff(marked) > 1) | (np.diff(labels[marked]) != 0)) + 1):
        kind, first, last = KINDS[labels[group[0]] - 1], places[group[0]][0], places[group[-1]][1]
        while at < len(matched) and matched[at][1] <= first:
            at += 1
        while at < len(matched) and matched[at][0] < last:
            yield from _trimmed(text, kind, first, matched[at][0])
            first = matched[at][1]
            if first >= last:
                break
            at += 1
        yield from _trimmed(text, kind, first, last)


def _trimmed(text: str, kind: str, first: int, last: int) -> Iterator[Span]:
    """The span without signs around it, if anything is left that can be of its kind."""
    inner = text[first:last] if first < last else ""
    if kind == "secret" and "=" in inner:
        first = text.index("=", first) + 1
    inner = text[first:last] if inner else ""
    first += len(inner) - len(inner.lstrip("\"'<[{,;:!?.|" + whitespace))
    last -= len(inner) - len(inner.rstrip("\"'>]},;:!?.|" + whitespace))
    if kind == "card" and not _passes_luhn(re.sub(r"[^0-9]", "", inner)):
        return
    if first < last and any(map(str.isalnum, inner)):
        yield kind, first, last


def find_spans(model: ChainModel, texts: list[str]) -> list[tuple[list[Span], list[Span]]]:
    """For each text the spans found by patterns, and those that the model adds beside them."""
    found = []
    for text, labels in zip(texts, _labels(model, texts), strict=True):
        by_pattern = pattern_spans(text)
        found.append((by_pattern, list(_model_spans(text, labels, by_pattern)) if labels.any() else []))
    return found


def _joined(spans: list[Span]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)


def _by_place(spans: list[Span]) -> list[Span]:
    return sorted(spans, key=lambda span: (span[1], KINDS.index(span[0])))


def _texts(part: pa.RecordBatch) -> list[str]:
    return pc.fill_null(part["text"], "").to_pylist()


def find_personal_data(docs: DataFrame, model: ChainModel) -> DataFrame:
    """Personal data in each row of ``docs`` (``doc_id``, ``text``).

    Returns ``doc_id``; ``n_email, n_ip, n_card, n_phone``, the counts found by patterns; ``base_sha256``, a
    digest of these spans; and ``spans``, all spans with those that the model adds. Spans are written as
    ``kind:start:end``, in characters, end excluded, joined by commas. Null counts as an empty text.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch):
                found = find_spans(model, _texts(part))
                counts = [pa.array([sum(kind == k for k, _, _ in base) for base, _ in found], pa.int64()) for kind in PATTERN_KINDS]
                yield pa.RecordBatch.from_arrays(
                    [
                        part["doc_id"],
                        *counts,
                        pa.array([sha256(_joined(base).encode()).hexdigest() for base, _ in found], pa.string()),
                        pa.array([_joined(_by_place(base + more)) for base, more in found], pa.string()),
                    ],
                    names=["doc_id", *(f"n_{kind}" for kind in PATTERN_KINDS), "base_sha256", "spans"],
                )

    counts = ", ".join(f"n_{kind} long" for kind in PATTERN_KINDS)
    docs = docs.selectExpr("cast(doc_id as long) as doc_id", "cast(text as string) as text")
    return docs.mapInArrow(run, f"doc_id long, {counts}, base_sha256 string, spans string")


def masked(text: str, spans: list[Span]) -> str:
    """``text`` with each span replaced by its kind in capitals, as ``<EMAIL>``; overlapping spans become one."""
    parts, done = [], 0
    for kind, start, end in _by_place(spans):
        if start >= done:
            parts += [text[done:start], f"<{kind.upper()}>"]
        done = max(done, end)
    return "".join([*parts, text[done:]])


def mask_personal_data(docs: DataFrame, model: ChainModel) -> DataFrame:
    """``docs`` with personal data in ``text`` masked; all rows and columns stay, null texts stay null."""

    def mask() -> Callable:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for part in text_slices(batch):
                    texts = _texts(part)
                    clean = [masked(text, base + more) for text, (base, more) in zip(texts, find_spans(model, texts), strict=True)]
                    column = part.schema.get_field_index("text")
                    column_type = part.schema.field(column).type
                    clean = pc.if_else(pc.is_null(part["text"]), pa.scalar(None, column_type), pa.array(clean, column_type))
                    yield part.set_column(column, part.schema.field(column), clean)

        return run

    return docs.mapInArrow(mask(), docs.schema)
