"""Rule-based text quality, line by line.

Each line is judged on its own: by its punctuation, as navigation, and as boilerplate. Lines that fail are
taken out, and a document is rejected when too much of its text goes with them. One bad block then costs a
good document little, while a document made of such lines is gone.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from txstream.llm.words import Words, characters, ngrams, text_slices

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
WINDOW_WORDS = 3
# A document is rejected when the lines taken out hold more than this share of its words.
MAX_LOST_SHARE = 0.5

SYMBOLS = "#*$%&|<>"
SPACE = " \t\n\x0b\x0c\r"

# Signs per word from which a line is markup or shouting rather than prose, and marks that part menu items.
MAX_SIGNS_PER_WORD = 0.9
MAX_SEPARATORS_PER_WORD = 0.3
# In a line of at least this many words, one word may make up this share at most.
MIN_VARIED_WORDS = 10
MAX_SAME_WORD_SHARE = 0.4

_WORD = re.compile(r"[^ \t\n\x0b\x0c\r]+")
_SIGNS = re.compile(r"[!?#*$%&|<>=_~^@{}\[\]\\/]")
_SEPARATORS = re.compile(r"(?:^|\s)[|»>•·/](?=\s|$)")
# Whole phrases of notices and buttons. A subject that prose can be about, such as cookies, is none by itself.
_BOILERPLATE = re.compile(
    r"(?i)\b(all rights reserved|terms of (use|service)|privacy policy|cookie policy|(accept|uses?|our) cookies|"
    r"licensed under|subscribe to (our|the|this)|sign (in|up) (to|for|with|now)|log ?in (to|with|now)|click here|"
    r"(enable|requires?|without) javascript|javascript is (disabled|required)|copyright (\(c\)|\d{4}|notice|holders?))\b|©|"
    r"^\W*(sign (in|up)|log ?in|copyright|cookies|subscribe)\W*$"
)
MAX_BOILERPLATE_WORDS = 30

SCHEMA = (
    "doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "n_lost_words long, base_failed boolean, kept boolean, clean_text string"
)


def line_failure(line: str) -> str | None:
    """The rule that a line with at least one word breaks: ``punctuation``, ``navigation``, ``boilerplate`` or none."""
    words = _WORD.findall(line)
    if len(_SEPARATORS.findall(line)) > MAX_SEPARATORS_PER_WORD * len(words):
        return "navigation"
    if len(_SIGNS.findall(line)) > MAX_SIGNS_PER_WORD * len(words):
        return "punctuation"
    if len(words) <= MAX_BOILERPLATE_WORDS and _BOILERPLATE.search(line):
        return "boilerplate"
    if len(words) >= MIN_VARIED_WORDS:
        if max(Counter(words).values()) > MAX_SAME_WORD_SHARE * len(words):
            return "boilerplate"
    return None


def clean_text(text: str | None) -> str:
    """``text`` without the lines that break a rule; lines without words stay."""
    return "\n".join(line for line in (text or "").split("\n") if not line.strip(SPACE) or not line_failure(line))


def _lines(text: str | None) -> tuple[int, int, str]:
    """Lines that repeat an earlier one, and the text left by taking out lines that break a rule, with its words."""
    lines = [line for line in (text or "").split("\n") if line.strip(SPACE)]
    clean = clean_text(text)
    return len(lines) - len(set(lines)), len(_WORD.findall(clean)), clean


def _repeated_words(hashes: np.ndarray) -> int:
    """Words in windows of three words that occur more than once, the first time included."""
    if len(hashes) < WINDOW_WORDS:
        return 0
    _, group, counts = np.unique(ngrams(hashes, WINDOW_WORDS), return_inverse=True, return_counts=True)
    starts = np.flatnonzero(counts[group] > 1)
    covered = np.zeros(len(hashes), dtype=bool)
    for place in range(WINDOW_WORDS):
        covered[starts + place] = True
    return int(covered.sum())


def _judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    symbol = np.zeros(256, dtype=bool)
    symbol[list(SYMBOLS.encode())] = True
    for batch in batches:
        for part in text_slices(batch):
            words = Words(part["text"])
            before = characters(words)
            in_words = np.concatenate([[0], np.cumsum(before[words.ends] - before[words.starts])])[words.rows]
            symbols = np.concatenate([[0], np.cumsum(symbol[words.data])])[words.offsets]
            n_words = np.diff(words.rows)
            repeated = np.array([_repeated_words(words.hashes[a:b]) for a, b in zip(words.rows[:-1], words.rows[1:], strict=True)])
            duplicates, left, clean = zip(*map(_lines, part["text"].to_pylist()), strict=True)
            lost = n_words - np.array(left)
            failed = (n_words < MIN_WORDS) | (100 * repeated > MAX_REPEATED_PERCENT * n_words)
            kept = ~failed & (lost <= MAX_LOST_SHARE * n_words)
            counts = [n_words, np.diff(in_words), np.diff(symbols), np.array(duplicates), repeated, lost]
            yield pa.RecordBatch.from_arrays(
                [part["doc_id"], *(pa.array(c.astype(np.int64)) for c in counts), pa.array(failed), pa.array(kept), pa.array(clean, pa.string())],
                names=[column.split()[0] for column in SCHEMA.split(", ")],
            )


def judge_documents(docs: DataFrame) -> DataFrame:
    """Take the lines that break a rule out of each row of ``docs`` (``doc_id``, ``text``), and judge it by what is left.

    Returns ``doc_id, n_words, word_chars`` (characters in words), ``n_symbols`` (of ``#*$%&|<>``),
    ``n_dup_lines`` (lines with a word that equal an earlier one), ``n_repeat_words`` (words in runs of three
    that occur again), ``n_lost_words`` (taken out with their lines), ``base_failed`` (fewer than 50 words, or
    more than half of them repeated), ``kept`` and ``clean_text``, the text without those lines. The other counts
    are of the whole text. Null texts have no words and fail. Other columns are ignored.
    """
    return docs.selectExpr("cast(doc_id as long) as doc_id", "cast(text as string) as text").mapInArrow(_judge, SCHEMA)
