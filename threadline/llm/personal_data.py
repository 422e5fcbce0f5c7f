"""Personal data in texts: e-mail and IP addresses, payment cards and phone numbers, also disguised ones.

Plain identifiers are found in the text as it is. Disguised ones are found in
a normalised copy, made by a chain of small transducers: look-alike letters and
full-width characters become ASCII, spelled digits become digits, and "at" and
"dot" become signs. Each transducer carries the source span of every character
it puts out, so that a find in the copy names its place in the source.
Positions are code points, the end exclusive.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, functions as F

from .ragged import replaced, text_slices

KINDS = ("email", "ip", "card", "phone")

# Cyrillic and Greek letters, each with the Latin letter that it looks like.
LOOKALIKES = {
    "а": "a", "с": "c", "ԁ": "d", "е": "e", "һ": "h", "і": "i", "ј": "j", "ӏ": "l", "о": "o", "р": "p",
    "ԛ": "q", "ѕ": "s", "ԝ": "w", "х": "x", "у": "y", "А": "A", "В": "B", "С": "C", "Е": "E", "Н": "H",
    "І": "I", "Ј": "J", "К": "K", "М": "M", "О": "O", "Р": "P", "Ѕ": "S", "Т": "T", "Х": "X", "У": "Y",
    "α": "a", "ι": "i", "κ": "k", "ν": "v", "ο": "o", "ρ": "p", "υ": "u", "Α": "A", "Β": "B", "Ε": "E",
    "Ζ": "Z", "Η": "H", "Ι": "I", "Κ": "K", "Μ": "M", "Ν": "N", "Ο": "O", "Ρ": "P", "Τ": "T", "Υ": "Y",
    "Χ": "X",
}
# Digits in English, German, French and Spanish. Words that are also articles (un, una) are left out.
SPELLED = {
    "0": "zero oh null zéro cero", "1": "one eins uno", "2": "two zwei zwo deux dos",
    "3": "three drei trois tres", "4": "four vier quatre cuatro", "5": "five fünf cinq cinco",
    "6": "six sechs seis", "7": "seven sieben sept siete", "8": "eight acht huit ocho",
    "9": "nine neun neuf nueve", "+": "plus",
}
DIGIT_OF = {word: digit for digit, words in SPELLED.items() for word in words.split()}
WORD = "(?:" + "|".join(sorted(DIGIT_OF, key=len, reverse=True)) + ")"
DOT = r"(?: ?[\[({] ?(?:dot|punkt|point|punto|\.) ?[\])}] ?| (?:dot|punkt|point|punto) )"

SIGNS = {ord(a): b for a, b in LOOKALIKES.items()} | {c: chr(c - 0xFEE0) for c in range(0xFF01, 0xFF5F)}
# Spelled digits that dots set apart belong together, as in "one nine two dot one six eight dot zero dot one".
DIGITS = rf"\b{WORD}(?:[ -]{WORD})*\b"
OCTET = rf"(?:\b{WORD}(?:[ -]{WORD}){{0,2}}\b|\b[0-9]{{1,3}}\b)"
BETWEEN_DOTS = re.compile(rf"(?i){OCTET}(?:(?:{DOT}|\.){OCTET}){{3}}"
                          rf"|(?:{DOT}|\.){DIGITS}(?={DOT}|\.)")
DIGITS_RUN = re.compile(rf"(?i){DIGITS}")
SPELLED_RUN = re.compile(rf"(?i)\b{WORD}(?:[ -]{WORD}){{2,}}\b")
SPELLED_ONE = re.compile(rf"(?i)plus[ -]|{WORD}")
AT = re.compile(rf"(?i) ?[\[({{] ?(?:at|@) ?[\])}}] ?| at (?=[a-z0-9-]+{DOT}[a-z0-9])")
DOTS = re.compile(rf"(?i)(?<=[a-z0-9-]){DOT}(?=[a-z0-9])")
#: Any sign of a disguise, for a quick look at whole columns.
DISGUISED = (rf"(?i)[{''.join(LOOKALIKES)}\x{{FF01}}-\x{{FF5E}}]|{DOT}|[\[({{] ?(?:at|@) ?[\])}}]"
             rf"|\b{WORD}(?:[ -]{WORD}){{2}}|\b{WORD}\.(?:{WORD}|[0-9])|[0-9]\.{WORD}\b")

LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
# Possessive repeats match the same as plain ones here and stay linear on long runs.
DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")


def emails(text: str) -> Iterator[tuple[int, int]]:
    free = 0
    at = text.find("@")
    while at >= 0:
        start = at
        while start > free and text[start - 1] in LOCAL:
            start -= 1
        free = max(free, start)
        if start < at and (domain := DOMAIN.match(text, at + 1)):
            free = domain.end()
            yield start, free
        at = text.find("@", max(at + 1, free))


def luhn(digits: str) -> bool:
    doubled = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 if d > 9 else d for d in doubled)) % 10 == 0


def is_ip(match: str) -> bool:
    return all(len(part := p.lstrip("0")) < 4 and int(part or 0) < 256 for p in match.split("."))


def is_card(match: str) -> bool:
    digits = match.replace(" ", "").replace("-", "")
    return 12 <= len(digits) <= 19 and luhn(digits)


def is_phone(match: str) -> bool:
    return 9 <= sum(map(str.isdigit, match)) <= 15


def plain_spans(text: str) -> list[tuple[int, int, str]]:
    """(start, end, kind) of the identifiers that are written openly, in order."""
    found = [(a, b, 0) for a, b in emails(text)]
    for kind, (pattern, valid) in enumerate(((IP, is_ip), (CARD, is_card), (PHONE, is_phone)), 1):
        found += [(*m.span(), kind) for m in pattern.finditer(text) if valid(m[0])]
    return [(a, b, KINDS[k]) for a, b, k in sorted(found, key=lambda s: (s[0], s[2]))]


def rewrite(text: str, spans: np.ndarray,
            edits: Iterable[tuple[int, int, str]]) -> tuple[str, np.ndarray]:
    """One transducer: (start, end, new text) edits, every new character keeping the span it stands for."""
    parts, sources, at = [], [], 0
    for start, end, new in edits:
        parts += [text[at:start], new]
        sources += [spans[at:start], np.tile([[spans[start][0], spans[end - 1][1]]], (len(new), 1))]
        at = end
    return "".join([*parts, text[at:]]), np.concatenate([*sources, spans[at:]])


def digits_between_dots(text: str) -> Iterator[tuple[int, int, str]]:
    """Edits that turn spelled digits between dots into one number, without the spaces."""
    for part in BETWEEN_DOTS.finditer(text):
        for run in DIGITS_RUN.finditer(text, *part.span()):
            yield *run.span(), "".join(DIGIT_OF[w.lower()] for w in re.split("[ -]", run[0]))


def spelled_digits(text: str) -> Iterator[tuple[int, int, str]]:
    """Edits that turn three or more spelled digits in a row into digits."""
    for run in SPELLED_RUN.finditer(text):
        for word in SPELLED_ONE.finditer(text, *run.span()):
            yield *word.span(), DIGIT_OF[word[0].strip(" -").lower()]


def normalised(text: str) -> tuple[str, np.ndarray]:
    """The text without disguises, and the source span of each of its characters."""
    spans = np.arange(len(text))[:, None] + np.array([0, 1])
    text = text.translate(SIGNS)
    text, spans = rewrite(text, spans, digits_between_dots(text))
    text, spans = rewrite(text, spans, spelled_digits(text))
    text, spans = rewrite(text, spans, ((*m.span(), "@") for m in AT.finditer(text)))
    return rewrite(text, spans, ((*m.span(), ".") for m in DOTS.finditer(text)))


def disguised_spans(text: str, known: list[tuple[int, int, str]]) -> list[tuple[int, int, str]]:
    """Identifiers of the normalised text that reach beyond the spans in `known`, which they may overlap."""
    plain, spans = normalised(text)
    if plain == text:
        return []
    taken = np.zeros(len(text) + 1, dtype=bool)
    for a, b, _ in known:
        taken[a:b] = True
    found = [(int(spans[a][0]), int(spans[b - 1][1]), kind) for a, b, kind in plain_spans(plain)]
    return [span for span in found if not taken[span[0]:span[1]].all()]


def all_spans(texts: pa.Array) -> list[list[tuple[int, int, str, bool]]]:
    """(start, end, kind, disguised) of every text, in order."""
    plain = pc.fill_null(pc.match_substring_regex(texts, "[@0-9]"), False).to_pylist()
    hidden = pc.fill_null(pc.match_substring_regex(texts, DISGUISED), False).to_pylist()
    out = []
    for i, text in enumerate(texts):
        if not (plain[i] or hidden[i]):
            out.append([])
            continue
        text = text.as_py()
        known = plain_spans(text) if plain[i] else []
        spans = [(*s, False) for s in known]
        if hidden[i]:
            spans += [(*s, True) for s in disguised_spans(text, known)]
            spans.sort(key=lambda s: (s[0], KINDS.index(s[2])))
        out.append(spans)
    return out


SPAN = pa.struct([("start", pa.int64()), ("end", pa.int64()), ("kind", pa.string()), ("disguised", pa.bool_())])


def found(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(doc_id, spans) of every text; `spans` is an array of (start, end, kind, disguised), in order.

    Null and empty texts have no spans.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text"):
            rows = [[dict(zip(("start", "end", "kind", "disguised"), s)) for s in spans]
                    for spans in all_spans(batch.column("text"))]
            yield pa.record_batch([batch.column("doc_id"), pa.array(rows, pa.list_(SPAN))],
                                  names=["doc_id", "spans"])

    rows = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
    return rows.mapInArrow(
        run, "doc_id long, spans array<struct<start: long, end: long, kind: string, disguised: boolean>>")


def masked(text: str, spans: list[tuple[int, int, str, bool]]) -> str:
    """The text with a label such as [EMAIL] in place of every span; overlapping spans get one label, that of the first."""
    parts, at = [], 0
    for start, end, kind, _ in spans:
        if start >= at:
            parts += [text[at:start], f"[{kind.upper()}]"]
        at = max(at, end)
    return "".join([*parts, text[at:]])


def redacted(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """All columns of `docs`, with labels in place of personal data in the texts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, text_column):
            texts = batch.column(text_column)
            spans = all_spans(texts)
            hit = pa.array([bool(s) for s in spans], pa.bool_())
            changed = [masked(t, s) for t, s in zip(texts.filter(hit).to_pylist(), filter(None, spans))]
            yield batch.set_column(batch.schema.get_field_index(text_column), text_column,
                                   replaced(texts, hit, changed))

    return docs.mapInArrow(run, docs.schema)
