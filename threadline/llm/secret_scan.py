"""Secrets in texts: passwords and tokens after their names, access keys, long hexadecimal strings, random strings.

The first three kinds have known forms. Random strings are told by how badly a tokenizer packs them:
a byte-pair vocabulary holds the common parts of words and names, so these take several characters
per token, while a random string takes hardly more than one. Strings that look random for a good
reason (digests, UUIDs, numbers, embedded data) are left out first.
Positions are code points, the end exclusive.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, functions as F

from .personal_data import masked
from .ragged import replaced, text_slices

KINDS = ("assign", "access", "hex", "random")

ASSIGN = re.compile(r"(?:password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)", re.I | re.A)
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
#: A string that may be random: at least 16 characters of the usual encodings, not part of a word in another script.
STRING = re.compile(r"(?<![\w+/=-])[A-Za-z0-9+/_=-]{16,}+(?!\w)")
#: Random by nature, yet no secret: digests by their lengths, UUIDs, numbers with separators, integrity hashes.
KNOWN = re.compile(r"(?:[0-9A-Fa-f]{32}|[0-9A-Fa-f]{40}|[0-9A-Fa-f]{56}|[0-9A-Fa-f]{64}|[0-9A-Fa-f]{96}|[0-9A-Fa-f]{128}"
                   r"|(?i:[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12})|[0-9+/_=-]+|sha(?:256|384|512)-[A-Za-z0-9+/]+=*)")
#: Words, each of one case or with a capital in front, joined by signs.
JOINED_WORDS = re.compile(r"[+/_=-]*(?:(?:[A-Z]?[a-z]+|[A-Z]+)(?:[+/_=-]+|$))+")
#: Any sign of a find, for a quick look at whole columns.
SIGNS = r"(?i)passw|secret|token|api_?key|AKIA|[A-Za-z0-9+/_=-]{16}"
#: How the vocabulary's tokenizer splits a text before it looks for tokens.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def token_counter(ranks: dict[bytes, int]) -> Callable[[str], int]:
    """Counts the tokens of a string; long strings are counted in pieces, which keeps the time in proportion."""
    import tiktoken

    encoding = tiktoken.Encoding("secrets", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
    return lambda text: sum(len(encoding.encode_ordinary(text[i:i + 1000])) for i in range(0, len(text), 1000))


def formed_spans(text: str) -> list[tuple[int, int, str]]:
    """(start, end, kind) of the secrets that have a known form."""
    found = [(*m.span(), "assign") for m in ASSIGN.finditer(text) if len(m[1]) >= 6]
    return found + [(*m.span(), kind) for kind, p in (("access", ACCESS), ("hex", HEX)) for m in p.finditer(text)]


def random_spans(text: str, known: list[tuple[int, int, str]], tokens: Callable[[str], int],
                 characters_per_token: float) -> Iterator[tuple[int, int, str]]:
    """Strings that take fewer characters per token than given and reach beyond the spans in `known`."""
    for m in STRING.finditer(text):
        start, end = m.span()
        if (JOINED_WORDS.fullmatch(m[0]) or KNOWN.fullmatch(m[0]) or text.endswith("base64,", 0, start)
                or any(a <= start and end <= b for a, b, _ in known)):
            continue
        if len(m[0]) < characters_per_token * tokens(m[0]):
            yield start, end, "random"


def scan(docs: DataFrame, vocabulary_file: str, text_column: str, characters_per_token: float, schema,
         build: Callable[[pa.RecordBatch, list], pa.RecordBatch]) -> DataFrame:
    """Maps batches and the ordered spans of their texts through `build`."""
    with open(vocabulary_file, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    # A broadcast value lives as long as the Python worker, so the tokenizer is built once in each.
    shared = docs.sparkSession.sparkContext.broadcast({"ranks": ranks})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = shared.value
        if "tokens" not in held:
            held["tokens"] = token_counter(held["ranks"])
        for batch in text_slices(batches, text_column):
            texts = batch.column(text_column)
            spans = [[] for _ in texts]
            for i in pc.indices_nonzero(pc.fill_null(pc.match_substring_regex(texts, SIGNS), False)).to_pylist():
                text = texts[i].as_py()
                known = formed_spans(text)
                found = known + list(random_spans(text, known, held["tokens"], characters_per_token))
                spans[i] = sorted(found, key=lambda s: (s[0], KINDS.index(s[2])))
            yield build(batch, spans)

    return docs.mapInArrow(run, schema)


def found(docs: DataFrame, vocabulary_file: str, id_column: str = "doc_id", text_column: str = "text",
          characters_per_token: float = 1.9) -> DataFrame:
    """(doc_id, spans) of every text; `spans` is an array of (start, end, kind), in order.

    `vocabulary_file` holds the ranks of a byte-pair vocabulary, one base64 token and rank a line.
    Of random strings of letters and digits, over 99 in 100 stay below 1.9 characters per token.
    Null and empty texts have no spans; repeated rows are searched like any others.
    """
    span = pa.struct([("start", pa.int64()), ("end", pa.int64()), ("kind", pa.string())])

    def build(batch: pa.RecordBatch, spans: list) -> pa.RecordBatch:
        rows = [[dict(zip(("start", "end", "kind"), s)) for s in found] for found in spans]
        return pa.record_batch([batch.column("doc_id"), pa.array(rows, pa.list_(span))], names=["doc_id", "spans"])

    rows = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
    return scan(rows, vocabulary_file, "text", characters_per_token,
                "doc_id long, spans array<struct<start: long, end: long, kind: string>>", build)


def redacted(docs: DataFrame, vocabulary_file: str, text_column: str = "text",
             characters_per_token: float = 1.9) -> DataFrame:
    """All columns of `docs`, with labels such as [ACCESS] in place of secrets in the texts."""

    def build(batch: pa.RecordBatch, spans: list) -> pa.RecordBatch:
        texts, hit = batch.column(text_column), pa.array([bool(s) for s in spans], pa.bool_())
        changed = [masked(t, [(*s, False) for s in found])
                   for t, found in zip(texts.filter(hit).to_pylist(), filter(None, spans))]
        return batch.set_column(batch.schema.get_field_index(text_column), text_column, replaced(texts, hit, changed))

    return scan(docs, vocabulary_file, text_column, characters_per_token, docs.schema, build)
