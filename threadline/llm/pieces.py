"""Exact encoding with a SentencePiece merge (BPE) model, by backtracking over whole-word matches.

Merging symbol pairs by priority and this search give the same ids. The search
walks a word from left to right, always trying the longest vocabulary entry
that an Aho-Corasick automaton found at the position. An entry may follow
another only if merging the two entries' characters again gives back these
very two. Where no entry fits, the position is marked as failed in a bit field
and the last entry is replaced by a shorter one, so no position fails twice.

No entry of the vocabulary crosses from a visible character to a space, so
words with the spaces before them are encoded on their own, each distinct one once.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, functions as F

from .ragged import binary_column, encode_pieces, offsets, replaced, text_slices

SPACE = "▁"


def merged(text: str, scores: dict[str, float]) -> list[str]:
    """The pieces left after merging the best-scored neighbours, leftmost first, until none is known."""
    parts = list(text)
    while len(parts) > 1:
        ranked = [(scores[pair], -i) for i in range(len(parts) - 1)
                  if (pair := parts[i] + parts[i + 1]) in scores]
        if not ranked:
            break
        at = -max(ranked)[1]
        parts[at:at + 2] = [parts[at] + parts[at + 1]]
    return parts


def load_vocabulary(model_file: str) -> dict:
    """What encoding needs of a model: the automaton, ids, scores, next shorter entries and byte ids."""
    import ahocorasick
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    size = range(model.get_piece_size())
    plain = [i for i in size if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i)
                                     or model.is_unused(i))]
    ids = {model.id_to_piece(i): i for i in plain}
    if crossing := next((p for p in ids if re.search(f"[^{SPACE}]{SPACE}", p)), None):
        raise ValueError(f"the entry {crossing!r} spans two words; such models are not supported")
    scores = {p: model.get_score(i) for p, i in ids.items()}
    # Entries that merging never produces must not be matched.
    reachable = {p for p in ids if merged(p, scores) == [p]}
    automaton = ahocorasick.Automaton()
    for piece in reachable:
        automaton.add_word(piece, (len(piece) - 1, piece))
    automaton.make_automaton()
    shorter = {p: next((p[:n] for n in range(len(p) - 1, 0, -1) if p[:n] in reachable), None)
               for p in reachable}
    octets = {int(model.id_to_piece(i)[3:5], 16): i for i in size if model.is_byte(i)}
    return {"automaton": automaton, "scores": scores, "shorter": shorter, "pairs": {}, "cache": {},
            "codes": {p: i.to_bytes(4, "little") for p, i in ids.items()},
            "octets": [octets.get(b, model.unk_id()).to_bytes(4, "little") for b in range(256)],
            "begin": model.bos_id(), "end": model.eos_id()}


def compatible(pair: tuple[str, str], vocabulary: dict) -> bool:
    """Whether merging the characters of two entries again keeps the border between them."""
    pairs = vocabulary["pairs"]
    if len(pairs) > 500_000:
        pairs.clear()
    pairs[pair] = merged("".join(pair), vocabulary["scores"]) == [p for p in pair if p]
    return pairs[pair]


def search(word: str, vocabulary: dict) -> list[str]:
    """The entries that spell `word`; characters outside the vocabulary stand alone."""
    longest: list[str | None] = [None] * (len(word) + 1)
    for end, (before, piece) in vocabulary["automaton"].iter(word):
        longest[end - before] = piece  # a match that ends later is longer
    shorter, pairs = vocabulary["shorter"], vocabulary["pairs"]
    found: list[str] = []
    failed = bytearray(len(word) + 1)
    at, piece, last = 0, longest[0], ""
    while at < len(word):
        if piece is None and longest[at] is None:
            piece = word[at]
        else:
            while piece is not None:
                if not failed[at + len(piece)]:
                    fits = pairs.get((last, piece))
                    if fits or fits is None and compatible((last, piece), vocabulary):
                        break
                piece = shorter[piece]
        if piece is None:
            failed[at] = 1
            found.pop()
            at -= len(last)
            piece, last = shorter[last], found[-1] if found else ""
        else:
            found.append(piece)
            at += len(piece)
            piece, last = longest[at], piece
    return found


def word_ids(word: str, vocabulary: dict) -> bytes:
    """Ids of one word with its leading space, as little-endian uint32."""
    codes, octets = vocabulary["codes"], vocabulary["octets"]
    return b"".join([codes[p] if p in codes else b"".join([octets[b] for b in p.encode()])
                     for p in search(SPACE + word, vocabulary)])


def one_space_per_word(texts: pa.Array) -> pa.Array:
    """Leaves one plain space before each word; the rest of a run joins the word as visible spaces.

    A visible space in a text means the same as a plain one.
    """
    runs = pc.match_substring_regex(texts, f"  |^ |{SPACE}")
    changed = [re.sub("(?<= ) |^ ", SPACE, t.replace(SPACE, " ")) for t in texts.filter(runs).to_pylist()]
    return replaced(texts, runs, changed)


def encoded(docs: DataFrame, model_file: str, decode: bool = False, id_column: str = "doc_id",
            text_column: str = "text") -> DataFrame:
    """(doc_id, n_tokens, ids) of every text, with begin and end ids, as little-endian uint32.

    With `decode`, the column `decoded` holds the text that the ids stand for.
    Null texts count as empty. Repeated rows are encoded like any others.
    """
    # A broadcast value lives as long as the Python worker, so its caches serve all its tasks.
    shared = docs.sparkSession.sparkContext.broadcast(load_vocabulary(model_file))
    rows = docs.select(F.col(id_column).cast("long").alias("doc_id"),
                       F.col(text_column).alias("text"))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = shared.value
        model = decoder(model_file) if decode else None

        def ids_of(words: list[str]) -> list[bytes]:
            return [word_ids(w, vocabulary) for w in words]

        for batch in text_slices(batches, "text"):
            texts = batch.column("text")
            empty = pc.equal(texts, "")
            texts = replaced(texts, empty, [None] * (pc.sum(empty).as_py() or 0))
            ids, lengths = encode_pieces(one_space_per_word(texts), ids_of, vocabulary["cache"])
            ends = np.cumsum(lengths)
            both = np.insert(ids, np.stack([ends - lengths, ends], 1).ravel(),
                             np.tile(np.array([vocabulary["begin"], vocabulary["end"]], "<u4"), len(ends)))
            bounds = offsets(lengths + 2)
            columns = {"doc_id": batch.column("doc_id"), "n_tokens": pa.array(lengths + 2),
                       "ids": binary_column(both, bounds)}
            if decode:
                columns["decoded"] = pa.array(
                    [model.decode(both[a:b].tolist()) for a, b in zip(bounds, bounds[1:])], pa.string())
            yield pa.RecordBatch.from_pydict(columns)

    schema = "doc_id long, n_tokens long, ids binary"
    return rows.mapInArrow(encode, schema + (", decoded string" if decode else ""))


def decoder(model_file: str):
    import sentencepiece

    return sentencepiece.SentencePieceProcessor(model_file=model_file)


def decoded(tokens: DataFrame, model_file: str) -> DataFrame:
    """(doc_id, text) of rows as `encoded` returns them; null ids give an empty text."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = decoder(model_file)
        for batch in batches:
            texts = [model.decode(np.frombuffer(x or b"", "<u4").tolist())
                     for x in batch.column("ids").to_pylist()]
            yield pa.record_batch([batch.column("doc_id"), pa.array(texts, pa.string())],
                                  names=["doc_id", "text"])

    return tokens.select("doc_id", "ids").mapInArrow(decode, "doc_id long, text string")
