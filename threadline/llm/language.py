"""Language identification with n-gram filters that hold one bit per language.

Every slot of a Bloom filter is a bit mask over the languages, so one look at
an n-gram's slots, combined with AND, returns all languages that contain it.
The n-grams of a text then vote: per language, the share of n-grams that it
contains, less the share that a filter as full as this one lets through by
chance. The largest share decides.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window, functions as F

from .ragged import text_slices

GRAM = 4
PROBES = 2
STEP = np.uint64(0x9E3779B97F4A7C15)


def letter_table() -> np.ndarray:
    """Whether each code point is a letter."""
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), dtype=bool, count=0x110000)


def grams(texts: pa.Array, letters: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Keys of all n-grams, one for each letter from the character before it on; start and count per text.

    Case does not matter, and anything that is no letter counts as a space.
    """
    lowered = pc.utf8_lower(pc.fill_null(texts, "")).to_pylist()
    lengths = np.fromiter(map(len, lowered), dtype=np.int64, count=len(lowered)) + 1
    points = np.frombuffer(("\n" + "\n".join(lowered) + "\n" * GRAM).encode("utf-32-le", "replace"), "<u4")
    is_letter = letters[points]
    points = np.where(is_letter, points, np.uint32(32)).astype(np.uint64)
    size = int(lengths.sum())
    keys = np.zeros(size, dtype=np.uint64)
    for i in range(GRAM):
        keys = keys * STEP + points[i:i + size]
    chosen = is_letter[1:1 + size]
    starts = np.cumsum(lengths) - lengths
    counts = np.add.reduceat(chosen.astype(np.int64), starts) if len(starts) else starts
    return keys[chosen], np.cumsum(counts) - counts, counts


def slots(keys: np.ndarray, bits: int) -> Iterator[np.ndarray]:
    """The positions of each key in a filter of 2^bits slots."""
    for probe in range(PROBES):
        mixed = (keys ^ (keys >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9 + 2 * probe)
        yield (mixed >> np.uint64(64 - bits)).astype(np.int64)


def fit(labelled: DataFrame, min_rate: float = 1e-5, min_share: float = 0.4) -> dict:
    """Filters for the languages in rows of (text, lang); null texts and languages are left out.

    A language holds the n-grams that make up at least `min_rate` of its text
    and are at least `min_share` times as common in it as anywhere else. A slot
    holds as many mask words as the languages need.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        letters = letter_table()
        for batch in text_slices(batches, "text", 32 << 20):
            for lang in pc.unique(batch.column("lang")):
                keys, n = np.unique(grams(batch.column("text").filter(
                    pc.equal(batch.column("lang"), lang)), letters)[0], return_counts=True)
                yield pa.record_batch([pa.array(keys.view(np.int64)), pa.repeat(lang, len(keys)), pa.array(n)],
                                      names=["gram", "lang", "n"])

    rows = labelled.where("text is not null and lang is not null").select("text", "lang").repartition(8)
    counts = rows.mapInArrow(count, "gram long, lang string, n long").groupBy("gram", "lang").agg(
        F.sum("n").alias("n")).cache()
    totals = {r.lang: r.n for r in counts.groupBy("lang").agg(F.sum("n").alias("n")).collect()}
    languages = sorted(totals, key=lambda x: (-totals[x], x))
    if not languages:
        return {"languages": [], "filter": np.zeros((2, 1), dtype=np.uint8)}
    size = F.element_at(F.create_map(*[F.lit(x) for pair in totals.items() for x in pair]), F.col("lang"))
    rated = counts.withColumn("rate", F.col("n") / size).where(F.col("rate") >= min_rate)
    best = F.max("rate").over(Window.partitionBy("gram"))
    kept = rated.withColumn("best", best).where(F.col("rate") >= min_share * F.col("best")).select(
        "gram", "lang").toPandas()
    counts.unpersist()
    width = next((t for t in (np.uint8, np.uint16, np.uint32) if np.iinfo(t).bits >= len(languages)), np.uint64)
    size = np.iinfo(width).bits
    bits = max(10, int(len(kept) * 8).bit_length())
    table = np.zeros((1 << bits, -(-len(languages) // size)), dtype=width)
    for i, lang in enumerate(languages):
        for at in slots(kept.gram[kept.lang == lang].to_numpy(np.int64).view(np.uint64), bits):
            table[at, i // size] |= width(1 << i % size)
    return {"languages": languages, "filter": table}


def shares(texts: pa.Array, model: dict, letters: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Corrected share of n-grams per text and language, and the number of n-grams per text."""
    table, languages = model["filter"], model["languages"]
    keys, starts, counts = grams(texts, letters)
    bits = len(table).bit_length() - 1
    size = np.iinfo(table.dtype).bits
    found = np.full((len(keys) + 1, table.shape[1]), np.iinfo(table.dtype).max, dtype=table.dtype)
    found[-1] = 0
    for at in slots(keys, bits):
        found[:-1] &= table[at]
    out = np.zeros((len(counts), len(languages)))
    for i in range(len(languages)):
        word, bit, one = i // size, table.dtype.type(i % size), table.dtype.type(1)
        has = (found[:, word] >> bit) & one
        hits = np.where(counts > 0, np.add.reduceat(has.astype(np.int64), starts), 0)
        chance = float(((table[:, word] >> bit) & one).mean()) ** PROBES
        out[:, i] = np.maximum(0, (hits / np.maximum(counts, 1) - chance) / (1 - chance))
    return out, counts


def identified(docs: DataFrame, model: dict, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(doc_id, lang_pred, score) of every whole text.

    `score` is the winner's part of all languages' shares, from 0 to 1. Null
    texts and texts without a letter are `und` with score 0, as is everything
    if the model knows no language. Ties go to the language with more training text.
    """
    shared = docs.sparkSession.sparkContext.broadcast({"model": model})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        state = shared.value
        letters = state["letters"] if "letters" in state else state.setdefault("letters", letter_table())
        names = np.array([*state["model"]["languages"], "und"], dtype=object)
        for batch in text_slices(batches, "text"):
            votes, counts = shares(batch.column("text"), state["model"], letters)
            if votes.shape[1] == 0:
                votes, counts = np.zeros((len(counts), 1)), np.zeros(len(counts))
            best = np.where(counts > 0, votes.argmax(axis=1), len(names) - 1)
            score = votes.max(axis=1) / np.maximum(votes.sum(axis=1), 1e-12)
            yield pa.record_batch([batch.column("doc_id"), pa.array(names[best], pa.string()),
                                   pa.array(np.where(counts > 0, score, 0.0))],
                                  names=["doc_id", "lang_pred", "score"])

    rows = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
    return rows.mapInArrow(run, "doc_id long, lang_pred string, score double")
