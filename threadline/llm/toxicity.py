"""Toxicity scores that see through disguised words, by a noisy-channel model.

A disguised stretch of text (leetspeak, letters repeated, letters spaced out)
is read as a lattice: every character offers the letters it may stand for, a
long repetition offers one or two letters, and a space between single letters
may be dropped. The Viterbi path under a character language model gives the
restored text. Ordinary words offer a single path and stay as they are.

Restored words are looked up in a lexicon of word beginnings that labelled
documents show to be far more common in toxic ones; a logistic curve turns the
summed evidence into a score.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from .ragged import distinct_pieces, replaced, text_slices

# Letters that digits and signs stand for in leetspeak.
LEET = {"0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "9": "g",
        "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "€": "e"}
EDGES = ".,;:!?()[]{}<>\"'`|*_-"
SPACED = r"(?:^|[^\pL\pN])(?:[\pL\pN@$!][ .*_-]){3,}[\pL\pN](?:[^\pL\pN]|$)"  # RE2, finds whole documents
SPACED_RUN = re.compile(r"(?<![^\W_])(?:[^\W_]|[@$!])(?:([ .*_-])(?:[^\W_]|[@$!])(?![^\W_])){3,}")
REPEATED = re.compile(r"([^\W\d_])\1\1")
LEET_WORD = re.compile("[" + re.escape("".join(LEET)) + "]")
LETTER = re.compile(r"[^\W\d_]")
#: Size of the table of letter counts, a power of two. It takes 8 MB.
SLOTS = 1 << 20


def lattice(stretch: str) -> list[list[tuple[str, float]]]:
    """For each character or repetition, what it may stand for and the cost of reading it so."""
    out = []
    spaced = SPACED_RUN.fullmatch(stretch) is not None
    for run in re.finditer(r"(.)\1*", stretch, re.S):
        char, n = run[1], len(run[0])
        if spaced and char in " .*_-":
            out.append([("", 0.0), (" ", 4.0)])
        elif char in LEET:
            readings = [(x, 0.5) for x in LEET[char]] + [(char, 6.0)]
            out += [readings] * n
        elif n > 2 and char.isalpha():
            out.append([(char, 0.5), (char * 2, 1.0)])
        else:
            out += [[(char, 0.0)]] * n
    return out


def decode(stretch: str, model: dict) -> str:
    """The cheapest path through the lattice of a disguised stretch."""
    counts, size, costs = model["counts"], model["letters"], model["costs"]

    def cost(context: str, char: str) -> float:
        gram = context + char
        found = costs.get(gram)
        if found is None:
            if len(costs) > 200_000:
                costs.clear()
            found = costs[gram] = math.log((counts[slot(context)] + size) / (counts[slot(gram)] + 0.1))
        return found

    paths: dict[str, tuple[float, tuple | None, str]] = {"  ": (0.0, None, "")}
    for readings in [*lattice(stretch), [(" ", 0.0)]]:
        ahead: dict[str, tuple[float, tuple | None, str]] = {}
        for context, path in paths.items():
            for text, price in readings:
                total, state = path[0] + price, context
                for char in text:
                    total += cost(state, char)
                    state = state[1] + char
                if state not in ahead or total < ahead[state][0]:
                    ahead[state] = (total, path, text)
        paths = ahead
    path, out = min(paths.values(), key=lambda p: p[0]), []
    while path is not None:
        out.append(path[2])
        path = path[1]
    return "".join(reversed(out))[:-1]


def join_spaced(text: str, model: dict) -> str:
    """Restores words whose letters are spaced out."""
    return SPACED_RUN.sub(lambda m: decode(m[0], model), text.lower())


def restored_words(piece: str, model: dict) -> list[str]:
    """The words of a piece of text in lower case, disguised ones restored."""
    out = []
    for word in piece.lower().split():
        word = word.strip(EDGES)
        if not word.isalpha():
            if not LETTER.search(word):
                continue
            if LEET_WORD.search(word):
                word = decode(word, model)
        if REPEATED.search(word):
            word = decode(word, model)
        out += [word] if word.isalpha() else re.findall(r"[^\W\d_]+", word)
    return out


def restore(text: str, model: dict) -> str:
    """A text in lower case with its disguised words restored, words separated by spaces."""
    return " ".join(restored_words(join_spaced(text, model), model))


def beginnings(word: str) -> list[str]:
    """First four to eight characters, the end of the word counting as one."""
    closed = word + "$"
    return [closed[:n] for n in range(4, min(8, len(closed)) + 1)]


def slot(gram: str) -> int:
    """The place of two or three letters in the table of counts."""
    return xxhash.xxh64_intdigest(gram.encode(), seed=42) % SLOTS


def texts_with_runs_joined(texts: pa.Array, model: dict) -> pa.Array:
    found = pc.match_substring_regex(texts, SPACED)
    joined = [join_spaced(t, model) for t in texts.filter(found).to_pylist()]
    return replaced(texts, found, joined)


def evidence(texts: pa.Array, model: dict, cache: dict) -> np.ndarray:
    """Summed lexicon weight of the distinct pieces of every text."""
    pieces, at, places = distinct_pieces(texts_with_runs_joined(texts, model))
    if len(cache) > 400_000:
        cache.clear()
    lexicon = model["lexicon"]
    weights = np.zeros(len(pieces))
    for i, piece in enumerate(pieces):
        weight = cache.get(piece)
        if weight is None:
            weight = cache[piece] = max((lexicon.get(b, 0.0) for w in restored_words(piece, model)
                                         for b in beginnings(w)), default=0.0)
        weights[i] = weight
    hits = np.flatnonzero(weights[at] > 0)
    row = np.repeat(np.arange(len(places)), places)[hits]
    pairs = np.unique(np.stack([row, at[hits]], axis=1), axis=0)
    return np.bincount(pairs[:, 0], weights[pairs[:, 1]], minlength=len(places)).astype(float)


def language_model(texts: DataFrame) -> dict:
    """How often letters follow each other in the words of all `texts`, in a table of `SLOTS` counts.

    A word counts with two spaces before it and one behind it. Three letters, and the two that they
    begin with, share the slots of one table by their hashes, so the model has the same size
    whatever the scripts of the texts, and rare letters count as well.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces, threes = Counter(), Counter()

        def spell() -> None:
            for piece, n in pieces.items():
                for word in piece.lower().split():
                    if (word := word.strip(EDGES)).isalpha():
                        spelled = f"  {word} "
                        for i in range(len(spelled) - 2):
                            threes[spelled[i:i + 3]] += n
            pieces.clear()

        def counted() -> pa.RecordBatch:
            batch = pa.record_batch([pa.array(threes.keys(), pa.string()), pa.array(threes.values(), pa.int64())],
                                    names=["gram", "n"])
            threes.clear()
            return batch

        for batch in text_slices(batches, "text"):
            found, at, _ = distinct_pieces(batch.column("text"))
            for piece, n in zip(found, np.bincount(at, minlength=len(found)).tolist()):
                pieces[piece] += n
            if len(pieces) > 200_000:
                spell()
            if len(threes) > 500_000:
                yield counted()
        spell()
        yield counted()

    found = texts.select("text").where("text is not null").mapInArrow(count, "gram string, n long").groupBy("gram").agg(
        F.sum("n").alias("n"))
    place = F.xxhash64
    slots = F.array(place("gram").bitwiseAND(SLOTS - 1), place(F.substring("gram", 1, 2)).bitwiseAND(SLOTS - 1),
                    place(F.substring("gram", 3, 1)).bitwiseAND(4095) + SLOTS)
    rows = found.select(F.explode(slots).alias("slot"), "n").groupBy("slot").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros(SLOTS + 4096, dtype=np.int64)
    counts[rows.slot.to_numpy(np.int64)] = rows.n.to_numpy(np.int64)
    return {"counts": counts[:SLOTS], "letters": max(1, np.count_nonzero(counts[SLOTS:])) * 0.1, "costs": {}}


def fit(labelled: DataFrame, texts: DataFrame | None = None, max_rows: int = 20_000, min_documents: int = 5,
        min_odds: float = 5.0, min_deviation: float = 4.5) -> dict:
    """A model from rows of (text, toxic 0 or 1), given at most `max_rows` of them by the caller.

    The character model is counted over all of `texts`, a table with the column
    `text` that needs no labels; without it, over the labelled rows. Four fifths
    of the labelled rows build the lexicon, in which a word beginning needs `min_documents` toxic documents, `min_odds` times the
    rate of clean ones, and a count that lies `min_deviation` standard
    deviations above what chance would give. The rest set the logistic curve. Rows without a
    text or label are left out. Without toxic rows every score is low.
    """
    rows = labelled.where("text is not null and toxic is not null").select(
        "text", F.col("toxic").cast("int").alias("toxic"),
        (F.pmod(F.xxhash64("text"), F.lit(5)) == 0).alias("held")).limit(max_rows)
    rows = rows.repartition(8).cache()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        grams = Counter(), Counter()
        for batch in batches:
            for text, toxic in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                words = {w for x in text.lower().split() if (w := x.strip(EDGES)).isalpha()}
                grams[min(1, max(0, toxic))].update({b for w in words for b in beginnings(w)})
        keys = list(grams[0].keys() | grams[1].keys())
        yield pa.record_batch([pa.array(keys, pa.string()), pa.array([grams[0][k] for k in keys], pa.int64()),
                               pa.array([grams[1][k] for k in keys], pa.int64())],
                              names=["gram", "clean", "toxic"])

    totals = {r.toxic: r.n for r in rows.where("not held").groupBy("toxic").agg(F.count("*").alias("n")).collect()}
    clean, toxic = totals.get(0, 0) + 1, totals.get(1, 0) + 1
    counts = rows.where("not held").select("text", "toxic").mapInArrow(
        count, "gram string, clean long, toxic long").groupBy("gram").agg(
        F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
    odds = (F.col("toxic") + 0.5) / toxic / ((F.col("clean") + 0.5) / clean)
    chance = (F.col("toxic") + F.col("clean")) * toxic / (toxic + clean)
    kept = counts.withColumn("odds", odds).where(
        (F.col("toxic") >= min_documents) & (F.col("odds") >= min_odds)
        & (F.col("toxic") - chance >= min_deviation * F.sqrt(chance))).collect()
    model = language_model(rows.where("not held") if texts is None else texts)
    model["lexicon"] = {r.gram: math.log(r.odds) for r in kept}

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch([pa.array(evidence(batch.column(0), model, {})), batch.column(1)],
                                  names=["evidence", "toxic"])

    points = rows.where("held").select("text", "toxic").mapInArrow(weigh, "evidence double, toxic int").toPandas()
    rows.unpersist()
    model["slope"], model["level"] = logistic(np.log1p(points.evidence.to_numpy(float)),
                                              points.toxic.to_numpy(float))
    return model


def logistic(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Slope and level of a regularised logistic curve, by Newton steps."""
    data, w = np.stack([x, np.ones(len(x))], axis=1), np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-data @ w))
        slope = data.T @ (p - y) + 0.01 * w
        w -= np.linalg.solve((data * (p * (1 - p))[:, None]).T @ data + 0.01 * np.eye(2), slope)
    return float(w[0]), float(w[1])


def scored(docs: DataFrame, model: dict, text_column: str = "text", name: str = "toxicity") -> DataFrame:
    """All columns of `docs` and `toxicity`, a score from 0 to 1.

    Null and empty texts get the score of a text without evidence. The new column
    is called `name`; a column that has this name already is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast({"model": model, "cache": {}})
    docs = docs.drop(name)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fitted, cache = shared.value["model"], shared.value["cache"]
        for batch in text_slices(batches, text_column):
            x = np.log1p(evidence(batch.column(text_column), fitted, cache))
            score = 1 / (1 + np.exp(-(fitted["slope"] * x + fitted["level"])))
            yield batch.append_column(name, pa.array(score))

    return docs.mapInArrow(run, StructType([*docs.schema.fields, StructField(name, DoubleType())]))


def labelled_sample(docs: DataFrame, labels: DataFrame, max_rows: int) -> DataFrame:
    """(text, toxic) of at most `max_rows` labelled documents, chosen by a hash of their ids."""
    chosen = labels.where("toxic is not null and doc_id is not null").groupBy("doc_id").agg(
        F.max("toxic").alias("toxic")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows)
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "toxic")
