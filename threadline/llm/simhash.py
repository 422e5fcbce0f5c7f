"""Near-duplicate texts by SimHash fingerprints, found with a covering family of bit masks.

A fingerprint has 64 bits; texts are linked when theirs differ in at most
`radius` bits. Every bit gets a random label of radius + 1 bits. For each of
the 2^(radius+1) - 1 non-zero vectors v, a mask keeps the bits whose label has
an odd overlap with v. The labels of at most `radius` differing bits never
span all vectors, so some mask hides them all: every pair within the radius
agrees under at least one mask, and no pair is missed.
"""

from __future__ import annotations

import random
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from ..session import cut_lineage
from .components import connected_components
from .ragged import text_slices

BITS = 64


def fingerprint(text: str, shingle_words: int) -> int:
    """SimHash of the word shingles: a bit is set if it is in over half of their XXH64 hashes."""
    import xxhash

    words = re.findall(rb"[^\x20\x09-\x0D]+", text.encode("utf-8", "surrogatepass").lower())
    if not words:
        return 0
    joined = memoryview(b" ".join(words))
    ends = np.cumsum([len(w) + 1 for w in words])
    n = min(shingle_words, len(words))
    stops = (ends[n - 1:] - 1).tolist()
    starts = [0, *ends.tolist()][:len(stops)]
    votes, digest = np.zeros(BITS, dtype=np.int64), xxhash.xxh64_intdigest
    for at in range(0, len(stops), 1 << 16):
        hashes = np.array([digest(joined[a:b], 42) for a, b in zip(
            starts[at:at + (1 << 16)], stops[at:at + (1 << 16)])], dtype="<u8")
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        votes += bits.sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * votes > len(stops), bitorder="little").tobytes(), "little")


def fingerprints(docs: DataFrame, shingle_words: int = 4, id_column: str = "doc_id",
                 text_column: str = "text") -> DataFrame:
    """(doc_id, fingerprint long) of every whole text; null texts count as empty."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text"):
            found = np.array([fingerprint(t or "", shingle_words)
                              for t in batch.column("text").to_pylist()], dtype=np.uint64)
            yield pa.record_batch([batch.column("doc_id"), pa.array(found.view(np.int64))],
                                  names=["doc_id", "fingerprint"])

    rows = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
    return rows.mapInArrow(run, "doc_id long, fingerprint long")


def covering_masks(radius: int, seed: int = 7) -> list[int]:
    """Masks of which at least one hides any given set of up to `radius` bits."""
    draw = random.Random(seed)
    labels = [draw.randrange(1, 1 << (radius + 1)) for _ in range(BITS)]
    return [sum(1 << i for i, x in enumerate(labels) if (x & v).bit_count() % 2)
            for v in range(1, 1 << (radius + 1))]


def signed(x: int) -> int:
    return x - (1 << BITS) if x >> (BITS - 1) else x


def links_within(values: np.ndarray, radius: int, masks: list[int]) -> list[tuple[int, int]]:
    """Links that join every two values of a bucket that are within the radius, directly or by way of others.

    Large buckets are first cut into smaller ones by further masks, which again hide every close pair.
    """
    if len(values) > 2048 and masks:
        out = []
        for mask in covering_masks(radius, seed=masks[0] % 1_000_003):
            keys = values & np.uint64(mask)
            order = np.argsort(keys, kind="stable")
            cuts = np.flatnonzero(np.diff(keys[order])) + 1
            for part in np.split(values[order], cuts):
                if 1 < len(part) < len(values):
                    out += links_within(part, radius, masks[1:])
                elif len(part) == len(values):
                    out += links_within(part, radius, [])
        return out
    open_ = np.ones(len(values), dtype=bool)
    out = []
    for start in range(len(values)):  # breadth first over the bucket, linking each value to one before it
        if not open_[start]:
            continue
        open_[start], queue = False, [start]
        while queue:
            at = queue.pop()
            near = np.flatnonzero(open_ & (np.bitwise_count(values ^ values[at]) <= radius))
            open_[near] = False
            out += [(int(values[at]), int(values[i])) for i in near]
            queue += near.tolist()
    return out


def close_pairs(prints: DataFrame, radius: int) -> DataFrame:
    """(a, b): links between distinct fingerprints that join exactly the pairs within the radius.

    Chains of links stand for some of the close pairs, so a bucket of n values gives under n links.
    """
    masks = covering_masks(radius)
    keyed = prints.select("fingerprint", F.posexplode(F.array(*[
        F.col("fingerprint").bitwiseAND(F.lit(signed(m))) for m in masks])).alias("mask", "part"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None

        def emit(table):
            values = table[:, 2].view(np.uint64)
            cuts = np.flatnonzero((np.diff(table[:, :2], axis=0) != 0).any(axis=1)) + 1
            bounds = np.concatenate([[0], cuts, [len(table)]])
            found = []
            for i in np.flatnonzero(np.diff(bounds) > 1):
                found += links_within(values[bounds[i]:bounds[i + 1]], radius, masks)
            pairs = np.array(found, dtype=np.uint64).reshape(-1, 2).view(np.int64)
            return pa.record_batch([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], names=["a", "b"])

        for batch in batches:
            rows = np.stack([batch.column(c).to_numpy().astype(np.int64)
                             for c in ("mask", "part", "fingerprint")], axis=1)
            rows = rows if held is None else np.concatenate([held, rows])
            last = (rows[:, :2] == rows[-1, :2]).all(axis=1).argmax() if len(rows) else 0
            if last:
                yield emit(rows[:last])
            held = rows[last:]
        if held is not None and len(held):
            yield emit(held)

    buckets = keyed.repartition("mask", "part").sortWithinPartitions("mask", "part", "fingerprint")
    return buckets.select("mask", "part", "fingerprint").mapInArrow(run, "a long, b long").distinct()


def near_duplicates(docs: DataFrame, shingle_words: int = 4, radius: int = 4,
                    id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(doc_id, fingerprint, component_id) of every document.

    `component_id` is the smallest document id reachable over fingerprints
    that differ in at most `radius` bits, the document itself included. Equal
    fingerprints are one node, so groups of copies cost one row in the search.
    Texts without a word have fingerprint zero. Null ids take part in linking
    but never name a component while another id is there.
    """
    coded = cut_lineage(fingerprints(docs, shingle_words, id_column, text_column))
    prints = cut_lineage(coded.groupBy("fingerprint").agg(F.min("doc_id").alias("first")))
    nodes = connected_components(close_pairs(prints, radius)).withColumnRenamed("node", "fingerprint")
    placed = prints.join(nodes, "fingerprint", "left").select(
        "fingerprint", "first", F.coalesce("component", "fingerprint").alias("component"))
    smallest = placed.groupBy("component").agg(F.min("first").alias("component_id"))
    named = placed.join(smallest, "component").select("fingerprint", "component_id")
    return coded.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")


def as_hex(value: Column) -> Column:
    """A fingerprint as 16 lowercase hexadecimal digits."""
    return F.lower(F.lpad(F.hex(value), 16, "0"))
