"""Token ids in binary files: frequency-ranked ids with a separate stream of control bytes.

Every text is tokenised and closed with an end id. Ids are replaced by their
frequency rank over the whole corpus, so that common tokens need one byte.
Ranks are written in one to four bytes each; the lengths, two bits per id,
stand four to a control byte in a stream of their own, which numpy decodes by
looking whole control bytes up in a table.

A folder holds the files in ascending order of document id and a Parquet
manifest. Each file is a series of blocks:

    4 x int64   documents, ids, control bytes, data bytes
    int64[]     document ids (the smallest int64 for null)
    int64[]     ids per document
    uint8[]     control bytes
    uint8[]     data bytes
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from .ragged import binary_column, encode_pieces, offsets, text_slices
from .ranges import in_order, with_ranges
from .stores import committed, opened

NO_ID = np.iinfo(np.int64).min


def pack(ranks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Control bytes and data bytes of an array of uint32."""
    extra = np.zeros(-(-len(ranks) // 4) * 4, dtype=np.uint8)
    for limit in (1 << 8, 1 << 16, 1 << 24):
        extra[:len(ranks)] += ranks >= limit
    quads = extra.reshape(-1, 4)
    control = quads[:, 0] | quads[:, 1] << 2 | quads[:, 2] << 4 | quads[:, 3] << 6
    octets = ranks.astype("<u4").view(np.uint8).reshape(-1, 4)
    return control, octets[np.arange(4) <= extra[:len(ranks), None]]


def unpack(control: np.ndarray, data: np.ndarray, n: int) -> np.ndarray:
    """The `n` numbers behind control and data bytes."""
    table = (np.arange(256)[:, None] >> np.array([0, 2, 4, 6]) & 3).astype(np.uint8)
    extra = table[control].reshape(-1)[:n]
    starts = offsets(extra + np.int64(1))[:-1]
    ranks = data[starts].astype(np.uint32)
    for k in (1, 2, 3):
        longer = np.flatnonzero(extra >= k)
        ranks[longer] |= data[starts[longer] + k].astype(np.uint32) << np.uint32(8 * k)
    return ranks


class WordTokenizer:
    """Token ids of pieces of text without spaces.

    Latin words, with or without a final comma or full stop, go straight to
    the tokenizer's model, which is several times faster; the rest takes the full way.
    """

    def __init__(self, file: str):
        from tokenizers import Tokenizer

        self.full = Tokenizer.from_file(file)
        latin = [chr(c) for c in range(0x250) if chr(c).isalpha() and len(chr(c).lower()) == 1]
        # What the model sees of each letter: its lower-case form, spelled in bytes.
        self.spelled = {ord(c): self.full.pre_tokenizer.pre_tokenize_str(c.lower())[0][0] for c in latin}
        self.known = frozenset(latin)
        self.stored = "<u2" if self.full.get_vocab_size() <= 1 << 16 else "<u4"
        self.tails = {c: self.rest([c])[0] if c else b"" for c in ("", ".", ",")}

    def rest(self, pieces: list[str]) -> list[bytes]:
        found = self.full.encode_batch_fast(pieces, add_special_tokens=False) if pieces else []
        return [np.array(x.ids, dtype="<u4").tobytes() for x in found]

    def ids(self, pieces: list[str]) -> list[bytes]:
        out, others, words, model = [b""] * len(pieces), [], {}, self.full.model
        for i, piece in enumerate(pieces):
            tail = piece[-1:] if piece[-1:] in (".", ",") else ""
            word = piece[:-1] if tail else piece
            if word and self.known.issuperset(word):
                word = word.translate(self.spelled)
                if word not in words:
                    words[word] = b"".join([t.id.to_bytes(4, "little") for t in model.tokenize(word)])
                out[i] = words[word] + self.tails[tail]
            else:
                others.append(i)
        for i, ids in zip(others, self.rest([pieces[i] for i in others])):
            out[i] = ids
        return out


def tokenized(docs: DataFrame, tokenizer_file: str, end_id: int, id_column: str = "doc_id",
              text_column: str = "text") -> DataFrame:
    """(doc_id, n_tokens, ids) of every text: little-endian ids, closed by the end id.

    An id takes two bytes, or four if the vocabulary needs them.

    The tokenizer must ignore case, drop white space and split words from
    punctuation, as lower-case word tokenizers do; each distinct piece between
    spaces is then encoded once. Null texts count as empty. A special token that is
    spelled out in a text gets its own id, as the library does by default.
    """
    # A broadcast value lives as long as the Python worker, so the cache serves all its tasks.
    state = docs.sparkSession.sparkContext.broadcast({"cache": {}})

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, end = state.value, np.array([end_id], dtype="<u4")
        if "tokenizer" not in held:
            held["tokenizer"] = WordTokenizer(tokenizer_file)
        for batch in text_slices(batches, "text"):
            texts = pc.replace_substring(batch.column("text").fill_null(""), "\n", " ")
            ids, lengths = encode_pieces(texts, held["tokenizer"].ids, held["cache"])
            closed = np.insert(ids, np.cumsum(lengths), end).astype(held["tokenizer"].stored)
            yield pa.record_batch([batch.column("doc_id"), pa.array(lengths + 1),
                                   binary_column(closed, offsets(lengths + 1))],
                                  names=["doc_id", "n_tokens", "ids"])

    rows = docs.select(F.col(id_column).cast("long").alias("doc_id"),
                       F.col(text_column).alias("text"))
    return rows.mapInArrow(encode, "doc_id long, n_tokens long, ids binary")


def flat_ids(batch: pa.RecordBatch) -> np.ndarray:
    """All ids of a batch of (n_tokens, ids) rows, whatever their width."""
    joined = b"".join(batch.column("ids").to_pylist())
    width = len(joined) // max(1, pc.sum(batch.column("n_tokens")).as_py() or 0)
    return np.frombuffer(joined, f"<u{width or 4}")


def by_frequency(tokens: DataFrame) -> np.ndarray:
    """All ids that occur, the most frequent first; as long as the vocabulary at most."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(0, dtype=np.int64)
        for batch in batches:
            part = np.bincount(flat_ids(batch))
            if len(part) > len(total):
                part, total = total, part
            total[:len(part)] += part
        found = np.flatnonzero(total)
        yield pa.record_batch([pa.array(found), pa.array(total[found])], names=["id", "n"])

    counts = tokens.select("n_tokens", "ids").mapInArrow(count, "id long, n long").groupBy("id").agg(
        F.sum("n").alias("n"))
    return np.array([r.id for r in counts.orderBy(F.desc("n"), "id").collect()], dtype=np.uint32)


def write(tokens: DataFrame, folder: str, ids_per_file: int = 16_000_000) -> DataFrame:
    """Writes (doc_id, n_tokens, ids) rows in ascending doc_id order; returns the manifest.

    Null document ids come first; rows with equal ids are ordered by their
    tokens. `tokens` is read several times, so pass a stored table.
    """
    spark = tokens.sparkSession
    vocabulary = by_frequency(tokens)
    known = spark.sparkContext.broadcast(vocabulary)
    ranged, sizes = with_ranges(tokens, "doc_id", F.col("n_tokens"), ids_per_file)

    def write_file(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = next((b for b in batches if b.num_rows), None)
        if first is None:
            return
        shard = first.column("shard")[0].as_py()
        rank = np.zeros(int(known.value.max(initial=0)) + 1, dtype=np.uint32)
        rank[known.value] = np.arange(len(known.value), dtype=np.uint32)
        name, documents, total = f"ids-{shard:06d}.bin", 0, 0
        with committed(f"{folder}/{name}") as out:
            for batch in (b for part in ([first], batches) for b in part):
                ids = flat_ids(batch)
                control, data = pack(rank[ids])
                out.write(np.array([batch.num_rows, len(ids), len(control), len(data)], "<i8").tobytes())
                out.write(batch.column("doc_id").fill_null(NO_ID).to_numpy().astype("<i8").tobytes())
                out.write(batch.column("n_tokens").to_numpy().astype("<i8").tobytes())
                out.write(control.tobytes())
                out.write(data.tobytes())
                documents, total = documents + batch.num_rows, total + len(ids)
        yield pa.record_batch([pa.array([shard], pa.int32()), [name], [documents], [total]],
                              names=["shard", "file", "documents", "ids"])

    files = in_order(ranged, len(sizes), "doc_id", "ids").mapInArrow(
        write_file, "shard int, file string, documents long, ids long")
    files.write.parquet(f"{folder}/manifest")
    spark.createDataFrame([(bytearray(vocabulary.astype("<u4").tobytes()),)], "ids binary").write.parquet(
        f"{folder}/vocabulary")
    return spark.read.parquet(f"{folder}/manifest")


def read(spark: SparkSession, folder: str) -> DataFrame:
    """One row per document in the files: doc_id, start, n_tokens, ids (little-endian uint32).

    `start` counts the ids of all documents before it.
    """
    vocabulary = spark.sparkContext.broadcast(
        np.frombuffer(spark.read.parquet(f"{folder}/vocabulary").first().ids, dtype="<u4"))

    def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for name, start in ((r["file"], r["start"]) for b in batches for r in b.to_pylist()):
            with opened(f"{folder}/{name}") as stream:
                while header := stream.read(32):
                    rows, n, n_control, n_data = np.frombuffer(header, "<i8").tolist()
                    doc_ids = np.frombuffer(stream.read(8 * rows), "<i8")
                    lengths = np.frombuffer(stream.read(8 * rows), "<i8")
                    control = np.frombuffer(stream.read(n_control), np.uint8)
                    ranks = unpack(control, np.frombuffer(stream.read(n_data), np.uint8), n)
                    bounds = offsets(lengths)
                    yield pa.record_batch([
                        pa.array(doc_ids, mask=doc_ids == NO_ID), pa.array(bounds[:-1] + start),
                        pa.array(lengths), binary_column(vocabulary.value[ranks], bounds)],
                        names=["doc_id", "start", "n_tokens", "ids"])
                    start += n

    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    files = spark.read.parquet(f"{folder}/manifest")
    placed = files.select("shard", "file", F.coalesce(F.sum("ids").over(before), F.lit(0)).alias("start"))
    tasks = max(1, files.count())
    return placed.repartitionById(tasks, F.col("shard")).mapInArrow(
        read_files, "doc_id long, start long, n_tokens long, ids binary")


def checksums(tokens: DataFrame) -> DataFrame:
    """doc_id, start, n_tokens and the unsigned CRC-32 of each document's ids."""
    return tokens.select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
