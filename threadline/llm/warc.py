"""Web pages in WARC files, written in parallel with the same bytes on every run.

Pages are cut into ranges of their ids and sorted; each task writes its range
and starts a new file when the compressed size is reached. A payload that
several pages share is stored once, in the record of the largest page id; the
others become revisit records. All headers and digests are made anew. A file
gets its name when it is complete, and the manifest, a Parquet table, lists the
files that count.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from ..session import cut_lineage
from .ranges import in_order, with_ranges
from .stores import committed, opened

PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def base32(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def record_id(page_id: int | None, digest: str) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{page_id}/{digest}')}>"


def record(page: dict, refers_to: int | None, revisit: bool, date: str) -> bytes:
    """One gzip member with the record of a page: `page_id`, `url` and `html`."""
    from urllib.parse import quote

    payload = (page["html"] or "").encode("utf-8", "replace")
    digest = base32(payload)
    block = (f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}"
             "\r\n\r\n").encode() + (b"" if revisit else payload)
    fields = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": record_id(page["page_id"], digest),
        "WARC-Date": date,
        # Printable characters stay; white space and control characters would break the header.
        "WARC-Target-URI": quote(page["url"] or "urn:page:unknown", safe="".join(map(chr, range(33, 127)))),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "WARC-Block-Digest": f"sha1:{base32(block)}",
        "Page-ID": page["page_id"],
    }
    if revisit:
        fields |= {"WARC-Profile": PROFILE, "WARC-Refers-To": record_id(refers_to, digest),
                   "Refers-To-Page-ID": refers_to}
    fields |= {"Content-Type": "application/http; msgtype=response", "Content-Length": len(block)}
    head = "".join(f"{k}: {v}\r\n" for k, v in fields.items() if v is not None)
    packer = zlib.compressobj(2, wbits=31)
    return packer.compress(b"WARC/1.1\r\n" + head.encode() + b"\r\n" + block + b"\r\n\r\n") + packer.flush()


def revisits(pages: DataFrame, min_bytes: int) -> DataFrame:
    """(page_id, digest, refers_to) of the pages whose payload stands in another record."""
    shared = pages.where(F.col("size") >= min_bytes).groupBy("digest").agg(
        F.max("page_id").alias("refers_to"), F.count("*").alias("n")).where("n > 1")
    return pages.where(F.col("size") >= min_bytes).join(shared, "digest").where(
        "page_id < refers_to or page_id is null and refers_to is not null").select(
        "page_id", "digest", "refers_to").distinct()


def write(pages: DataFrame, folder: str, date: str = "1970-01-01T00:00:00Z", min_bytes: int = 0,
          range_bytes: int = 64 << 20, file_bytes: int = 32 << 20) -> DataFrame:
    """Writes pages (page_id, url, html) to `folder` and returns the manifest.

    Payloads of at least `min_bytes` are stored once. Null html is an empty
    payload. Rows that repeat a page id with the same payload each get a full
    record. Pages without an id come first. `date` goes into every record,
    since pages carry no time of their own.
    """
    payload = F.coalesce("html", F.lit(""))
    pages = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", "html").withColumns({
        "digest": F.sha1(payload), "size": F.octet_length(payload).cast("long")})
    known = cut_lineage(revisits(pages.select("page_id", "digest", "size"), min_bytes))
    # Both kinds of rows are sorted together, which joins them without shuffling the pages a second time.
    rows = pages.withColumn("is_page", F.lit(True)).unionByName(
        known.withColumn("is_page", F.lit(False)), allowMissingColumns=True)
    ranged, sizes = with_ranges(rows, "page_id", F.coalesce("size", F.lit(0)), range_bytes)

    def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for i in range(0, batch.num_rows, 64)
                for row in batch.slice(i, 64).to_pylist())
        row, part, last = next(rows, None), 0, None
        while row is not None:
            name, records, size = f"pages-{row['shard']:05d}-{part:04d}.warc.gz", 0, 0
            shard = row["shard"]
            with committed(f"{folder}/{name}") as out:
                while row is not None and size < file_bytes:
                    key = row["page_id"], row["digest"]
                    if row["is_page"]:
                        revisit = last is not None and last[0] == key
                        data = record(row, last[1] if revisit else None, revisit, date)
                        out.write(data)
                        records, size = records + 1, size + len(data)
                    else:
                        last = key, row["refers_to"]
                    row = next(rows, None)
            part += 1
            if records:
                yield pa.record_batch([pa.array([shard], pa.int32()), [name], [records], [size]],
                                      names=["shard", "file", "records", "bytes"])

    in_order(ranged, len(sizes), "page_id", "digest", "is_page", "url").mapInArrow(
        write_files, "shard int, file string, records long, bytes long").write.parquet(f"{folder}/manifest")
    return pages.sparkSession.read.parquet(f"{folder}/manifest")


def members(stream, chunk: int = 1 << 20) -> Iterator[bytes]:
    """The unpacked gzip members of a stream, one after the other."""
    data = stream.read(chunk)
    while data:
        unpacker, parts = zlib.decompressobj(wbits=31), []
        while not unpacker.eof:
            parts.append(unpacker.decompress(data))
            data = unpacker.unused_data or (b"" if unpacker.eof else stream.read(chunk))
            if not data and not unpacker.eof:
                raise EOFError("the last record of the file is cut off")
        yield b"".join(parts)
        data = data or stream.read(chunk)


def parse(data: bytes) -> tuple[dict[str, str], dict[str, str], bytes]:
    """WARC fields, HTTP fields and payload of a record."""
    head, _, rest = data.partition(b"\r\n\r\n")
    http, _, payload = rest[:-4].partition(b"\r\n\r\n")
    warc, http = (dict(line.split(": ", 1) for line in part.decode().split("\r\n")[1:]) for part in (head, http))
    return warc, http, payload


def read(spark: SparkSession, folder: str, payloads: bool = True) -> DataFrame:
    """One row per record of the files in the manifest.

    Columns: page_id, url, record_type, payload_bytes, payload_digest,
    refers_to, and with `payloads` html, null for revisits. Digests of stored
    payloads are checked.
    """

    def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for name in (n for batch in batches for n in batch.column("file").to_pylist()):
            rows, held = [], 0
            with opened(f"{folder}/{name}") as stream:
                for data in members(stream):
                    warc, http, payload = parse(data)
                    digest = warc["WARC-Payload-Digest"].removeprefix("sha1:")
                    stored = warc["WARC-Type"] == "response"
                    if stored and base32(payload) != digest:
                        raise ValueError(f"{name}: wrong digest in {warc['WARC-Record-ID']}")
                    rows.append({
                        "page_id": number(warc.get("Page-ID")), "url": warc["WARC-Target-URI"],
                        "record_type": warc["WARC-Type"], "payload_bytes": int(http["Content-Length"]),
                        "payload_digest": digest, "refers_to": number(warc.get("Refers-To-Page-ID")),
                        "html": payload.decode() if stored and payloads else None})
                    held += len(payload) if payloads else 100
                    if held > 8 << 20:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, held = [], 0
            yield pa.RecordBatch.from_pylist(rows, schema)

    schema = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()),
                        ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
                        ("refers_to", pa.int64()), ("html", pa.string())])
    files = spark.read.parquet(f"{folder}/manifest")
    one_each = files.select("file", (F.row_number().over(Window.orderBy("file")) - 1).alias("at"))
    rows = one_each.repartitionById(max(1, files.count()), F.col("at")).mapInArrow(
        read_files, "page_id long, url string, record_type string, payload_bytes long, "
                    "payload_digest string, refers_to long, html string")
    return rows if payloads else rows.drop("html")


def number(text: str | None) -> int | None:
    return None if text is None else int(text)
