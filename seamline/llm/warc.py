"""Web pages as WARC archives, written by many tasks in one deterministic order.

Records are sorted by page id over all files, and a file is closed once its compressed size reaches a limit. Headers
and digests are made anew from the payload. A payload that an earlier record holds is not stored again: its record is
a revisit that refers to that response. Tasks write under temporary names; the files that the finished job reports
are then renamed by their position, and the manifest lists them, so a repeated task leaves nothing in the result.
"""

from __future__ import annotations

import gzip
import hashlib
import re
from collections.abc import Iterator
from urllib.parse import quote, unquote

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seamline.llm.common import one_task_each, stored, text_of
from seamline.llm.files import attempt_name, storage

FILE_BYTES = 64 << 20
#: Shorter payloads are stored each time: a revisit record would not be smaller.
REVISIT_BYTES = 100
LINE_ENDS = re.compile(r"[\r\n]+")
RECORD_ID = "urn:page:"


def first_pages(pages: DataFrame) -> DataFrame:
    """Pages whose payload a page with a smaller id holds too: id, digest, refers_to. Columns of pages: id, html."""
    sums = pages.where(F.octet_length("html") >= REVISIT_BYTES).select("id", F.sha2("html", 256).alias("digest"))
    sums = stored(sums, "payload-digests")
    first = sums.groupBy("digest").agg(F.min("id").alias("refers_to"), F.count("*").alias("copies")).where("copies > 1")
    return sums.join(first, "digest").select("id", "digest", "refers_to")


def record(page: object, url: str | None, payload: bytes, date: str, refers_to: object = None) -> bytes:
    """One record, compressed on its own. A revisit keeps the response's headers, so the payload's length too."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + payload if refers_to is None else http
    headers = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<{RECORD_ID}{'' if page is None else quote(str(page))}>",
        "WARC-Date": date,
        "WARC-Target-URI": LINE_ENDS.sub(" ", url or ""),
        "WARC-Payload-Digest": f"sha256:{hashlib.sha256(payload).hexdigest()}",
        "WARC-Block-Digest": f"sha256:{hashlib.sha256(block).hexdigest()}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if refers_to is not None:
        headers["WARC-Profile"] = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
        headers["WARC-Refers-To"] = f"<{RECORD_ID}{quote(str(refers_to))}>"
    head = "".join(f"{name}: {value}\r\n" for name, value in headers.items() if value != "")
    return gzip.compress(f"WARC/1.1\r\n{head}\r\n".encode() + block + b"\r\n\r\n", mtime=0)


def write_archives(pages: DataFrame, folder: str, date: str, id_col: str = "page_id", url_col: str = "url",
                   html_col: str = "html") -> DataFrame:
    """Write one record for each row of ``pages`` and return the manifest: file, first_id, records, bytes.

    ``date`` is the capture time that all records state. Null html is an empty payload, a null url leaves out the
    target. Of rows with equal payloads of REVISIT_BYTES or more, the one with the smallest id is the response; of
    repeated rows with that id, the first. Rows without an id are written with an empty name; where no row with an id has
    their payload, all are responses. Other columns are not read. An empty table writes no files.
    """
    rows = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), text_of(html_col).alias("html"))
    refers = first_pages(rows)
    # References travel in the same shuffle as the pages and sort just before them.
    both = (rows.select("id", F.lit(1).alias("part"), "url", "html", F.lit(None).cast("string").alias("digest"), F.lit(None).cast(rows.schema["id"].dataType).alias("refers_to"))
            .union(refers.select("id", F.lit(0), F.lit(None), F.lit(None), "digest", "refers_to")))
    system, path = storage(folder)
    system.create_dir(path, recursive=True)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out, name, first, records, size, known, held, done = None, "", None, 0, 0, (None, {}), set(), []
        for batch in batches:
            for row in (row for at in range(0, len(batch), 256) for row in batch.slice(at, 256).to_pylist()):
                if known[0] != row["id"]:
                    known, held = (row["id"], {}), set()
                if not row["part"]:
                    known[1][row["digest"]] = row["refers_to"]
                    continue
                payload = row["html"].encode()
                digest = hashlib.sha256(payload).hexdigest() if known[1] else None
                refers_to = known[1].get(digest)
                if refers_to == row["id"] and digest not in held:
                    held.add(digest)
                    refers_to = None
                if out is None:
                    name, first, records, size = attempt_name(folder, "tmp"), row["id"], 0, 0
                    out = storage(name)[0].open_output_stream(storage(name)[1], compression=None)
                data = record(row["id"], row["url"], payload, date, refers_to)
                out.write(data)
                records, size = records + 1, size + len(data)
                if size >= FILE_BYTES:
                    out.close()
                    out = done.append((name, first, records, size))
        if out is not None:
            out.close()
            done.append((name, first, records, size))
        if done:
            types = [pa.string(), batch.schema.field("id").type, pa.int64(), pa.int64()]
            yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*done, strict=True), types, strict=True)],
                                  ["file", "first_id", "records", "bytes"])

    long = lambda value: F.lit(0).cast("long").alias(value)
    schema = rows.select(F.lit("").alias("file"), F.col("id").alias("first_id"), long("records"), long("bytes")).schema
    written = stored(both.repartitionByRange("id").sortWithinPartitions("id", "part", "url", "html").mapInArrow(write, schema), "written-archives")
    placed = written.withColumn("place", F.row_number().over(Window.orderBy("first_id", "file")))

    def commit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names = [f"{folder}/pages-{place:06d}.warc.gz" for place in batch["place"].to_pylist()]
            for old, new in zip(batch["file"].to_pylist(), names, strict=True):
                (system, source), target = storage(old), storage(new)[1]
                if system.get_file_info(source).is_file:  # else an earlier attempt has renamed it
                    system.move(source, target)
            yield pa.RecordBatch.from_arrays([pa.array(names, pa.string()), *(batch[c] for c in ("first_id", "records", "bytes"))], ["file", "first_id", "records", "bytes"])

    return stored(placed.mapInArrow(commit, schema), "archive-manifest")


def read_archives(manifest: DataFrame) -> DataFrame:
    """The records of the files: record_id and refers_to (page ids as text), record_type, url, payload_bytes,
    payload_digest, and payload (null for revisits). A payload that differs from its digest raises an error."""
    def header(lines: list[str]) -> dict[str, str]:
        return dict(line.split(": ", 1) for line in lines)

    def parse(stream: gzip.GzipFile) -> Iterator[tuple]:
        while line := stream.readline():
            if line != b"WARC/1.1\r\n":
                raise ValueError(f"no record starts with {line[:40]!r}")
            lines = []
            while (line := stream.readline().decode().rstrip("\r\n")):
                lines.append(line)
            fields = header(lines)
            head, _, payload = stream.read(int(fields["Content-Length"])).partition(b"\r\n\r\n")
            stream.read(4)
            digest, revisit = fields["WARC-Payload-Digest"].removeprefix("sha256:"), fields["WARC-Type"] == "revisit"
            if not revisit and hashlib.sha256(payload).hexdigest() != digest:
                raise ValueError(f"{fields['WARC-Record-ID']}: the payload differs from its digest")
            page = lambda name: unquote(fields[name][1:-1].removeprefix(RECORD_ID)) or None if name in fields else None
            yield (page("WARC-Record-ID"), page("WARC-Refers-To"), fields["WARC-Type"], fields.get("WARC-Target-URI"),
                   int(header(head.decode().split("\r\n")[1:])["Content-Length"]), digest, None if revisit else payload)

    names = ["record_id", "refers_to", "record_type", "url", "payload_bytes", "payload_digest", "payload"]
    types = [pa.string()] * 4 + [pa.int64(), pa.string(), pa.binary()]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for file in (file for batch in batches for file in batch["file"].to_pylist()):
            system, path = storage(file)
            rows: list[tuple] = []
            with system.open_input_stream(path, compression=None) as raw, gzip.GzipFile(fileobj=raw) as stream:
                for row in parse(stream):
                    rows.append(row)
                    if len(rows) == 512:
                        yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)], names)
                        rows = []
            if rows:
                yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)], names)

    return one_task_each(manifest.select("file")).mapInArrow(
        read, "record_id string, refers_to string, record_type string, url string, payload_bytes long, payload_digest string, payload binary")
