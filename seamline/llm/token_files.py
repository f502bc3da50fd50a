"""Token ids in binary files that allow access to single short documents.

A file holds the documents of one id range in ascending order. Each document's ids are compressed on their own
with a Zstandard dictionary that all files share, so that even short documents compress well and any one can be read
without its neighbours. The file ends with an index (an Arrow table of id, offset, size and tokens), whose metadata
names the dictionary by hash, then eight bytes with the index's offset.

A task writes under a name of its own and reports it; only reported files are part of the result, so a task that
is repeated after a lost executor leaves nothing half written in it.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seamline.llm.common import one_task_each, stored, text_of
from seamline.llm.files import attempt_name, storage
from seamline.llm.tokenizing import encoder

#: The dictionary is trained on about this many documents of at most SAMPLE_BYTES, spread by a hash of the id.
SAMPLE_DOCS = 1000
SAMPLE_BYTES = 65536
#: A dictionary is at most this large, and a tenth of what it is trained on.
DICTIONARY_BYTES, LEAST_DICTIONARY_BYTES = 65536, 1024
#: With fewer documents there is nothing that they could share.
LEAST_SAMPLES = 10
FILE_BYTES = 256 << 20
DOCS_AT_ONCE = 512


def train_dictionary(docs: DataFrame, tokenizer_file: str) -> bytes:
    """Empty where there are too few documents to train on."""
    one_in = max(1, docs.count() // SAMPLE_DOCS)
    rows = (docs.where(F.octet_length("text") <= SAMPLE_BYTES)
            .where(F.pmod(F.xxhash64("id"), F.lit(one_in)) == 0).orderBy("id", "text").limit(2 * SAMPLE_DOCS).collect())
    samples = [ids for ids in encoder(tokenizer_file).encode([r["text"] for r in rows]) if ids]
    size = min(DICTIONARY_BYTES, sum(map(len, samples)) // 10)
    if size < LEAST_DICTIONARY_BYTES or len(samples) < LEAST_SAMPLES:
        return b""
    return zstandard.train_dictionary(size, samples).as_bytes()


def dictionary_hash(dictionary: bytes) -> str:
    return hashlib.sha256(dictionary).hexdigest()


def zstd_dictionary(dictionary: bytes) -> zstandard.ZstdCompressionDict | None:
    return zstandard.ZstdCompressionDict(dictionary) if dictionary else None


class TokenFile:
    """One file while it is written."""

    def __init__(self, folder: str, compressor: zstandard.ZstdCompressor, dictionary: str, dtype: str) -> None:
        self.name = attempt_name(folder, "tokens")
        system, path = storage(self.name)
        self.out, self.compressor, self.size = system.open_output_stream(path), compressor, 0
        self.metadata = {"dictionary": dictionary, "dtype": dtype}
        self.index: dict[str, list] = {"id": [], "offset": [], "bytes": [], "tokens": []}

    def add(self, key: object, ids: np.ndarray) -> None:
        frame = self.compressor.compress(ids.tobytes())
        self.out.write(frame)
        for column, value in zip(self.index.values(), (key, self.size, len(frame), len(ids)), strict=True):
            column.append(value)
        self.size += len(frame)

    def close(self, id_type: pa.DataType) -> dict:
        types = {"id": id_type, "offset": pa.int64(), "bytes": pa.int64(), "tokens": pa.int64()}
        index = pa.table({k: pa.array(v, types[k]) for k, v in self.index.items()}).replace_schema_metadata(self.metadata)
        with pa.ipc.new_stream(self.out, index.schema) as writer:
            writer.write_table(index)
        self.out.write(self.size.to_bytes(8, "little"))
        self.out.close()
        return {"file": self.name, "first_id": self.index["id"][0], "tokens": sum(self.index["tokens"])}


def write_token_files(docs: DataFrame, folder: str, tokenizer_file: str, end_id: int, id_col: str = "doc_id",
                      text_col: str = "text") -> DataFrame:
    """Write the ids of every document, each closed by ``end_id``, and return the manifest (file, first_id, tokens,
    and start: the tokens of all files before it).

    Null text counts as empty and gives the end id alone. Documents without an id come first; repeated rows are
    written each. Other columns are not read. An empty table writes no files.
    """
    rows = docs.select(F.col(id_col).alias("id"), text_of(text_col).alias("text"))
    dictionary = train_dictionary(rows, tokenizer_file)
    system, path = storage(folder)
    system.create_dir(path, recursive=True)
    with system.open_output_stream(f"{path}/dictionary-{dictionary_hash(dictionary)}") as out:
        out.write(dictionary)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, file, done = encoder(tokenizer_file), None, []
        compressor = zstandard.ZstdCompressor(level=3, dict_data=zstd_dictionary(dictionary))
        end = np.array([end_id], encode.dtype)
        for batch in batches:
            for at in range(0, len(batch), DOCS_AT_ONCE):
                part = batch.slice(at, DOCS_AT_ONCE)
                for key, ids in zip(part["id"].to_pylist(), encode.encode(part["text"].to_pylist()), strict=True):
                    file = file or TokenFile(folder, compressor, dictionary_hash(dictionary), encode.dtype)
                    file.add(key, np.append(np.frombuffer(ids, encode.dtype), end))
                    if file.size >= FILE_BYTES:
                        done.append(file.close(batch.schema.field("id").type))
                        file = None
        if file:
            done.append(file.close(batch.schema.field("id").type))
        for row in done:
            yield pa.RecordBatch.from_pylist([row], schema=pa.schema(
                {"file": pa.string(), "first_id": batch.schema.field("id").type, "tokens": pa.int64()}))

    schema = rows.select(F.lit("").alias("file"), F.col("id").alias("first_id"), F.lit(0).cast("long").alias("tokens")).schema
    files = stored(rows.repartitionByRange("id").sortWithinPartitions("id", "text").mapInArrow(write, schema), "manifest")
    before = Window.orderBy("first_id", "file").rowsBetween(Window.unboundedPreceding, -1)
    return files.withColumn("start", F.coalesce(F.sum("tokens").over(before), F.lit(0)))


def read_token_files(manifest: DataFrame, folder: str) -> DataFrame:
    """Every document of the files: id, start (tokens of all documents before it), n_tokens and ids (little-endian
    unsigned 32-bit integers)."""
    id_field = manifest.select(F.col("first_id").alias("id")).schema["id"]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for row in batch.to_pylist()):
            system, path = storage(row["file"])
            with system.open_input_file(path) as file:
                size = file.size()
                at = int.from_bytes(file.read_at(8, size - 8), "little")
                index = pa.ipc.open_stream(file.read_at(size - 8 - at, at)).read_all()
                metadata = {k.decode(): v.decode() for k, v in index.schema.metadata.items()}
                _, shared = storage(f"{folder}/dictionary-{metadata['dictionary']}")
                dictionary = system.open_input_file(shared).read()
                decompressor = zstandard.ZstdDecompressor(dict_data=zstd_dictionary(dictionary))
                start = row["start"]
                for batch in index.to_batches(max_chunksize=DOCS_AT_ONCE):
                    counts = batch["tokens"].to_numpy()
                    ids = [np.frombuffer(decompressor.decompress(file.read_at(n, offset)), metadata["dtype"])
                           .astype("<u4").tobytes() for offset, n in zip(*(batch[c].to_pylist() for c in ("offset", "bytes")), strict=True)]
                    yield pa.record_batch({"id": batch["id"], "start": pa.array(start + np.cumsum(counts) - counts),
                                           "n_tokens": batch["tokens"], "ids": pa.array(ids, pa.binary())})
                    start += int(counts.sum())

    schema = manifest.select(F.col("first_id").alias("id"), F.lit(0).cast("long").alias("start"),
                             F.lit(0).cast("long").alias("n_tokens"), F.lit(b"").alias("ids")).schema
    return one_task_each(manifest).mapInArrow(read, schema)
