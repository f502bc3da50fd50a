"""Token sequences of one length, filled with lexically related documents.

Documents are encoded, and the whole corpus tells how rare each token is. Each document's BM25 weights are projected to
a short vector; a tree that halves a sample of these vectors along their main directions puts documents on related
subjects next to each other. Each run of about SHARD_TOKENS tokens in that order gets an inverted index with BM25 weights. A
seed document retrieves its closest unused neighbours from the index, which fill its sequence in order of score. The
document that reaches the end is cut there, and its rest is the seed of the next sequence, so there is no padding but
what is left at the end of a partition; that is cut into sequences whose lengths are powers of two, which need none.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seamline.llm.common import stored, text_of
from seamline.llm.tokenizing import encoder

#: Bounds the memory of an index; a corpus of fewer tokens is searched as a whole.
SHARD_TOKENS = 8 << 20
#: BM25's usual term saturation and length normalisation.
K1, B = 1.2, 0.75
DOCS_AT_ONCE = 512
#: So many neighbours are sorted first.
BEST_AT_ONCE = 64
#: Length of the projected vectors, and about how many of them the tree is made from.
DIMENSIONS, SAMPLE_DOCS = 64, 20_000
#: A node of the tree with fewer sampled documents is not halved.
LEAST_SAMPLE = 64


def encoded(docs: DataFrame, tokenizer_file: str, end_id: int, id_col: str, text_col: str) -> DataFrame:
    """Columns id and ids (little-endian integers of the encoder's type)."""
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = encoder(tokenizer_file)
        end = np.array([end_id], bpe.dtype).tobytes()
        for batch in batches:
            for at in range(0, len(batch), DOCS_AT_ONCE):
                part = batch.slice(at, DOCS_AT_ONCE)
                ids = [i + end for i in bpe.encode(part["text"].to_pylist())]
                yield pa.record_batch({"id": part["id"], "ids": pa.array(ids, pa.binary())})

    rows = docs.select(F.col(id_col).alias("id"), text_of(text_col).alias("text"))
    return rows.mapInArrow(encode, rows.select("id", F.lit(b"").alias("ids")).schema)


class Weights:
    """BM25 weights from the counts of the whole corpus."""

    def __init__(self, docs: int, tokens: int, spread: np.ndarray) -> None:
        # A term in half of the documents or more tells nothing: its weight is zero.
        self.rarity = np.log(np.maximum((docs - spread + 0.5) / (spread + 0.5), 1)).astype("<f4")
        self.mean_size = tokens / max(docs, 1)

    def of(self, docs: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The position in ``docs``, term and weight of every distinct term with a weight, by document."""
        sizes = np.array([len(ids) for ids in docs])
        owner = np.repeat(np.arange(len(docs)), sizes)
        key, tf = np.unique(owner * len(self.rarity) + np.concatenate(docs), return_counts=True)
        owner, term = np.divmod(key, len(self.rarity))
        weight = self.rarity[term] * (tf * (K1 + 1) / (tf + K1 * (1 - B + B * (sizes / self.mean_size)[owner])))
        useful = weight > 0
        return owner[useful].astype("<i4"), term[useful].astype("<i4"), weight[useful].astype("<f4")


def corpus_weights(rows: DataFrame, tokenizer_file: str) -> tuple[Weights, int]:
    """The weights, and the number of tokens of the corpus."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = encoder(tokenizer_file)
        spread, docs, tokens = np.zeros(len(bpe.token_bytes), np.int64), 0, 0
        for ids in (np.frombuffer(i.as_py(), bpe.dtype) for batch in batches for i in batch["ids"]):
            seen = np.zeros(len(spread), bool)
            seen[ids] = True
            spread += seen
            docs, tokens = docs + 1, tokens + len(ids)
        yield pa.record_batch({"term": pa.array(np.arange(-2, len(spread))), "n": pa.array(np.r_[docs, tokens, spread])})

    # One row for each token of the vocabulary, in order, after the numbers of documents and tokens.
    counts = rows.select("ids").mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).orderBy("term")
    docs, tokens, *spread = [r["n"] for r in counts.collect()] or (0, 0)
    return Weights(docs, tokens, np.array(spread, np.int64)), tokens


def vectors(docs: list[np.ndarray], weights: Weights, directions: np.ndarray) -> np.ndarray:
    """The weights of each document, projected and of length one (or zero)."""
    owner, term, weight = weights.of(docs)
    out = np.zeros((len(docs), directions.shape[1]), "<f4")
    if len(owner):
        first = np.flatnonzero(np.r_[True, owner[1:] != owner[:-1]])
        out[owner[first]] = np.add.reduceat(directions[term] * weight[:, None], first)
    return out / np.maximum(np.linalg.norm(out, axis=1, keepdims=True), 1e-9)


def random_directions(terms: int) -> np.ndarray:
    return np.random.default_rng(7).standard_normal((terms, DIMENSIONS), "<f4")


class Tree:
    """Halves vectors at the median along their main direction, again and again."""

    def __init__(self, sample: np.ndarray, depth: int) -> None:
        self.axis, self.low, self.high = np.zeros(DIMENSIONS, "<f4"), None, None
        if len(sample):
            self.axis = np.linalg.eigh(np.cov(sample.T, bias=True))[1][:, -1].astype("<f4")
        along = sample @ self.axis
        self.cut = float(np.median(along)) if len(sample) else 0.0
        if depth and len(sample) >= LEAST_SAMPLE and 0 < (along > self.cut).sum():
            self.low, self.high = (Tree(sample[side], depth - 1) for side in (along <= self.cut, along > self.cut))

    def places(self, found: np.ndarray) -> np.ndarray:
        """Numbers from 0 to 1 that order the vectors by leaf, and in a leaf along its main direction."""
        along = found @ self.axis
        if self.low is None:
            return (along.astype(float) + 1.001) / 2.002
        out, high = np.empty(len(found)), along > self.cut
        out[~high], out[high] = self.low.places(found[~high]) / 2, (1 + self.high.places(found[high])) / 2
        return out


def placed(rows: DataFrame, tokenizer_file: str, shared: Broadcast, docs: int, shards: int) -> DataFrame:
    """Add the column neighbourhood, which is close for documents on related subjects. ``shared`` has the weights."""
    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
        bpe = encoder(tokenizer_file)
        directions = random_directions(len(bpe.token_bytes))
        for batch in batches:
            for at in range(0, len(batch), DOCS_AT_ONCE):
                part = batch.slice(at, DOCS_AT_ONCE)
                yield part, vectors([np.frombuffer(i.as_py(), bpe.dtype) for i in part["ids"]], shared.value, directions)

    def sampled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, found in project(batches):
            yield pa.record_batch({"vector": pa.array([v.tobytes() for v in found], pa.binary())})

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, found in project(batches):
            yield part.append_column("neighbourhood", pa.array(tree.value.places(found)))

    # Rows are sampled, not texts: all copies of a text together may be any number.
    some = rows.sample(min(1.0, SAMPLE_DOCS / max(docs, 1)), seed=7) if shards > 1 else rows.limit(0)
    sample = [np.frombuffer(r["vector"], "<f4") for r in some.select("ids").mapInArrow(sampled, "vector binary").toLocalIterator()]
    tree = rows.sparkSession.sparkContext.broadcast(Tree(np.array(sample, "<f4").reshape(-1, DIMENSIONS), (4 * shards).bit_length()))
    return rows.mapInArrow(place, rows.withColumn("neighbourhood", F.lit(0.0)).schema)


class Index:
    """BM25 over one shard: for each term its documents and their weights."""

    def __init__(self, docs: list[np.ndarray], weights: Weights) -> None:
        parts = [(at, weights.of(docs[at:at + DOCS_AT_ONCE])) for at in range(0, len(docs), DOCS_AT_ONCE)]
        owner = np.concatenate([part[0] + np.int32(at) for at, part in parts])
        term, weight = (np.concatenate([part[i] for _, part in parts]) for i in (1, 2))
        del parts
        self.of_doc = np.split(term, np.searchsorted(owner, np.arange(1, len(docs))))
        order = np.argsort(term, kind="stable")
        self.owner, self.weight, self.docs = owner[order], weight[order], len(docs)
        self.start = np.searchsorted(term[order], np.arange(len(weights.rarity) + 1))

    def related(self, doc: int, unused: np.ndarray) -> Iterator[int]:
        """The unused documents that share a useful term with ``doc``, the closest first."""
        terms = self.of_doc[doc]
        lists = [slice(low, high) for low, high in zip(self.start[terms].tolist(), self.start[terms + 1].tolist(), strict=True)]
        if not lists:
            return
        owner, weight = np.concatenate([self.owner[i] for i in lists]), np.concatenate([self.weight[i] for i in lists])
        if len(owner) < self.docs:  # short lists need no pass over all documents
            found, at = np.unique(owner, return_inverse=True)
            scores = np.bincount(at, weight)
        else:
            scores = np.bincount(owner, weight, self.docs)
            found = np.flatnonzero(scores)
            scores = scores[found]
        some = BEST_AT_ONCE
        found, scores = found[unused[found]], scores[unused[found]]
        while len(found):
            # Few are needed as a rule; the rest stays unsorted until then.
            best = np.argpartition(-scores, some)[:some] if some < len(found) else np.arange(len(found))
            yield from found[best[np.lexsort((found[best], -scores[best]))]].tolist()
            found, scores, some = np.delete(found, best), np.delete(scores, best), some * 4


class Sequences:
    """Fills sequences piece by piece; full ones are ready to be returned."""

    def __init__(self, length: int, first_id: int) -> None:
        self.length, self.next_id, self.open, self.room, self.rows = length, first_id, [], length, []

    def close(self) -> None:
        offset = 0
        for key, ids, start, end in self.open:
            self.rows.append((key, start, end - start, ids[start:end].astype("<u4").tobytes(), len(ids), self.next_id, offset))
            offset += end - start
        self.next_id, self.open, self.room = self.next_id + 1, [], self.length

    def add(self, key: object, ids: np.ndarray) -> None:
        start = 0
        while start < len(ids):
            end = min(len(ids), start + self.room)
            self.open.append((key, ids, start, end))
            self.room -= end - start
            start = end
            if not self.room:
                self.close()

    def finish(self) -> None:
        """Close the last, partly filled sequence as several that are full at a power of two."""
        left, used, length = self.open, self.length - self.room, self.length
        self.open = []
        for bit in reversed(range(used.bit_length())):
            if used >> bit & 1:
                self.room = self.length = 1 << bit
                while self.room and left:
                    key, ids, start, end = left.pop(0)
                    cut = min(end, start + self.room)
                    self.open.append((key, ids, start, cut))
                    self.room -= cut - start
                    if cut < end:
                        left.insert(0, (key, ids, cut, end))
                self.close()
        self.length = self.room = length


def fill(sequences: Sequences, keys: list, docs: list[np.ndarray], weights: Weights) -> None:
    """Add every document of a shard once, each seed followed by its closest unused neighbours."""
    index, unused, seed, first = Index(docs, weights), np.ones(len(docs), bool), 0, 0
    while seed < len(docs):
        unused[seed] = False
        sequences.add(keys[seed], docs[seed])
        for best in index.related(seed, unused):
            # One that is cut at the end leaves its rest as the next seed.
            if len(docs[best]) >= sequences.room:
                seed = best
                break
            unused[best] = False
            sequences.add(keys[best], docs[best])
        else:  # nothing related is left: start anew with the first unused document
            while first < len(docs) and not unused[first]:
                first += 1
            seed = first


def packed_sequences(docs: DataFrame, tokenizer_file: str, end_id: int, length: int = 2048, id_col: str = "doc_id",
                     text_col: str = "text") -> DataFrame:
    """Cut and pack the ids of all documents into sequences of ``length`` tokens.

    Each document is closed by ``end_id``; null text counts as empty and gives the end id alone. Repeated rows and
    rows without an id are packed like any other. Other columns are not read; an empty table gives no rows. Columns
    of a piece: the id, start, length, ids (little-endian unsigned 32-bit integers), doc_tokens, sequence_id, offset.
    """
    rows = stored(encoded(docs, tokenizer_file, end_id, id_col, text_col), "token-ids")
    weights, tokens = corpus_weights(rows, tokenizer_file)
    shards = max(1, math.ceil(tokens / SHARD_TOKENS))
    shared = docs.sparkSession.sparkContext.broadcast(weights)
    names = ["id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        dtype = encoder(tokenizer_file).dtype
        sequences = Sequences(length, TaskContext.get().partitionId() << 40)
        types = [pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]

        def ready() -> pa.RecordBatch:
            columns = list(zip(*sequences.rows, strict=True))
            sequences.rows = []
            return pa.record_batch([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names)

        keys, shard, size = [], [], 0
        for batch in batches:
            types[0] = batch.schema.field("id").type
            for key, ids in zip(batch["id"].to_pylist(), batch["ids"], strict=True):
                keys.append(key)
                shard.append(np.frombuffer(ids.as_py(), dtype))
                size += len(shard[-1])
                if size >= 2 * SHARD_TOKENS:  # partitions are of about SHARD_TOKENS; only a much larger one is divided
                    fill(sequences, keys, shard, shared.value)
                    keys, shard, size = [], [], 0
                    yield ready()
        if shard:
            fill(sequences, keys, shard, shared.value)
        sequences.finish()
        if sequences.rows:
            yield ready()

    long = lambda name: F.lit(0).cast("long").alias(name)
    schema = rows.select("id", long("start"), long("length"), F.lit(b"").alias("ids"), long("doc_tokens"),
                         long("sequence_id"), long("offset")).schema
    rows = placed(rows, tokenizer_file, shared, rows.count(), shards)
    pieces = rows.repartitionByRange(shards, "neighbourhood", "id").sortWithinPartitions("neighbourhood", "id", "ids").mapInArrow(pack, schema)
    return pieces.withColumnRenamed("id", id_col)
