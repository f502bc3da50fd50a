"""Near duplicates by SimHash fingerprints, compared as vertical bit planes.

Fingerprints within ``radius`` bits agree on two whole blocks when 64 bits are cut into radius + 2 blocks, so each
distinct fingerprint is filed under every pair of blocks. Within a bucket, bit i of all fingerprints forms one
integer (a plane). The distances of one fingerprint to all others are counted together: each plane is added to
carry-save counters, an overflow marks those beyond the radius, and the search of a bucket is abandoned once all are.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seamline.llm.common import stored, text_of
from seamline.llm.components import connected_components

BITS = 64
SEED = 42
#: Larger buckets are divided again by their remaining bits.
BUCKET_ROWS = 4096
VOTES_AT_ONCE = 65536


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Bit i is set if it is set in over half of the hashes of the word shingles, repeats included."""
    words = text.lower().split()  # bytes: A-Z and ASCII white space only
    size = min(shingle_words, len(words))
    if not size:
        return 0
    shingles = map(b" ".join, zip(*(words[i:] for i in range(size)), strict=False))
    hashes = np.fromiter((xxhash.xxh64_intdigest(s, SEED) for s in shingles), dtype="<u8")
    votes = np.zeros(BITS, dtype=np.int64)
    for start in range(0, len(hashes), VOTES_AT_ONCE):
        some = hashes[start:start + VOTES_AT_ONCE]
        votes += np.unpackbits(some.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(votes * 2 > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, id_col: str, text_col: str, shingle_words: int) -> DataFrame:
    """Columns id and fingerprint (as a signed 64-bit integer)."""
    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [fingerprint(t.as_py(), shingle_words) for t in batch["text"].cast(pa.binary())]
            yield pa.record_batch({"id": batch["id"], "fingerprint": pa.array(np.array(found, "<u8").view("<i8"))})

    rows = docs.select(F.col(id_col).alias("id"), text_of(text_col).alias("text"))
    return rows.mapInArrow(of_batches, rows.select("id", F.lit(0).cast("long").alias("fingerprint")).schema)


def within(planes: list[int], probe: int, among: int, radius: int) -> int:
    """The members of the set ``among`` (one bit each) at ``radius`` or fewer differing bits from ``probe``."""
    width = radius.bit_length()
    start = (1 << width) - 1 - radius  # so that the first difference beyond the radius overflows
    counters = [among if start >> i & 1 else 0 for i in range(width)]
    for bit, plane in enumerate(planes):
        carry = (plane ^ among if probe >> bit & 1 else plane) & among
        for i in range(width):
            counters[i], carry = counters[i] ^ carry, counters[i] & carry
        among &= ~carry
        if not among:
            break
    return among


def bucket_links(values: np.ndarray, radius: int) -> list[tuple[int, int]]:
    """Positions linked in a bucket: a spanning tree of each group of fingerprints, not all its pairs."""
    bits = np.unpackbits(values.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    planes = [int.from_bytes(p.tobytes(), "little") for p in np.packbits(bits.T, axis=1, bitorder="little")]
    probes, unseen, links = values.tolist(), (1 << len(values)) - 1, []
    while unseen:
        queue = [(unseen & -unseen).bit_length() - 1]
        unseen &= unseen - 1
        while queue and unseen:
            at = queue.pop()
            found = within(planes, probes[at], unseen, radius)
            unseen ^= found
            while found:
                other = (found & -found).bit_length() - 1
                found &= found - 1
                links.append((at, other))
                queue.append(other)
    return links


def links_of_partition(batches: Iterator[pa.RecordBatch], radius: int) -> Iterator[pa.RecordBatch]:
    """Links between the ids of each bucket; the rows arrive sorted by bucket."""
    def linked(bucket: np.ndarray, value: np.ndarray, ids: np.ndarray) -> pa.RecordBatch:
        edges = np.flatnonzero(np.r_[True, bucket[1:] != bucket[:-1], True])
        a, b = [], []
        for i in np.flatnonzero(np.diff(edges) > 1):
            low = edges[i]
            for x, y in bucket_links(value[low:edges[i + 1]], radius):
                a.append(ids[low + x])
                b.append(ids[low + y])
        return pa.record_batch({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})

    rest = None
    for batch in batches:
        now = [batch[name].to_numpy(zero_copy_only=False) for name in ("bucket", "fingerprint", "id")]
        now[1] = now[1].view("<u8")
        if rest is not None:
            now = [np.concatenate(pair) for pair in zip(rest, now, strict=True)]
        last = int(np.searchsorted(now[0], now[0][-1])) if len(now[0]) else 0
        rest = [column[last:] for column in now]
        if last:
            yield linked(*(column[:last] for column in now))
    if rest is not None and len(rest[0]):
        yield linked(*rest)


def bits(low: int, high: int) -> Column:
    """Bits low to high - 1 of the fingerprint."""
    return F.shiftrightunsigned("fingerprint", low).bitwiseAND(F.lit((1 << high - low) - 1))


def cuts(low: int, high: int, parts: int) -> list[tuple[int, int]]:
    ends = [low + (high - low) * i // parts for i in range(parts + 1)]
    return list(zip(ends, ends[1:], strict=False))


def candidate_buckets(distinct: DataFrame, radius: int) -> DataFrame:
    """Every distinct fingerprint under each of its buckets."""
    blocks = cuts(0, BITS, radius + 2)
    pairs = list(combinations(range(len(blocks)), 2))
    filed = distinct.select("id", "fingerprint", F.explode(F.array(*(
        F.struct(F.lit(n).alias("pair"), F.xxhash64(F.lit(n), bits(*blocks[i]), bits(*blocks[j])).alias("bucket"))
        for n, (i, j) in enumerate(pairs)))).alias("of")).select("id", "fingerprint", "of.*")
    sizes = filed.groupBy("bucket").agg(F.count("*").alias("rows")).where("rows > 1")
    filed = filed.join(sizes, "bucket")
    small = filed.where(F.col("rows") <= BUCKET_ROWS).select("bucket", "fingerprint", "id")
    # In a large bucket, close fingerprints also agree on one of radius + 1 parts of each remaining block.
    finer = F.array()
    for n, pair in enumerate(pairs):
        free = [part for k, block in enumerate(blocks) if k not in pair for part in cuts(*block, radius + 1)]
        # One difference more than the radius would be needed to touch every one of these groups of parts.
        groups = [free[g::radius + 1] for g in range(radius + 1)]
        finer = F.when(F.col("pair") == n, F.array(*(
            F.xxhash64("bucket", F.lit(g), *(bits(*part) for part in group)) for g, group in enumerate(groups)
        ))).otherwise(finer)
    large = filed.where(F.col("rows") > BUCKET_ROWS).select(F.explode(finer).alias("bucket"), "fingerprint", "id")
    return small.union(large)


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3,
                    radius: int = 2) -> DataFrame:
    """For every row of ``docs`` its fingerprint and the component of documents it belongs to.

    Documents whose fingerprints differ in ``radius`` or fewer bits are linked, and linked documents form
    components, named by their smallest id. Ids are integers. A text of fewer words than a shingle is one shingle;
    null or white text has fingerprint zero and is linked like any other. Repeated rows give repeated results, a null
    id gets the component of its fingerprint. Other columns are not read. Columns: the id, fingerprint (16 hex
    digits), component_id.
    """
    prints = stored(fingerprints(docs, id_col, text_col, shingle_words), "fingerprints")
    distinct = stored(prints.groupBy("fingerprint").agg(F.min("id").cast("long").alias("id")), "distinct-fingerprints")
    buckets = candidate_buckets(distinct.where("id is not null"), radius)
    links = (buckets.repartition("bucket").sortWithinPartitions("bucket")
             .mapInArrow(lambda batches: links_of_partition(batches, radius), "a long, b long"))
    members = connected_components(links)
    named = distinct.join(members, distinct["id"] == members["node"], "left").select(
        "fingerprint", F.coalesce("component", "id").alias("component_id"))
    return prints.join(named, "fingerprint").select(
        F.col("id").alias(id_col), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
