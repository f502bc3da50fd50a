"""K-means over subvector dictionaries, in exact integers.

Vectors are cut into blocks of a few dimensions. In every batch of rows each block is dictionary-encoded: its distinct
subvectors, and one code a row. A round computes the squared distance of each distinct subvector to each centroid
once; the distance of a vector is the sum of what its codes look up. Dictionaries belong to their batch, so their size
is bounded whatever the data, and nothing but the centroids is sent to the tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seamline.llm.common import stored

BLOCK = 2
#: Scaled components stay below this size, so that all sums are exact in doubles.
LARGEST = 2 ** 21
ENCODED = "ids array<long>, dictionaries array<binary>, codes array<binary>"


def usable(vector: Column, dimensions: int) -> Column:
    infinity = F.lit(float("inf"))
    return (F.size(vector) == dimensions) & F.forall(
        vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x.cast("double")) < infinity))


def encoded(vectors: DataFrame, dimensions: int, scale: int) -> DataFrame:
    """One row per batch of ``vectors`` (id, vector): its ids, and each block's distinct subvectors and codes."""
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            values = np.floor(batch["vector"].flatten().to_numpy(zero_copy_only=False) * float(scale)).reshape(-1, dimensions)
            if np.abs(values).max() >= LARGEST:
                raise ValueError(f"a component times {scale} must stay below {LARGEST}")
            dictionaries, codes = [], []
            for low in range(0, dimensions, BLOCK):
                distinct, code = np.unique(values[:, low:low + BLOCK], axis=0, return_inverse=True)
                dictionaries.append(distinct.astype("<i4").tobytes())
                codes.append(code.astype("<i4").tobytes())
            yield pa.record_batch({"ids": pa.array([batch["id"].to_pylist()], pa.list_(pa.int64())),
                                   "dictionaries": pa.array([dictionaries], pa.list_(pa.binary())),
                                   "codes": pa.array([codes], pa.list_(pa.binary()))})
    return vectors.mapInArrow(encode, ENCODED)


class Batch:
    """An encoded batch of rows."""

    def __init__(self, dictionaries: list[bytes], codes: list[bytes], dimensions: int):
        widths = [min(BLOCK, dimensions - low) for low in range(0, dimensions, BLOCK)]
        self.dictionaries = [np.frombuffer(d, "<i4").reshape(-1, w).astype(float) for d, w in zip(dictionaries, widths, strict=True)]
        self.codes = [np.frombuffer(c, "<i4") for c in codes]

    def nearest(self, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each row's nearest centroid (the first of equals) and its squared distance."""
        total, low = np.zeros((len(self.codes[0]), len(centroids))), 0
        for distinct, code in zip(self.dictionaries, self.codes, strict=True):
            part = centroids[:, low:low + distinct.shape[1]]
            low += distinct.shape[1]
            total += ((distinct ** 2).sum(1)[:, None] - 2 * distinct @ part.T + (part ** 2).sum(1))[code]
        cluster = total.argmin(1)
        return cluster, total[np.arange(len(total)), cluster].astype(np.int64)

    def sums(self, cluster: np.ndarray, clusters: int) -> np.ndarray:
        """Per cluster the sum of its rows: how often each code occurs in it, times the subvectors."""
        parts = [np.bincount(cluster * len(distinct) + code, minlength=clusters * len(distinct)).reshape(clusters, -1) @ distinct
                 for distinct, code in zip(self.dictionaries, self.codes, strict=True)]
        return np.hstack(parts).astype(np.int64)


def batches_of(batches: Iterator[pa.RecordBatch], dimensions: int) -> Iterator[tuple[list[int], Batch]]:
    for batch in batches:
        for row in batch.to_pylist():
            yield row["ids"], Batch(row["dictionaries"], row["codes"], dimensions)


def moved(table: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """The centroids after one round; one without vectors stays."""
    clusters, dimensions = centroids.shape

    def totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((clusters, dimensions + 1), np.int64)  # the last column counts rows
        for _, batch in batches_of(batches, dimensions):
            cluster, _ = batch.nearest(centroids)
            sums[:, :-1] += batch.sums(cluster, clusters)
            sums[:, -1] += np.bincount(cluster, minlength=clusters)
        yield pa.record_batch({"cell": pa.array(np.arange(sums.size)), "total": pa.array(sums.ravel())})

    cells = table.mapInArrow(totals, "cell long, total long").groupBy("cell").agg(F.sum(F.col("total").cast("decimal(38,0)")).alias("total"))
    # One value for each centroid and dimension.
    found = {r["cell"]: int(r["total"]) for r in cells.collect()}
    out = centroids.copy()
    for c in range(clusters):
        *sums, rows = (found.get(c * (dimensions + 1) + d, 0) for d in range(dimensions + 1))
        if rows:
            out[c] = [s // rows for s in sums]
    return out


def clusters_of(vectors: DataFrame, clusters: int, rounds: int, dimensions: int, scale: int = 256, seed: str = "",
                id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """The cluster of every vector, in integers floor(scale * component).

    Vectors with another number of components, or with a null or non-finite one, are left out; a component whose scaled
    size reaches 2 ** 21 fails the job. The first centroids are the vectors with the smallest SHA-256 of
    ``<seed>:<id>``, those without an id last, equal ids by their components; a table with fewer vectors has fewer
    clusters. A vector goes to the nearest centroid, of equals to the smallest number. Repeated rows count each time.
    Other columns are not read. An empty table gives an empty result. Columns: the id, cluster, distance (squared),
    cluster_inertia, inertia, centroid (its components).
    """
    kept = vectors.where(usable(F.col(vector_col), dimensions)).select(
        F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("vector"))
    table = stored(encoded(kept, dimensions, scale), "subvectors")
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256)
    first = kept.orderBy(order.asc_nulls_last(), "vector").limit(clusters).select("vector").collect()
    centroids = np.floor(np.array([r["vector"] for r in first], float).reshape(-1, dimensions) * float(scale))
    for _ in range(rounds if len(first) else 0):
        centroids = moved(table, centroids)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, batch in batches_of(batches, dimensions):
            cluster, distance = batch.nearest(centroids)
            yield pa.record_batch({"id": pa.array(ids, pa.int64()), "cluster": pa.array(cluster.astype(np.int32)), "distance": pa.array(distance)})

    found = stored(table.mapInArrow(assign, "id long, cluster int, distance long"), "clusters")
    named = table.sparkSession.createDataFrame([(i, [int(x) for x in c]) for i, c in enumerate(centroids)], "cluster int, centroid array<long>")
    inertia = found.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia"))
    # One row for each cluster.
    about = named.join(inertia, "cluster").join(F.broadcast(found.agg(F.sum("distance").alias("inertia"))))
    return found.join(F.broadcast(about), "cluster").select(
        F.col("id").alias(id_col), "cluster", "distance", "cluster_inertia", "inertia", "centroid")
