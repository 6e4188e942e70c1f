"""Lloyd's clustering of vectors whose dimensions are split over tasks.

Each task holds a block of columns of some vectors. It compares them with its
slice of the centroids; adding up the blocks gives exact distances, and the
labels go back to the tasks, each of which averages its own slice. Only
distances and labels are shuffled in a round, never the vectors.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from operator import add

import numpy as np
import pyarrow as pa
from pyspark import RDD, TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickmart.config import shared_root

LARGEST = 1 << 27  # of components: squared distances of 64 of them then fit 64 bits
VECTORS_AT_ONCE = 10_000


def whole_vectors(vectors: DataFrame, dimensions: int = 64, scale: int = 64) -> DataFrame:
    """``vec_id`` and ``values``, the components times ``scale`` rounded down (array of int).

    Vectors that are null, have another length, or hold a component that is
    null, not finite or too large for exact distances are left out.
    """
    component = lambda x: x.cast("double") * scale
    fits = F.forall("embedding", lambda x: F.coalesce(F.abs(component(x)) < LARGEST, F.lit(False)))
    values = F.transform("embedding", lambda x: F.floor(component(x)).cast("int"))
    return vectors.where((F.size("embedding") == dimensions) & fits).select("vec_id", values.alias("values"))


def first_centroids(vectors: DataFrame, rank: Column, k: int) -> np.ndarray:
    """The ``k`` vectors with the smallest ``rank``, or all if there are fewer; equal ranks go by value."""
    rows = vectors.select(rank.alias("rank"), "values").orderBy("rank", "values").limit(k).collect()
    return np.array([row["values"] for row in rows], np.int64)


def _packed(vectors: DataFrame, width: int) -> DataFrame:
    """Up to ``VECTORS_AT_ONCE`` vectors a row: their ids, and their values as one matrix for each block of columns."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pack_id = TaskContext.get().partitionId() << 33
        for batch in batches:
            for start in range(0, batch.num_rows, VECTORS_AT_ONCE):
                rows = batch.slice(start, VECTORS_AT_ONCE)
                values = rows["values"].flatten().to_numpy().reshape(rows.num_rows, -1)
                blocks = [values[:, i : i + width].tobytes() for i in range(0, values.shape[1], width)]
                ids = pa.ListArray.from_arrays([0, rows.num_rows], rows["vec_id"])
                yield pa.RecordBatch.from_arrays([pa.array([pack_id]), ids, pa.array([blocks])], ["pack", "vec_id", "blocks"])
                pack_id += 1

    id_type = vectors.schema["vec_id"].dataType.simpleString()
    return vectors.mapInArrow(pack, f"pack long, vec_id array<{id_type}>, blocks array<binary>")


class _Shards:
    """The blocks of columns, each in a task with others of the same columns."""

    def __init__(self, packed: DataFrame, dimensions: int, width: int):
        n_blocks, n_packs = -(-dimensions // width), packed.count()
        most = int(packed.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        self.width, self.n_blocks = width, n_blocks
        self.n_tasks = n_blocks * max(1, min(most, -(-n_packs // 4)))
        self.place = lambda key: key[0] + n_blocks * zlib.crc32(b"%d" % key[1])
        widths = [min(width, dimensions - i) for i in range(0, dimensions, width)]

        def blocks(row) -> Iterator[tuple[tuple[int, int], np.ndarray]]:
            for n, values in enumerate(row["blocks"]):
                yield (n, row["pack"]), np.frombuffer(values, np.int32).reshape(-1, widths[n])

        self.values = packed.select("pack", "blocks").rdd.flatMap(blocks).partitionBy(self.n_tasks, self.place)

    def nearest(self, centroids: np.ndarray) -> RDD:
        """For each pack, the number of every vector's nearest centroid and the squared distance; the smaller number wins ties."""
        width = self.width

        def partial(item) -> tuple[int, np.ndarray]:
            (block, pack), values = item
            values, own = values.astype(np.int64), centroids[:, block * width : (block + 1) * width]
            distances = (values**2).sum(1)[:, None] - 2 * (values @ own.T) + (own**2).sum(1)
            return pack, distances.astype(np.int32) if distances.max() < 1 << 30 else distances

        def closest(distances: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            labels = distances.argmin(1)
            return labels.astype(np.int32), distances[np.arange(len(labels)), labels].astype(np.int64)

        summed = self.values.map(partial).reduceByKey(lambda a, b: np.add(a, b, dtype=np.int64), self.n_tasks)
        return summed.mapValues(closest)

    def means(self, nearest: RDD, centroids: np.ndarray) -> np.ndarray:
        """New centroids: the rounded-down mean of each one's vectors, or the old one where it has none."""
        n_blocks, k = self.n_blocks, len(centroids)

        def totals(item) -> tuple[int, np.ndarray]:
            (block, _), (labels, values) = item[0], sorted(item[1], key=np.ndim)
            order = np.argsort(labels, kind="stable")
            present, starts, counts = np.unique(labels[order], return_index=True, return_counts=True)
            total = np.zeros((k, values.shape[1] + 1), np.int64)
            total[present, :-1] = np.add.reduceat(values[order].astype(np.int64), starts, axis=0)
            total[present, -1] = counts
            return block, total

        labels = nearest.flatMap(lambda x: [((block, x[0]), x[1][0]) for block in range(n_blocks)])
        # both sides lie in the same tasks by then, so the grouping moves nothing
        met = self.values.union(labels.partitionBy(self.n_tasks, self.place)).groupByKey(self.n_tasks, self.place)
        blocks = met.map(totals).reduceByKey(add, n_blocks).collectAsMap()
        total = np.concatenate([blocks[n][:, :-1] for n in range(n_blocks)], axis=1)
        count = blocks[0][:, -1:]
        return np.where(count > 0, total // np.maximum(count, 1), centroids)


def cluster_vectors(vectors: DataFrame, centroids: np.ndarray, rounds: int = 3, width: int = 32) -> tuple[DataFrame, np.ndarray]:
    """``vec_id``, ``cluster`` (int) and squared ``distance`` (long) of each vector, and the final centroids.

    ``vectors`` has ``vec_id`` and ``values`` (array of int), as made by
    ``whole_vectors``; other columns are ignored. Every row is clustered by
    itself, so repeated rows and ids, null ones too, each give a row. Without
    vectors or centroids the result is empty. The driver only ever holds the
    centroids: as many numbers as clusters times dimensions.
    """
    spark = vectors.sparkSession
    shared_root(spark)
    packed = _packed(vectors.select("vec_id", "values"), width).checkpoint()
    if not len(centroids) or packed.isEmpty():
        return vectors.select("vec_id", F.lit(0).alias("cluster"), F.lit(0).cast("long").alias("distance")).limit(0), centroids
    shards = _Shards(packed, centroids.shape[1], width)
    for _ in range(rounds):
        centroids = shards.means(shards.nearest(centroids), centroids)
    rows = shards.nearest(centroids).map(lambda x: (x[0], x[1][0].tolist(), x[1][1].tolist()))
    found = spark.createDataFrame(rows, "pack long, cluster array<int>, distance array<long>", verifySchema=False)
    zipped = F.arrays_zip("vec_id", "cluster", "distance")
    return found.join(packed.select("pack", "vec_id"), "pack").select(F.inline(zipped)).checkpoint(), centroids
