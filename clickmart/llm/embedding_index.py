"""Near-duplicate vectors by an inverted multi-index.

The two halves of a vector are quantised on their own, and each pair of
centroids is a cell. A vector lies in one cell and visits the nearest ones,
nearest first, as many as the target recall takes. What meets in a cell is
compared exactly.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickmart.config import shared_root
from clickmart.llm.columns import deal_to_blocks
from clickmart.llm.components import group_links

CELL_ROWS = 1000  # the codebooks grow with the table so that cells hold about so many vectors
BLOCK_ROWS = 256  # cells with more vectors or visitors of one label are compared block by block


def unit_vectors(vectors: pa.Array, width: int) -> np.ndarray:
    """Rows of length one; vectors shorter than ``width`` go on with zeros."""
    rows = np.zeros((len(vectors), width))
    sizes = vectors.value_lengths().to_numpy(zero_copy_only=False)
    rows[np.arange(width) < sizes[:, None]] = vectors.flatten().to_numpy(zero_copy_only=False)
    rows /= np.abs(rows).max(axis=1, keepdims=True)  # so that squares neither vanish nor overflow
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _distances(x: np.ndarray, codebook: np.ndarray) -> np.ndarray:
    return (codebook**2).sum(axis=1) - 2 * x @ codebook.T


def _codebook(x: np.ndarray, size: int, rng: np.random.Generator) -> np.ndarray:
    """Centroids by ten rounds of k-means; one that loses all its vectors stays where it was."""
    centroids = x[rng.choice(len(x), min(size, len(x)), replace=False)]
    for _ in range(10):
        nearest = _distances(x, centroids).argmin(axis=1)
        for k in np.unique(nearest):
            centroids[k] = x[nearest == k].mean(axis=0)
    return centroids


class MultiIndex:
    """Codebooks for both halves, and the number of cells to visit."""

    def __init__(self, sample: np.ndarray, size: int, cosine: float, recall: float):
        rng = np.random.default_rng(6)
        self.half = sample.shape[1] // 2
        self.codebooks = [_codebook(part, size, rng) for part in (sample[:, : self.half], sample[:, self.half :])]
        self.visits = self._visits(sample[rng.choice(len(sample), min(2000, len(sample)), replace=False)], cosine, recall, rng)

    def _halves(self, x: np.ndarray) -> list[np.ndarray]:
        return [_distances(part, book) for part, book in zip((x[:, : self.half], x[:, self.half :]), self.codebooks, strict=True)]

    def _visits(self, x: np.ndarray, cosine: float, recall: float, rng: np.random.Generator) -> int:
        """How many cells a vector must visit to meet a neighbour just similar enough, in ``recall`` of all cases."""
        aside = rng.standard_normal(x.shape)
        aside -= (aside * x).sum(axis=1, keepdims=True) * x
        aside /= np.linalg.norm(aside, axis=1, keepdims=True) + 1e-300
        first, second = self._halves(x)
        a, b = (d.argmin(axis=1) for d in self._halves(cosine * x + np.sqrt(1 - cosine**2) * aside))
        rows = np.arange(len(x))
        reach = first[rows, a] + second[rows, b]
        second = np.sort(second, axis=1)
        ranks = [np.searchsorted(two, limit - one, side="right").sum() for one, two, limit in zip(first, second, reach + 1e-12, strict=True)]
        return max(1, int(np.quantile(ranks, recall, method="higher")))

    def nearest_cells(self, x: np.ndarray) -> np.ndarray:
        """For each vector, its cell and then the others it visits, nearest first.

        The n nearest cells are among those whose two ranks have a product of
        at most n, since every cell nearer in both halves comes before.
        """
        (first, second), width = self._halves(x), len(self.codebooks[1])
        one, two = first.argsort(axis=1, kind="stable"), second.argsort(axis=1, kind="stable")
        a, b = np.divmod(np.arange(first.shape[1] * width), width)
        a, b = (ranks[(a + 1) * (b + 1) <= self.visits] for ranks in (a, b))
        total = np.take_along_axis(first, one[:, a], 1) + np.take_along_axis(second, two[:, b], 1)
        order = total.argsort(axis=1, kind="stable")[:, : self.visits]
        return one[np.arange(len(x))[:, None], a[order]] * width + two[np.arange(len(x))[:, None], b[order]]


def _compare(block: pa.Table, width: int, cosine: float) -> pa.Table:
    """For each vector with links in this block: their number, copies counted, and the smallest id it is joined with.

    A link counts for the visitor; for the resident it does only if that one
    doesn't visit the other's cell, where it would find the link itself.
    """
    here = block.filter(block["resident"])
    guests = block.filter(pc.invert(block["resident"]))
    ids, others = guests["id"].to_numpy(), here["id"].to_numpy()
    if len(ids) and len(others):
        x, y = (unit_vectors(t["embedding"].combine_chunks(), width) for t in (guests, here))
        linked = (x @ y.T >= cosine) & (ids[:, None] != others)
    else:
        linked = np.zeros((len(ids), len(others)), bool)
    count = linked @ here["copies"].to_numpy()
    root, other_root, some = ids.copy(), others.copy(), linked.any(axis=1)
    most = np.iinfo(np.int64).max
    while some.any():
        before = root.copy()
        root = np.minimum(root, np.where(linked, other_root, most).min(axis=1))
        other_root = np.minimum(other_root, np.where(linked, root[:, None], most).min(axis=0))
        if (root == before).all():
            break
    other_count, met = np.zeros(len(others), np.int64), linked.any(axis=0)
    if met.any():
        home, copies = guests["home"].to_numpy(), guests["copies"].to_numpy()
        visits = np.stack(here["cells"].to_numpy())
        for k in np.flatnonzero(met):
            other_count[k] = copies[linked[:, k] & ~np.isin(home, visits[k])].sum()
    return pa.table({
        "id": np.concatenate([ids[some], others[met]]),
        "links": np.concatenate([count[some], other_count[met]]).astype(np.int64),
        "root": np.concatenate([root[some], other_root[met]]),
    })


def group_near_vectors(
    vectors: DataFrame, cosine: float = 0.93, recall: float = 0.995, sample_rows: int = 20_000
) -> DataFrame:
    """One row per vector: ``vec_id``, ``n_links``, ``component_id``, ``kept``.

    ``vectors`` has ``vec_id``, ``embedding`` and ``label``. Vectors are
    linked when their labels are equal and their cosine is at least
    ``cosine``. ``component_id`` is the smallest id reachable over links, and
    ``kept`` marks the vector that has it.

    The index is fitted on at most ``sample_rows`` vectors, chosen by a hash
    of their id, and holds all. Vectors without a label, zero vectors and
    those with null or non-finite components are linked with nothing; a
    shorter vector is compared as if it went on with zeros. Equal vectors of
    a label are searched once. Rows without a ``vec_id`` have no component
    and are kept; rows that share an id belong to one group.
    """
    shared_root(vectors.sparkSession)
    vectors = vectors.select("vec_id", "label", F.col("embedding").cast("array<double>").alias("embedding"))
    finite = F.forall("embedding", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    usable = finite & F.exists("embedding", lambda x: x != 0) & F.col("vec_id").isNotNull() & F.col("label").isNotNull()
    classes = (
        vectors.where(usable)
        .groupBy("label", "embedding")
        .agg(F.min("vec_id").alias("id"), F.count(F.lit(1)).alias("copies"))
        .checkpoint()
    )
    rows, width = classes.agg(F.count(F.lit(1)), F.max(F.size("embedding"))).first()
    unlinked = vectors.where(~F.coalesce(usable, F.lit(False))).select(
        "vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept")
    )
    if not rows:
        return unlinked
    sample = classes.orderBy(F.xxhash64("id"), "id").limit(sample_rows).select("embedding").toArrow()["embedding"]
    size = max(2, round((rows / CELL_ROWS) ** 0.5))
    index = MultiIndex(unit_vectors(sample.combine_chunks(), width), size, cosine, recall)

    @F.arrow_udf("array<int>")
    def visited(embeddings: pa.Array) -> pa.Array:
        return pa.array(list(index.nearest_cells(unit_vectors(embeddings, width)).astype(np.int32)), pa.list_(pa.int32()))

    placed = classes.withColumn("cells", visited("embedding")).checkpoint()
    home = F.get("cells", F.lit(0))
    stays = F.struct(home.alias("cell"), F.lit(True).alias("resident"), F.col("cells").alias("cells"))
    visits = F.transform("cells", lambda cell: F.struct(cell.alias("cell"), F.lit(False).alias("resident"), F.lit(None).cast("array<int>").alias("cells")))
    spread = placed.select("label", "id", "copies", "embedding", home.alias("home"), F.explode(F.concat(F.array(stays), visits)).alias("at"))
    spread = spread.select("label", "id", "copies", "embedding", "home", "at.*")
    dealt = deal_to_blocks(spread, ["label", "cell"], BLOCK_ROWS)
    found = (
        dealt.groupBy("label", "cell", "stay", "come")
        .applyInArrow(lambda block: _compare(block, width, cosine), "id long, links long, root long")
        .checkpoint()
    )
    roots = group_links(found.select("id", "root"))
    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    classes = (
        classes.join(links, "id", "left")
        .join(roots, "id", "left")
        .select(
            "label",
            "embedding",
            (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
            F.coalesce("root", "id").alias("component_id"),
        )
        .checkpoint()
    )
    linked = vectors.where(usable).join(classes, ["label", "embedding"]).select("vec_id", "n_links", "component_id")
    return linked.withColumn("kept", F.col("vec_id") == F.col("component_id")).unionByName(unlinked)
