"""Near-duplicate documents by SuperMinHash signatures of their word shingles.

Each shingle ranks all slots of a signature by a permutation of its own, and a
slot keeps the smallest rank. The ranks of one shingle differ from slot to
slot, which lowers the variance against independent hashes, and a text stops
as soon as no later rank can win a slot. Slots are banded into buckets, pairs
from a bucket are confirmed on the whole texts, and links are united.
"""

from __future__ import annotations

from hashlib import blake2b

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickmart.config import shared_root
from clickmart.llm.columns import broadcast_if_few, deal_to_blocks
from clickmart.llm.components import group_links

BANDS, ROWS = 20, 4  # two texts with similarity 0.8 miss each other in 3 of 100,000 cases
BLOCK_ROWS = 128  # documents of a bucket that are compared with so many others at a time
SLICE_BYTES = 4_000_000  # so much text is hashed at once

_random = np.random.default_rng(20)
_BYTES = _random.integers(1, 2**64, 256, np.uint64)
_BYTES[65:91] = _BYTES[97:123]  # A-Z count as a-z
_IS_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
_ODD = _random.integers(1, 2**64, 16, np.uint64) | np.uint64(1)
_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_BASE), -1, 2**64))


def _mixed(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit numbers over all others."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: np.uint64, n: int) -> np.ndarray:
    return np.cumprod(np.concatenate([[np.uint64(1)], np.full(n, base)]), dtype=np.uint64)


def _word_codes(data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A hash for each word of several texts that lie one after the other, and the number of its text."""
    inside = ~_IS_SPACE[data]
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    borders = ends[:-1][(ends[:-1] > 0) & (ends[:-1] < len(data))]
    first[borders] = inside[borders]
    last[borders - 1] = inside[borders - 1]
    starts, stops = np.flatnonzero(first), np.flatnonzero(last) + 1
    sums = np.concatenate([[np.uint64(0)], np.cumsum(_BYTES[data] * _powers(_BASE, len(data))[:-1], dtype=np.uint64)])
    codes = (sums[stops] - sums[starts]) * _powers(_INVERSE, len(data))[starts]
    return _mixed(codes), np.searchsorted(ends, starts, side="right")


def _slices(texts: pa.Array):
    """Bytes and ends of as many texts at a time as make up SLICE_BYTES, at least one; a null text is empty."""
    texts = texts.fill_null("").cast(pa.large_string())
    ends = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    start = 0
    while start < len(texts):
        stop = max(start + 1, int(np.searchsorted(ends, ends[start] + SLICE_BYTES, side="right")) - 1)
        yield data[ends[start] : ends[stop]], ends[start + 1 : stop + 1] - ends[start]
        start = stop


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """The sorted, distinct shingle hashes of each text; a text with fewer words than ``width`` is one shingle."""
    sets = []
    for data, ends in _slices(texts):
        codes, text = _word_codes(data, ends) if len(data) else (np.zeros(0, np.uint64), np.zeros(0, np.int64))
        bounds = np.searchsorted(text, np.arange(len(ends) + 1))
        joined = np.zeros(max(0, len(codes) - width + 1), np.uint64)
        for k in range(width):
            joined += codes[k : k + len(joined)] * _ODD[k]
        joined = _mixed(joined)
        for a, b in zip(bounds[:-1], bounds[1:], strict=True):
            if b - a >= width:
                sets.append(np.unique(joined[a : b - width + 1]))
            else:
                sets.append(_mixed((codes[a:b] * _ODD[8 : 8 + b - a]).sum(keepdims=True, dtype=np.uint64)) if b > a else codes[:0])
    return sets


def signatures(sets: list[np.ndarray], slots: int) -> np.ndarray:
    """SuperMinHash: one row per set, with the smallest rank that any element gives each slot."""
    codes, owner = np.concatenate(sets), np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    best = np.full((len(sets), slots), np.iinfo(np.uint64).max)
    order = None
    for turn in range(slots):
        bits = _mixed(codes + np.uint64(int(_BASE) * (turn + 1) % 2**64))
        pick = turn + ((bits >> np.uint64(44)) % np.uint64(slots - turn)).astype(np.int64)
        rank = np.uint64(turn << 44) | (bits & np.uint64(2**44 - 1))
        slot = pick if order is None else order[np.arange(len(order)), pick]
        np.minimum.at(best.reshape(-1), owner * slots + slot, rank)
        left = (best.max(axis=1) >> np.uint64(44) > turn)[owner]  # later ranks are all above this turn's
        if not left.any():
            break
        if order is None:  # the permutations so far: only the first pick has changed places
            order = np.tile(np.arange(slots, dtype=np.uint8 if slots <= 256 else np.int32), (int(left.sum()), 1))
            slot, pick = slot[left], pick[left]
        else:
            order, slot, pick = order[left], slot[left], pick[left]
        order[np.arange(len(order)), pick] = order[:, turn]
        codes, owner = codes[left], owner[left]
    return best


def _sketches(texts: pa.Array, width: int) -> pa.Array:
    """For each text: the size of its shingle set, a digest of the set, and its buckets."""
    sets = shingle_sets(texts, width)
    best = signatures(sets, BANDS * ROWS).reshape(len(sets), BANDS, ROWS)
    buckets = _mixed((best * _ODD[:ROWS]).sum(axis=2, dtype=np.uint64) + np.arange(BANDS, dtype=np.uint64)).astype(np.int64)
    empty = np.array([len(s) == 0 for s in sets])
    digests = [blake2b(s, digest_size=16).digest() if len(s) else None for s in sets]
    ends = np.arange(0, (len(sets) + 1) * BANDS, BANDS, dtype=np.int32)
    lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(buckets.reshape(-1)), mask=pa.array(empty))
    sizes = pa.array([len(s) for s in sets], pa.int64())
    return pa.StructArray.from_arrays([sizes, pa.array(digests, pa.binary()), lists], ["n", "digest", "buckets"])


def _texts_of(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """(id, text) of the documents named in ``ids``, so that joins move no other text."""
    texts = docs.select(F.col("doc_id").alias("id"), "text")
    return texts.join(broadcast_if_few(ids.distinct()), "id", "left_semi")


def _compare(pairs: DataFrame, docs: DataFrame, width: int) -> DataFrame:
    """(id, other, shared, total) for pairs of documents: sizes of the intersection and the union of their shingle sets."""

    @F.arrow_udf("struct<shared: long, total: long>")
    def overlap(ones: pa.Array, others: pa.Array) -> pa.Array:
        both = list(zip(shingle_sets(ones, width), shingle_sets(others, width), strict=True))
        shared = np.array([len(np.intersect1d(a, b, assume_unique=True)) for a, b in both], np.int64)
        total = np.array([len(a) + len(b) for a, b in both], np.int64) - shared
        return pa.StructArray.from_arrays([pa.array(shared), pa.array(total)], ["shared", "total"])

    pairs = pairs.checkpoint()
    texts = _texts_of(docs, pairs.select("id"))
    other_texts = _texts_of(docs, pairs.select(F.col("other").alias("id"))).toDF("other", "other_text")
    joined = pairs.join(texts, "id").join(other_texts, "other")
    return joined.select("id", "other", overlap("text", "other_text").alias("o")).select("id", "other", "o.*")


def _links_in_block(block: pa.Table, width: int, percent: int) -> pa.Table:
    """Links between the visitors and the residents of a block of one bucket.

    Distances, 1 - shared / total, obey the triangle inequality: documents
    whose distances to the hub differ by more than a link's can't be linked.
    Pairs that are united already are left out, and pairs that share several
    buckets are compared in the first.
    """
    guests, here = (block.filter(pc.equal(block["resident"], side)) for side in (False, True))
    (ids, roots, far, buckets), (ids2, roots2, far2, buckets2) = (
        (*(t[name].to_numpy() for name in ("id", "root", "distance")), np.stack(t["buckets"].to_numpy()) if len(t) else None)
        for t in (guests, here)
    )
    found = []
    if len(ids) and len(ids2):
        possible = (roots[:, None] != roots2) & (np.abs(far[:, None] - far2) <= 1 - percent / 100 + 1e-9)
        common = buckets[:, None, :] == buckets2[None]
        place = common.argmax(axis=2)
        possible &= np.take_along_axis(buckets, place, 1) == block["bucket"][0].as_py()
        possible &= common.any(axis=2)
        pairs = np.argwhere(possible)
        if len(pairs):
            sets, sets2 = (shingle_sets(t["text"].combine_chunks(), width) for t in (guests, here))
            for i, j in pairs:
                a, b = sets[i], sets2[j]
                if 100 * min(len(a), len(b)) >= percent * max(len(a), len(b)):
                    shared = len(np.intersect1d(a, b, assume_unique=True))
                    if 100 * shared >= percent * (len(a) + len(b) - shared):
                        found.append((ids[i], ids2[j]))
    return pa.table({"id": pa.array([a for a, _ in found], pa.int64()), "other": pa.array([b for _, b in found], pa.int64())})


def group_near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """One row per document: ``doc_id``, ``n_shingles``, ``component_id``, ``kept``.

    Two documents are linked when their sets of ``width``-word shingles share
    at least ``percent`` percent of their union. ``component_id`` is the
    smallest id reachable over links, and ``kept`` marks the document that has
    it. Words are compared with A-Z in lower case.

    Documents with equal sets stand for each other, so copies are compared
    once. In each bucket everything is first compared with one document, the
    hub; what is not linked with it is then compared with the others, in
    blocks that give only their links.

    Null and empty texts are linked with nothing. Rows without a ``doc_id``
    have no component and are kept. Rows that share an id count as one
    document; other columns are ignored.
    """
    shared_root(docs.sparkSession)

    @F.arrow_udf("struct<n: long, digest: binary, buckets: array<long>>")
    def sketch(texts: pa.Array) -> pa.Array:
        return _sketches(texts, width)

    docs = docs.select("doc_id", "text")
    nodes = docs.select("doc_id", sketch("text").alias("s")).select("doc_id", "s.*").checkpoint()
    classes = (
        nodes.where("digest is not null and doc_id is not null")
        .groupBy("digest", "n", "buckets")
        .agg(F.min("doc_id").alias("id"))
        .checkpoint()
    )
    members = classes.select("id", "n", F.explode("buckets").alias("bucket"))
    shared = members.groupBy("bucket").agg(F.count(F.lit(1)).alias("size")).where("size > 1").checkpoint()
    around = members.join(shared, "bucket").checkpoint()
    # A document that shares large buckets is in the middle of its group, where most others link with it.
    central = around.groupBy("id").agg(F.sum("size").alias("weight")).checkpoint()
    hubs = (
        around.join(central, "id")
        .groupBy("bucket")
        .agg(F.max(F.struct("weight", -F.col("id"))).alias("hub"))
        .select("bucket", (-F.col("hub.col2")).alias("other"))
        .checkpoint()
    )
    around = around.join(hubs, "bucket").select("bucket", "id", "n", "other").checkpoint()
    first = _compare(around.where("id != other").select("id", "other").distinct(), docs, width).checkpoint()
    linked = 100 * F.col("shared") >= percent * F.col("total")
    roots = group_links(first.where(linked).select("id", "other"))

    # What a hub is not linked with may be linked with something else in the bucket.
    far = first.select("id", "other", (1 - F.col("shared") / F.col("total")).alias("distance"))
    placed = (
        around.join(far, ["id", "other"], "left")
        .join(roots, "id", "left")
        .select("bucket", "id", F.coalesce("distance", F.lit(0.0)).alias("distance"), F.coalesce("root", "id").alias("root"))
        .checkpoint()
    )
    link = 1 - percent / 100
    mixed = placed.groupBy("bucket").agg(F.max("distance").alias("most"), F.min("root").alias("a"), F.max("root").alias("b"))
    mixed = mixed.where((F.col("most") > link) & (F.col("a") < F.col("b"))).select("bucket").checkpoint()
    sides = F.when(F.col("distance") > link, F.array(F.lit(True), F.lit(False))).otherwise(F.array(F.lit(True)))
    spread = placed.join(mixed, "bucket").select("*", F.explode(sides).alias("resident")).checkpoint()
    second = (
        deal_to_blocks(spread, ["bucket"], BLOCK_ROWS)
        .join(classes.select("id", "buckets"), "id")
        .join(_texts_of(docs, spread.select("id")), "id")
        .groupBy("bucket", "stay", "come")
        .applyInArrow(lambda block: _links_in_block(block, width, percent), "id long, other long")
    )
    roots = group_links(first.where(linked).select("id", "other").unionByName(second))

    class_of = classes.select("digest", F.col("id").alias("class_id"))
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("root", "class_id", "doc_id"))
    return (
        nodes.select("doc_id", "n", "digest")
        .join(class_of, "digest", "left")
        .join(roots.withColumnRenamed("id", "class_id"), "class_id", "left")
        .select("doc_id", F.col("n").alias("n_shingles"), component.alias("component_id"))
        .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))
    )
