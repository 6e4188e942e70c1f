"""Sharding by a lookup table that changes little when shards come or go.

Shards take turns claiming slots of a table of prime size, each in its own
order of preference. A document's key is hashed to a slot, so placing it is
one lookup in a small broadcast table.
"""

from __future__ import annotations

from hashlib import blake2b
from math import isqrt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TABLE_SIZE = 65_537  # prime; about a hundred slots or more for each shard keep shares within a few percent


def claim_slots(shards: list[str], table_size: int = TABLE_SIZE) -> list[int]:
    """The number of the shard that owns each slot; every shard gets the same count, give or take one.

    A shard's preferences step through the table from its own start by its
    own stride. The table size must be prime, so that they reach every slot.
    """
    if not 0 < len(shards) <= table_size or len(set(shards)) < len(shards):
        raise ValueError("shards need different names, and at most one shard per slot")
    if table_size < 2 or any(table_size % n == 0 for n in range(2, isqrt(table_size) + 1)):
        raise ValueError(f"the table size must be prime, not {table_size}: else some shards would never find a free slot")
    digests = [blake2b(name.encode(), digest_size=16).digest() for name in shards]
    wanted = [int.from_bytes(d[:8], "big") % table_size for d in digests]
    strides = [int.from_bytes(d[8:], "big") % (table_size - 1) + 1 for d in digests]
    owner = [-1] * table_size
    for turn in range(table_size):
        shard = turn % len(shards)
        while owner[wanted[shard]] >= 0:
            wanted[shard] = (wanted[shard] + strides[shard]) % table_size
        owner[wanted[shard]] = shard
    return owner


def assign_shards(docs: DataFrame, shards: list[str], key: str = "doc_id", table_size: int = TABLE_SIZE) -> DataFrame:
    """``docs`` with a column ``shard`` that names each row's shard, replacing one of that name.

    Rows with the same key, null included, share a shard. The broadcast
    table has ``table_size`` rows whatever the size of ``docs``.
    """
    rows = [(slot, shards[n]) for slot, n in enumerate(claim_slots(shards, table_size))]
    table = F.broadcast(docs.sparkSession.createDataFrame(rows, "_slot long, _shard string"))
    slot = F.pmod(F.xxhash64(F.col(f"`{key}`")), F.lit(table_size))
    return docs.join(table, slot == table["_slot"]).withColumn("shard", table["_shard"]).drop(table["_slot"], table["_shard"])


def write_shards(assigned: DataFrame, path: str) -> None:
    """Write one folder ``shard=<name>`` for each shard; a large shard is split over several tasks and files."""
    assigned.hint("rebalance", "shard").write.partitionBy("shard").parquet(path)
