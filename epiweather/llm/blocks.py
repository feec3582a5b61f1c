"""Compare the members of shared keys in blocks of bounded size.

Similarity joins find candidates through keys that similar items share: the
members of one key have to be compared with each other. One key may be shared
by a large part of all rows, so its members are cut into blocks and each pair of
blocks becomes one row, small enough for one task. No pair of members is left
out and none is written: the comparing function gets whole blocks and returns
what it found.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCK_WEIGHT = 4_000_000


def shared_keys(members: DataFrame, block_items: int) -> DataFrame:
    """Deal the members of every key with at least two of them to block pairs.

    ``members`` has ``key``, ``item`` and ``weight`` (the size of what will be
    compared). Returns ``key``, ``left``, ``right``, ``own`` and ``item``: a member
    of block ``own`` is in one row for each of its key's blocks. A key has as many
    blocks as keep each near ``block_items`` members and BLOCK_WEIGHT in sum.
    """
    sizes = (
        members.groupBy("key")
        .agg(F.count(F.lit(1)).alias("n"), F.sum("weight").alias("total"))
        .where("n > 1")
        .select(
            "key",
            F.ceil(F.greatest(F.col("n") / block_items, F.col("total") / BLOCK_WEIGHT)).cast("int").alias("blocks"),
        )
    )
    dealt = members.join(sizes, "key").withColumn("own", F.expr("pmod(xxhash64(item), blocks)"))
    other = F.explode(F.expr("sequence(0L, CAST(blocks - 1 AS BIGINT))")).alias("other")
    return dealt.select("key", "item", "own", other).select(
        "key", F.least("own", "other").alias("left"), F.greatest("own", "other").alias("right"), "own", "item"
    )


def gather(block_rows: DataFrame, payload: DataFrame, columns: list[str]) -> DataFrame:
    """One row per block pair; ``members`` holds item, own block and ``columns``."""
    member = F.struct("item", "own", *columns)
    rows = block_rows.join(payload, "item").groupBy("key", "left", "right").agg(F.collect_list(member).alias("members"))
    return rows.where(F.size("members") > 1)


def member_rows(batch: pa.RecordBatch, values: str) -> Iterator[tuple[int, np.ndarray, np.ndarray, list[np.ndarray], slice]]:
    """Each block pair of a batch: row, items, own blocks, arrays ``values``, and
    where its members lie among all members of the batch."""
    members = batch.column("members")
    ends = members.offsets.to_numpy() - members.offsets[0].as_py()
    flat = members.flatten()
    items, own, lists = flat.field("item").to_numpy(), flat.field("own").to_numpy(), flat.field(values)
    cuts, content = lists.offsets.to_numpy() - lists.offsets[0].as_py(), lists.flatten().to_numpy(zero_copy_only=False)
    for row in range(batch.num_rows):
        at = slice(int(ends[row]), int(ends[row + 1]))
        yield row, items[at], own[at], [content[cuts[x] : cuts[x + 1]] for x in range(at.start, at.stop)], at


class Groups:
    """Union-find over the members of one block pair."""

    def __init__(self, n: int):
        self.parent = list(range(n))

    def find(self, x: int) -> int:
        parent = self.parent
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    def join(self, a: int, b: int) -> bool:
        """Whether the two were apart."""
        a, b = self.find(a), self.find(b)
        if a == b:
            return False
        self.parent[max(a, b)] = min(a, b)
        return True


def first_common(keys_a: np.ndarray, keys_b: np.ndarray) -> np.ndarray:
    """For each row of two key matrices, the smallest value they share.

    A pair of items that share several keys is left to this one, so it is
    handled once. Rows must share a value.
    """
    same = (keys_a[:, :, None] == keys_b[:, None, :]).any(axis=2)
    return np.where(same, keys_a, np.iinfo(np.int64).max).min(axis=1)
