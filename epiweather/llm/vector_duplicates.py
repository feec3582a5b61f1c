"""Near-duplicate vectors by cross-polytope hashing.

A vector is turned by random signs and fast Hadamard transforms and hashed to the
nearest of the 2d signed axes; HASHES such turns make one bucket. In each of
TABLES tables a vector is put in its PROBES likeliest buckets. Two vectors with a
cosine of 0.95 miss each other in all tables with a probability under one in a
million. Buckets are compared in blocks (see ``blocks``) in double precision; a pair
that meets in several buckets is counted in the first. Equal vectors are one item
from the start.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epiweather.llm.blocks import Groups, gather, member_rows, shared_keys
from epiweather.llm.components import component_roots
from epiweather.session import materialize

TABLES = 8
HASHES = 3
PROBES = 6
#: Vectors of one bucket that are compared at once.
BLOCK_VECTORS = 1024


def hadamard(x: np.ndarray) -> np.ndarray:
    """Fast Walsh-Hadamard transform of each row; the width is a power of two."""
    n, width = x.shape
    half = 1
    while half < width:
        pairs = x.reshape(n, -1, 2, half)
        x = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2).reshape(n, width)
        half *= 2
    return x / np.sqrt(width)


def buckets(unit: np.ndarray) -> np.ndarray:
    """The TABLES * PROBES buckets of each unit vector."""
    n, width = len(unit), 1 << max(1, int(unit.shape[1] - 1).bit_length())
    padded = np.zeros((n, width))
    padded[:, : unit.shape[1]] = unit
    rng = np.random.default_rng(width)
    choices = np.array([c for c in product(range(3), repeat=HASHES) if sum(c) <= HASHES])
    reach = min(3, width)
    out = []
    for table in range(TABLES):
        code, loss = np.zeros((n, len(choices)), np.int64), np.zeros((n, len(choices)))
        for k in range(HASHES):
            turned = padded
            for _ in range(3):
                turned = hadamard(turned * rng.choice([-1.0, 1.0], width))
            near = np.argsort(-np.abs(turned), axis=1, kind="stable")[:, :reach]
            value = np.take_along_axis(turned, near, 1)
            taken = np.minimum(choices[:, k], reach - 1)
            code = code * (2 * width) + (2 * near + (value < 0))[:, taken]
            loss += ((np.abs(value[:, :1]) - np.abs(value)) ** 2)[:, taken]
        likeliest = np.argsort(loss, axis=1, kind="stable")[:, :PROBES]
        out.append(np.take_along_axis(code, likeliest, 1) * TABLES + table)
    return np.concatenate(out, axis=1)


def _hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        vectors = [np.array(v, float) if v is not None else np.empty(0) for v in batch.column(1).to_pylist()]
        keys: list[np.ndarray | None] = [None] * len(vectors)
        usable = [k for k, v in enumerate(vectors) if len(v) and np.isfinite(v).all() and v.any()]
        for width in {len(vectors[k]) for k in usable}:
            rows = [k for k in usable if len(vectors[k]) == width]
            x = np.stack([vectors[k] for k in rows])
            x /= np.abs(x).max(axis=1, keepdims=True)
            # Vectors of another length never share a bucket.
            found = buckets(x / np.linalg.norm(x, axis=1, keepdims=True)) * 8191 + width
            for k, row in zip(rows, found, strict=True):
                keys[k] = np.unique(row)
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), batch.column(1), pa.array(keys, pa.list_(pa.int64()))], ["vec_id", "vector", "keys"]
        )


def _linked(least: float):
    """Links of each block pair: their number per member, and enough of them to
    connect the members they connect."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch.column("key").to_numpy()
            flat = batch.column("members").flatten()
            copies = flat.field("copies").to_numpy()
            held = flat.field("keys")
            cuts, content = held.offsets.to_numpy() - held.offsets[0].as_py(), held.flatten().to_numpy()
            items, others, links = [], [], []
            for row, item, own, vectors, at in member_rows(batch, "vector"):
                x = np.stack(vectors).astype(float)
                x /= np.abs(x).max(axis=1, keepdims=True)
                x /= np.linalg.norm(x, axis=1, keepdims=True)
                near = np.triu(x @ x.T >= least, 1)
                if own.min() != own.max():
                    near &= own[:, None] != own[None, :]
                i, j = np.nonzero(near)
                if not len(i):
                    continue
                # Members without a smaller key in common meet here first.
                mine = [content[cuts[m] : cuts[m + 1]] for m in range(at.start, at.stop)]
                earlier = [k[k < keys[row]] for k in mine]
                known, held_by = np.unique(np.concatenate(earlier), return_counts=True)
                known = known[held_by > 1]
                if len(known):
                    shares = np.zeros((len(mine), len(known)), np.float32)
                    for m, k in enumerate(earlier):
                        shares[m, np.searchsorted(known, k[np.isin(k, known)])] = 1
                    first = (shares @ shares.T)[i, j] == 0
                    i, j = i[first], j[first]
                weight = copies[at]
                number = np.bincount(i, weight[j], len(item)) + np.bincount(j, weight[i], len(item))
                some = np.nonzero(number)[0]
                items += item[some].tolist()
                others += [None] * len(some)
                links += number[some].astype(np.int64).tolist()
                groups = Groups(len(item))
                for a, b in zip(i.tolist(), j.tolist(), strict=True):
                    if groups.join(a, b):
                        items.append(int(item[a]))
                        others.append(int(item[b]))
                        links.append(0)
            yield pa.RecordBatch.from_arrays(
                [pa.array(x, pa.int64()) for x in (items, others, links)], ["item", "other", "links"]
            )

    return run


def vector_groups(vectors: DataFrame, least_cosine: float = 0.95) -> DataFrame:
    """Link vectors with a cosine of ``least_cosine`` or more, and group them.

    ``vectors`` needs ``vec_id`` (long) and ``embedding`` (array of numbers); other
    columns are ignored. Returns one row per input row: ``vec_id``, ``n_links`` (other
    vectors linked directly), ``component_id`` (the smallest vec_id reachable, itself
    included) and ``kept`` (whether it is that vector). Vectors that are null, empty,
    zero or hold null or non-finite numbers, and rows without a vec_id, link with
    nothing. Rows that repeat a vec_id and its vector count once.
    """
    source = vectors.select(
        F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("vector")
    )
    hashed = source.mapInArrow(_hashed, "vec_id long, vector array<double>, keys array<long>")
    hashed = materialize(hashed.withColumn("print", F.when(F.col("keys").isNotNull(), F.expr("sha2(CAST(to_json(struct(vector)) AS BINARY), 256)"))), "vectors")
    usable = hashed.where("vec_id IS NOT NULL AND print IS NOT NULL")
    equal = usable.groupBy("print").agg(F.min("vec_id").alias("item"), F.count_distinct("vec_id").alias("copies"))
    items = usable.join(equal, "print").where("vec_id = item").dropDuplicates(["print"])
    items = materialize(items.select("item", "copies", "vector", "keys"), "items")

    members = items.select(F.explode("keys").alias("key"), "item", F.size("vector").alias("weight"))
    found = gather(shared_keys(members, BLOCK_VECTORS), items, ["copies", "vector", "keys"])
    found = materialize(found.mapInArrow(_linked(least_cosine), "item long, other long, links long"), "links")
    numbers = found.groupBy("item").agg(F.sum("links").alias("links"))
    roots = component_roots(found.where("other IS NOT NULL").select("item", "other"))
    results = (
        equal.join(numbers, "item", "left")
        .join(roots, F.col("item") == F.col("node"), "left")
        .select(
            "print",
            (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
            F.coalesce("root", "item").alias("component_id"),
        )
    )
    known = F.col("vec_id").isNotNull()
    return (
        hashed.select("vec_id", "print")
        .join(results, "print", "left")
        .select(
            "vec_id",
            F.when(known, F.coalesce("n_links", F.lit(0))).otherwise(F.lit(0)).cast("long").alias("n_links"),
            F.when(known, F.coalesce("component_id", "vec_id")).alias("component_id"),
        )
        .withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True)))
    )
