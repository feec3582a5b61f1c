"""Near-duplicate documents by bottom-k sketches of their word shingles.

A document is the set of its distinct runs of five words. One hash function
orders all shingles; a document's smallest hashes are its sketch. Documents that
share one of their few smallest values meet in that value's inverted list, the
sketch of the union estimates their similarity, and the full sets confirm it.

* Documents with equal sets are one item from the start.
* An inverted list that many documents share is compared in blocks (see
  ``blocks``); what leaves a block is at most one link per member.
* A pair that shares several values is compared in the list of the smallest.

Two sets at the threshold 0.85 miss each other in the lists with a probability
of about 0.15 ** RETAINED, and the estimate's margin is over four standard
deviations.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epiweather.llm.blocks import Groups, first_common, gather, member_rows, shared_keys
from epiweather.llm.components import component_roots
from epiweather.session import materialize

SHINGLE_WORDS = 5
SKETCH = 64
RETAINED = 8
MARGIN = 0.2
#: Documents of one inverted list that are compared at once.
BLOCK_DOCS = 4096
_FOLDED = 512
#: Members whose pairs are listed at once.
_STRIP = 128
_PAD = np.iinfo(np.int64).max


def shingle_hashes(text: bytes | None) -> np.ndarray:
    """Sorted distinct 63-bit hashes of a text's five-word shingles.

    A-Z are lower-cased; words are runs of other bytes than space and \\t-\\r.
    Fewer than five words make one shingle, no word makes none.
    """
    words = text.lower().split() if text else []
    if not words:
        return np.empty(0, np.int64)
    if len(words) < SHINGLE_WORDS:
        return np.array([xxhash.xxh3_64_intdigest(b" ".join(words), len(words)) >> 1], np.int64)
    each = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    n = len(words) - SHINGLE_WORDS + 1
    mixed = np.zeros(n, np.uint64)
    for k in range(SHINGLE_WORDS):
        mixed = (mixed ^ each[k : k + n]) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(29)
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> np.uint64(32)
    return np.unique(mixed >> np.uint64(1)).astype(np.int64)


def _sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes, prints, sketches = [], [], []
        for text in batch.column(1).cast(pa.binary()).to_pylist():
            found = shingle_hashes(text)
            sizes.append(len(found))
            prints.append(xxhash.xxh3_128_digest(found.tobytes()) if len(found) else None)
            sketches.append(found[:SKETCH])
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(sizes, pa.int64()), pa.array(prints, pa.binary()), pa.array(sketches, pa.list_(pa.int64()))],
            ["doc_id", "n_shingles", "set_print", "sketch"],
        )


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sets = [shingle_hashes(text) for text in batch.column(1).cast(pa.binary()).to_pylist()]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sets, pa.list_(pa.int64()))], ["item", "hashes"])


def _padded(sketches: list[np.ndarray], width: int) -> np.ndarray:
    out = np.full((len(sketches), width), _PAD, np.int64)
    for row, sketch in zip(out, sketches, strict=True):
        row[: min(width, len(sketch))] = sketch[:width]
    return out


def _union_estimate(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Share of the union's smallest SKETCH values that both sides hold."""
    both = np.sort(np.concatenate([a, b], axis=1), axis=1)
    again = np.zeros(both.shape, bool)
    again[:, 1:] = (both[:, 1:] == both[:, :-1]) & (both[:, 1:] != _PAD)
    rank = np.cumsum(~again & (both != _PAD), axis=1)
    kept = rank <= SKETCH
    return (again & kept).sum(axis=1) / np.maximum(1, np.minimum(SKETCH, rank[:, -1]))


def candidate_pairs(
    key: int, own: np.ndarray, sizes: np.ndarray, sketches: np.ndarray, least: float
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Member pairs of one block pair whose estimate comes near ``least``, in parts.

    ``own`` tells the members' blocks: members of the same block meet in the row of
    that block alone. Pairs whose sizes rule them out are dropped. A full block of
    near copies has millions of pairs, so only those of a few members are held at once.
    """
    n = len(sizes)
    if n > 24:
        present = np.zeros((n, _FOLDED), np.float32)
        held = sketches != _PAD
        present[np.nonzero(held)[0], sketches[held] % _FOLDED] = 1
        marks = present.sum(1)
    for first in range(0, n, _STRIP):
        strip = slice(first, first + _STRIP)
        small, large = np.minimum(sizes[strip, None], sizes), np.maximum(sizes[strip, None], sizes)
        fits = small >= least * large - 1e-9
        if own.min() != own.max():
            fits &= own[strip, None] != own
        if n > 24:
            # Folding only adds overlap, but may shrink a side; no pair is lost here.
            fits &= present[strip] @ present.T >= (least - MARGIN) * np.minimum(marks[strip, None], marks)
        i, j = np.nonzero(np.triu(fits, first + 1))
        for at in range(0, len(i), 20_000):
            a, b = i[at : at + 20_000] + first, j[at : at + 20_000]
            mine = first_common(sketches[a, :RETAINED], sketches[b, :RETAINED]) == key
            a, b = a[mine], b[mine]
            near = _union_estimate(sketches[a], sketches[b]) >= least - MARGIN
            yield a[near], b[near]


def _with_partner(least: float):
    """Keep the members of each block pair that have a candidate partner."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch.column("key").to_numpy()
            sizes = batch.column("members").flatten().field("n_shingles").to_numpy()
            rows, items, blocks = [], [], []
            for row, item, own, sketches, at in member_rows(batch, "sketch"):
                has_partner = np.zeros(len(item), bool)
                for i, j in candidate_pairs(keys[row], own, sizes[at], _padded(sketches, SKETCH), least):
                    has_partner[i] = has_partner[j] = True
                paired = np.nonzero(has_partner)[0]
                rows.append(np.full(len(paired), row))
                items.append(item[paired])
                blocks.append(own[paired])
            if rows:
                kept = pa.array(np.concatenate(rows), pa.int64())
                yield pa.RecordBatch.from_arrays(
                    [batch.column(c).take(kept) for c in ("key", "left", "right")]
                    + [pa.array(np.concatenate(blocks), pa.int64()), pa.array(np.concatenate(items), pa.int64())],
                    ["key", "left", "right", "own", "item"],
                )

    return run


def _common(a: np.ndarray, b: np.ndarray) -> int:
    both = np.concatenate([a, b])
    both.sort(kind="stable")
    return int((both[1:] == both[:-1]).sum())


def _confirmed(least: float):
    """Links of each block pair on full sets, leaving out those within a group
    that earlier links already connect."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        percent = round(100 * least)
        for batch in batches:
            keys = batch.column("key").to_numpy()
            left, right = [], []
            for row, item, own, sets, _ in member_rows(batch, "hashes"):
                sizes = np.array([len(x) for x in sets])
                groups = Groups(len(item))
                parts = candidate_pairs(keys[row], own, sizes, _padded(sets, SKETCH), least)
                for i, j in ((int(i), int(j)) for part in parts for i, j in zip(*part, strict=True)):
                    if groups.find(i) != groups.find(j):
                        common = _common(sets[i], sets[j])
                        if 100 * common >= percent * (len(sets[i]) + len(sets[j]) - common):
                            groups.join(i, j)
                            left.append(item[i])
                            right.append(item[j])
            yield pa.RecordBatch.from_arrays([pa.array(left, pa.int64()), pa.array(right, pa.int64())], ["a", "b"])

    return run


def near_duplicate_groups(docs: DataFrame, least_similarity: float = 0.85) -> DataFrame:
    """Group documents whose shingle sets have a Jaccard similarity of
    ``least_similarity`` (in whole percent) or more, directly or through others.

    ``docs`` needs ``doc_id`` (long) and ``text``; other columns are ignored.
    Returns one row per input row: ``doc_id``, ``n_shingles``, ``component_id``
    (the smallest doc_id reachable, itself included) and ``kept`` (whether it is
    that document). Null, empty and blank texts have no shingles and no links.
    Repeated rows get equal results. Rows without a doc_id join no group, have no
    component_id and are kept.
    """
    source = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    sketched = materialize(
        source.mapInArrow(_sketches, "doc_id long, n_shingles long, set_print binary, sketch array<long>"), "sketches"
    )
    known = sketched.where("doc_id IS NOT NULL AND set_print IS NOT NULL")
    equal = known.groupBy("set_print").agg(F.min("doc_id").alias("item"))
    firsts = known.join(equal, "set_print").where("doc_id = item").dropDuplicates(["item"])
    items = materialize(firsts.select("item", "n_shingles", "sketch"), "items")

    retained = items.select(
        F.explode(F.slice("sketch", 1, RETAINED)).alias("key"), "item", F.col("n_shingles").alias("weight")
    )
    met = gather(shared_keys(retained, BLOCK_DOCS), items, ["n_shingles", "sketch"])
    paired = materialize(
        met.mapInArrow(_with_partner(least_similarity), "key long, left long, right long, own long, item long"), "paired"
    )

    wanted = paired.select(F.col("item").alias("doc_id")).distinct()
    full = source.join(wanted, "doc_id", "left_semi").mapInArrow(_sets, "item long, hashes array<long>")
    links = gather(paired, full, ["hashes"]).mapInArrow(_confirmed(least_similarity), "a long, b long")

    roots = component_roots(links)
    grouped = equal.join(roots, F.col("item") == F.col("node"), "left").select(
        "set_print", F.coalesce("root", "item").alias("component_id")
    )
    return (
        sketched.drop("sketch")
        .join(grouped, "set_print", "left")
        .select(
            "doc_id",
            "n_shingles",
            F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")).alias("component_id"),
        )
        .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))
    )
