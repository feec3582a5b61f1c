"""Remove lines that repeat across documents, keeping the last document's copy.

Two Bloom filters find the line keys that may repeat: one of keys seen once, one of keys
seen again. Each partition fills its own pair while it reads its lines, and the pairs are
merged by segment: what two partitions have both seen once has been seen again. The
second filter is then sent to all tasks. Lines outside it occur in a single document and
stay. Only the suspected repeats are shuffled, as 128-bit digests, and counted exactly,
so a full filter costs time but never changes a result. The filters have BITS_PER_LINE
for each line, up to FILTER_BYTES.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from epiweather.session import materialize

SEGMENTS = 64
BITS_PER_LINE = 16
FILTER_BYTES = 32 << 20
_LOW = (1 << 64) - 1


def line_digests(text: bytes, least_chars: int) -> list[int | None]:
    """A digest for each line's key, None for keys that are too short.

    The key is the line without space and \\t-\\r at its ends, A-Z lower-cased.
    """
    out = []
    for key in map(bytes.strip, text.lower().split(b"\n")):
        counts = len(key) >= least_chars and (key.isascii() or len(key.decode("utf-8", "replace")) >= least_chars)
        out.append(xxhash.xxh3_128_intdigest(key) if counts else None)
    return out


def _signed(values: list[int]) -> pa.Array:
    return pa.array(np.array(values, np.uint64).view(np.int64))


def _line_rows(least_chars: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            which, digests = [], []
            for row, text in enumerate(batch.column(1).cast(pa.binary()).to_pylist()):
                found = {x for x in line_digests(text, least_chars) if x is not None} if text else ()
                which += [row] * len(found)
                digests += found
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0).take(pa.array(which, pa.int64())),
                    _signed([x >> 64 for x in digests]),
                    _signed([x & _LOW for x in digests]),
                ],
                ["doc_id", "high", "low"],
            )

    return run


def segment_words(n_lines: int) -> int:
    """64-bit words of one segment of a filter for so many lines: a power of two."""
    wanted = min(n_lines * BITS_PER_LINE, FILTER_BYTES * 8) / (SEGMENTS * 64)
    return 1 << max(0, int(np.ceil(np.log2(max(wanted, 1)))))


def _see(once: np.ndarray, again: np.ndarray, positions: np.ndarray) -> None:
    """Enter bit positions: those already taken, or given twice, count as seen again."""
    positions = np.sort(positions)
    word, bit = positions >> 6, np.uint64(1) << (positions & 63).astype(np.uint64)
    repeated = np.zeros(len(positions), bool)
    repeated[1:] = positions[1:] == positions[:-1]
    repeated |= (once[word] & bit) != 0
    np.bitwise_or.at(again, word[repeated], bit[repeated])
    np.bitwise_or.at(once, word, bit)


def _filters_of_partition(words: int):
    """The two filters of a partition's lines, one row per segment with any bit."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        once, again = np.zeros((2, SEGMENTS * words), np.uint64)
        for batch in batches:
            high, low = (batch.column(k).to_numpy().view(np.uint64) for k in (0, 1))
            start = (high & np.uint64(SEGMENTS - 1)).astype(np.int64) * (words * 64)
            last = np.uint64(words * 64 - 1)
            ends = [start + (part & last).astype(np.int64) for part in (low, low >> np.uint64(32))]
            # A key whose two positions are the same must not count as its own repeat.
            _see(once, again, np.concatenate([ends[0], ends[1][ends[0] != ends[1]]]))
        pack = zstandard.ZstdCompressor(level=1).compress
        for k in range(SEGMENTS):
            part = slice(k * words, (k + 1) * words)
            if once[part].any():
                yield pa.RecordBatch.from_arrays(
                    [pa.array([k], pa.int64()), *[pa.array([pack(x[part].tobytes())], pa.binary()) for x in (once, again)]],
                    ["segment", "once", "again"],
                )

    return run


def _merged_filters(words: int):
    """Merge the partitions' filters of the segments in this task; returns those of keys seen again."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        merged: dict[int, np.ndarray] = {}
        unpack = zstandard.ZstdDecompressor().decompress
        for batch in batches:
            for k, *packed in zip(*[column.to_pylist() for column in batch.columns], strict=True):
                once, again = (np.frombuffer(unpack(x), np.uint64) for x in packed)
                if k not in merged:
                    merged[k] = np.zeros((2, words), np.uint64)
                merged[k][1] |= again | (merged[k][0] & once)
                merged[k][0] |= once
        for k, (_, again) in merged.items():
            yield pa.RecordBatch.from_arrays(
                [pa.array([k], pa.int64()), pa.array([again.view(np.int64)], pa.list_(pa.int64()))], ["segment", "words"]
            )

    return run


def _suspects(lines: DataFrame) -> DataFrame:
    """Lines whose two bit positions were both seen again."""
    words = segment_words(lines.count())
    filters = (
        lines.select("high", "low")
        .mapInArrow(_filters_of_partition(words), "segment long, once binary, again binary")
        .repartition(SEGMENTS, "segment")
        .mapInArrow(_merged_filters(words), "segment long, words array<long>")
    )
    held = " AND ".join(
        f"(shiftright(words[CAST(shiftright({p}, 6) AS INT)], CAST({p} & 63 AS INT)) & 1) = 1"
        for p in (f"({part} & {words * 64 - 1})" for part in ("low", "shiftrightunsigned(low, 32)"))
    )
    keyed = lines.withColumn("segment", F.expr(f"high & {SEGMENTS - 1}"))
    return keyed.join(F.broadcast(filters), "segment").where(held).select("doc_id", "high", "low")


def _without_lines(text_at: int, least_chars: int, width: int):
    """Drop the lines whose digests the last column lists."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(text_at).cast(pa.binary()).to_pylist()
            n_lines, n_dropped = [], []
            for row, dropped in enumerate(batch.column(width).to_pylist()):
                text = texts[row] or b""
                n_lines.append(text.count(b"\n") + 1)
                n_dropped.append(0)
                if dropped:
                    gone = {(x["high"] & _LOW) << 64 | x["low"] & _LOW for x in dropped}
                    digests = line_digests(text, least_chars)
                    kept = [line for line, x in zip(text.split(b"\n"), digests, strict=True) if x not in gone]
                    n_dropped[-1] = len(digests) - len(kept)
                    texts[row] = b"\n".join(kept)
            columns = [batch.column(i) for i in range(width)]
            columns[text_at] = pa.array(texts, pa.binary()).cast(pa.string())
            yield pa.RecordBatch.from_arrays(
                [*columns, pa.array(n_lines, pa.int64()), pa.array(n_dropped, pa.int64())],
                [*batch.schema.names[:width], "n_lines", "n_dropped"],
            )

    return run


def drop_repeated_lines(docs: DataFrame, least_chars: int = 20, least_docs: int = 3) -> DataFrame:
    """Drop lines found in ``least_docs`` documents or more, save in the largest
    ``doc_id`` that holds them.

    Lines are compared by key (see ``line_digests``); keys under ``least_chars``
    code points never count. Returns all columns of ``docs`` with the remaining
    lines as ``text``, and ``n_lines`` (before dropping) and ``n_dropped``, which
    replace columns of these names. A null text stays null and counts as one empty
    line. Rows that share a doc_id count as one document; rows without one lose
    nothing and count for nothing.
    """
    docs = docs.drop("n_lines", "n_dropped")
    source = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).where("doc_id IS NOT NULL")
    lines = materialize(source.mapInArrow(_line_rows(least_chars), "doc_id long, high long, low long"), "lines")
    suspects = materialize(_suspects(lines), "suspects")
    repeated = (
        suspects.groupBy("high", "low")
        .agg(F.count_distinct("doc_id").alias("n_docs"), F.max("doc_id").alias("last"))
        .where(F.col("n_docs") >= least_docs)
    )
    dropped = (
        suspects.join(repeated, ["high", "low"])
        .where("doc_id <> last")
        .groupBy(F.col("doc_id").alias("_dropped_from"))
        .agg(F.collect_set(F.struct("high", "low")).alias("_dropped"))
    )
    joined = docs.join(dropped, docs["doc_id"] == dropped["_dropped_from"], "left").drop("_dropped_from")
    counts = [StructField(name, LongType()) for name in ("n_lines", "n_dropped")]
    return joined.mapInArrow(
        _without_lines(docs.columns.index("text"), least_chars, len(docs.columns)), StructType([*docs.schema, *counts])
    )
