"""Bounded, repeatable samples of labelled documents to fit small models on."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epiweather.session import materialize

#: Labels whose counts are sent to all tasks; more are joined by a shuffle.
BROADCAST_LABELS = 100_000


def sampled_share(count: str, per_label: int, labels: int, most: int):
    """The share of a label's rows to take so that its sample has the size it may have."""
    return F.lit(min(per_label, most / max(labels, 1))) / F.col(count)


def sample_by_label(rows: DataFrame, label: str, per_label: int, most: int = 128_000) -> DataFrame:
    """About ``per_label`` rows of each label, or all where there are fewer.

    Rows are picked by a hash of ``doc_id``, so a rerun picks the same. Null labels are
    left out. With so many labels that the sample would pass ``most`` rows, all labels
    give fewer.
    """
    rows = rows.where(F.col(label).isNotNull())
    counts = materialize(rows.groupBy(label).agg(F.count(F.lit(1)).alias("_count")), "label-counts")
    labels = counts.count()
    shares = counts.select(label, sampled_share("_count", per_label, labels, most).alias("_share"))
    shares = F.broadcast(shares) if labels <= BROADCAST_LABELS else shares
    # The upper 53 bits of the hash, as a number from 0 to 1.
    draw = F.shiftrightunsigned(F.xxhash64("doc_id"), 11) / F.lit(float(2**53))
    return rows.join(shares, label).where(draw < F.col("_share")).select(*rows.columns)
