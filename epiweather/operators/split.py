"""Exact-size, partition-independent train/test split.

Each row's rank is taken in the order of ``md5(seed | keys)``; the
``ceil(share * n)`` lowest ranks are the test rows. Ranks come from
``dense_keys`` bucketed by the first hex digits of the hash, so no single task
sorts all rows and the same rows give the same split on any partitioning.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epiweather.operators.keys import dense_keys


def hashed_split(
    df: DataFrame,
    keys: Sequence[str],
    test_share: float = 0.15,
    seed: int = 42,
    split_col: str = "split",
) -> DataFrame:
    """Add ``split`` = ``test`` for exactly ceil(test_share * n) rows, else ``train``."""
    digest = F.md5(F.concat_ws("|", F.lit(str(seed)), *[F.col(k).cast("string") for k in keys]))
    hashed = df.withColumn("_hash", digest)
    ranked = dense_keys(
        hashed,
        "_rank",
        order=[F.col("_hash"), *[F.col(k) for k in keys]],
    )
    total = df.agg(F.count(F.lit(1)).alias("_n"))
    test_rows = F.ceil(F.lit(test_share) * F.col("_n"))
    return (
        ranked.crossJoin(F.broadcast(total))
        .withColumn(split_col, F.when(F.col("_rank") <= test_rows, F.lit("test")).otherwise(F.lit("train")))
        .drop("_hash", "_rank", "_n")
    )
