"""Keep the latest row per key without a window.

``max(struct(order..., payload...))`` per key is an aggregation, so Spark runs
a partial (map-side) aggregation before the shuffle: exact repeats and
superseded revisions collapse inside each input partition, and a key that
holds a large share of the rows never reaches one task whole.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    payload: Sequence[str],
) -> DataFrame:
    """One row per ``keys``: the row with the greatest ``order`` tuple.

    Ties on the whole order tuple must only occur between identical rows
    (put a unique id last in ``order``). Returns ``keys + order + payload``.
    NULLs in an order column rank below any value.
    """
    fields = list(dict.fromkeys([*order, *payload]))
    best = F.max(F.struct(*[F.col(c) for c in fields])).alias("_best")
    return df.groupBy(*keys).agg(best).select(*keys, *[F.col(f"_best.{c}").alias(c) for c in fields])
