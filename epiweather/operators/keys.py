"""Dense surrogate keys 1..n in a global order, without a single-task sort.

A global ``row_number()`` moves every row into one task, and
``monotonically_increasing_id`` leaves gaps and depends on the partitioning.
Instead, rows are range-partitioned by the whole order, sorted and written with
their partition number and their place in it. The partitions' sizes, one row
each, then give every partition its first key. No task holds more than its range,
however many rows share a month or a city.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from epiweather.session import materialize

#: monotonically_increasing_id holds the place in a partition in its low bits.
PLACE_BITS = 33


def dense_keys(df: DataFrame, key: str, order: Sequence[Column]) -> DataFrame:
    """Add ``key`` numbering the rows 1..n by ``order``.

    The rows must be totally ordered by ``order`` for the numbering to be unique and
    independent of the partitioning. They are written to the shared work folder, as
    the numbers hold only for one run of the sort.
    """
    placed = df.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("_at", F.monotonically_increasing_id())
    placed = materialize(placed, "ordered").withColumn("_part", F.shiftright("_at", PLACE_BITS))
    sizes = placed.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"))
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    firsts = sizes.select("_part", F.coalesce(F.sum("_size").over(earlier), F.lit(0)).alias("_first"))
    place = F.col("_at") - F.shiftleft("_part", PLACE_BITS)
    return (
        placed.join(firsts, "_part")
        .withColumn(key, (F.col("_first") + place + 1).cast("long"))
        .select(*df.columns, key)
    )
