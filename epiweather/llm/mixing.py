"""Mix sources to target weights by systematic sampling.

Every document of a source is expected in the mix ``target / source size``
times. With documents in line, the running sum of these expectations plus one
random offset crosses whole numbers; a document is taken once for each crossing.
The line is ordered by size, so long and short documents are taken evenly and a
source's taken size stays close to its target.

The position in line needs no sort of a whole source: documents are grouped by
source, size class and a hash of their id, the counts of the groups give each
group's start, and only a group is sorted. All steps are DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Size classes per doubling, and groups per class.
CLASSES = 8
GROUPS = 64
_STEPS = 1024


def word_count(text: Column) -> Column:
    """Words of a text: runs of characters other than space and \\t-\\r; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: list[float], share: float, most_repeats: float) -> DataFrame:
    """Add each source's ``target`` to a table of ``source`` and ``source_size``.

    Sources in code point order, null last, take the ``weights`` in turn and share
    ``share`` times the whole size. No target exceeds ``most_repeats`` times its
    source; what is over goes to the others by weight. One row per source is all
    that the ordering windows here hold.
    """
    turn = Window.orderBy(F.col("source").asc_nulls_last())
    every = Window.partitionBy(F.lit(0))
    weighted = sizes.select(
        "source",
        "source_size",
        F.element_at(F.array(*map(F.lit, weights)), (F.row_number().over(turn) - 1) % len(weights) + 1).alias("weight"),
        (F.col("source_size") * most_repeats).alias("cap"),
        (F.sum("source_size").over(every) * share).alias("wanted"),
    )
    # Raising one level for all, sources fill up in the order of cap / weight.
    filling = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    so_far = filling.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    open_weight = F.sum("weight").over(every) - F.sum("weight").over(so_far)
    level = F.sum("cap").over(so_far) + F.col("cap") / F.col("weight") * open_weight
    filled = weighted.withColumn("full", level <= F.col("wanted"))
    left = F.col("wanted") - F.sum(F.when(F.col("full"), F.col("cap")).otherwise(0.0)).over(every)
    share_out = F.sum(F.when(F.col("full"), 0.0).otherwise(F.col("weight"))).over(every)
    part = F.when(F.col("full"), F.col("cap")).otherwise(
        F.least("cap", left * F.col("weight") / F.when(share_out > 0, share_out))
    )
    return filled.select("source", "source_size", part.alias("target"))


def _before(keys: list[str], order: str) -> Column:
    """Rows of the groups that come earlier."""
    earlier = Window.partitionBy(*keys).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    return F.coalesce(F.sum("_n").over(earlier), F.lit(0))


def mix_sources(
    docs: DataFrame,
    weights: list[float] | None = None,
    share: float = 1.5,
    most_repeats: float = 2.0,
    seed: int = 0,
) -> DataFrame:
    """How often each document enters the mix.

    ``docs`` needs ``doc_id``, ``source`` and ``size`` (long, not negative; null
    counts as 0). Returns its rows and columns with ``source_size``, ``target`` and
    ``copies`` added (replacing columns of these names); copies are at most
    ``most_repeats``, rounded up. Sources without any size get no copies. Null is a
    source of its own. A rerun gives the same mix.
    """
    weights = [float(w) for w in weights or (5, 2, 1)]
    docs = docs.drop("source_size", "target", "copies")
    docs = docs.withColumn("size", F.coalesce(F.col("size").cast("long"), F.lit(0).cast("long")))
    group = ["_source", "_class", "_group"]
    placed = (
        docs.withColumn("_source", F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit("")))
        .withColumn("_class", F.floor(F.log2(F.col("size") + 1.0) * CLASSES).cast("int"))
        .withColumn("_group", F.expr(f"CAST(pmod(xxhash64(doc_id), {GROUPS}) AS INT)"))
    )
    groups = placed.groupBy(*group).agg(F.count(F.lit(1)).alias("_n"), F.sum("size").alias("_size"))
    classes = groups.groupBy("_source", "_class").agg(F.sum("_n").alias("_n"), F.sum("_size").alias("_size"))
    sizes = classes.groupBy("_source").agg(F.sum("_size").alias("source_size"))
    source = F.when(F.col("_source") != "", F.expr("substring(_source, 2)"))
    targets = source_targets(sizes.select(source.alias("source"), "source_size"), weights, share, most_repeats)
    rates = targets.select(
        F.coalesce(F.concat(F.lit("="), "source"), F.lit("")).alias("_source"),
        "source_size",
        "target",
        F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0).alias("_rate"),
        (F.pmod(F.xxhash64("source", F.lit(seed)), F.lit(_STEPS)) / _STEPS).alias("_offset"),
    )
    starts = (
        groups.withColumn("_in_class", _before(["_source", "_class"], "_group"))
        .join(
            classes.select("_source", "_class", _before(["_source"], "_class").alias("_in_source")),
            ["_source", "_class"],
        )
        .join(rates, "_source")
        .select(*group, (F.col("_in_class") + F.col("_in_source")).alias("_start"), "source_size", "target", "_rate", "_offset")
    )
    line = Window.partitionBy(*group).orderBy("size", "doc_id")
    place = F.col("_start") + F.col("_place")
    crossed = F.floor(place * F.col("_rate") + F.col("_offset")) - F.floor((place - 1) * F.col("_rate") + F.col("_offset"))
    return (
        placed.withColumn("_place", F.row_number().over(line))
        .join(starts, group)
        .withColumn("copies", crossed.cast("int"))
        .select(*docs.columns, "source_size", "target", "copies")
    )
