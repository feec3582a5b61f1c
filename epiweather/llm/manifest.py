"""A Merkle tree over a table: one digest proves its contents, row by row.

Every row is a leaf. Within its source, the leaves in order of id are hashed in runs of
16, the results again, and so on until one digest is left; the sources' digests are
joined the same way to the root. A row's proof is the digests that stand beside its own
on the way up: with them, anyone who has the row can recompute the root.

Each level is one window over runs of 16 rows. Columns at fixed distances before and
after a row, masked where they leave its run, are its siblings, and the first row of a
run hashes all of it to the parent. A run never grows, so a source of any size spreads
over all tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from epiweather.operators.keys import dense_keys
from epiweather.session import materialize

RUN = 16
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")


def row_digest(*values: Column) -> Column:
    """SHA-256 of the values, each with its length in bytes, or ``-`` for null."""
    texts = [value.cast("string") for value in values]
    return _digest(*(F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-")) for text in texts))


def _digest(*parts: Column | str) -> Column:
    return F.sha2(F.concat(*parts).cast("binary"), 256)


def _with_siblings(nodes: DataFrame) -> DataFrame:
    """Add ``run`` and, joined, the digests ``before`` and ``after`` each node in it.

    A node is number ``at`` of the ``n`` of its ``tree`` and level.
    """
    nodes = nodes.withColumn("run", F.expr(f"at div {RUN}"))
    order = Window.partitionBy("tree", "run").orderBy("at")
    slot = F.col("at") % RUN
    length = F.least(F.lit(RUN), F.col("n") - F.col("run") * RUN)
    before = [F.when(slot >= d, F.lag("digest", d).over(order)).otherwise("") for d in range(RUN - 1, 0, -1)]
    after = [F.when(slot + d < length, F.lead("digest", d).over(order)).otherwise("") for d in range(1, RUN)]
    return nodes.withColumns({"before": F.concat(*before), "after": F.concat(*after)})


def _parents(nodes: DataFrame) -> DataFrame:
    """One node per run. A tree that has come down to one node keeps it."""
    whole = F.when(F.col("n") > 1, _digest("digest", "after")).otherwise(F.col("digest"))
    firsts = _with_siblings(nodes).where(F.col("at") % RUN == 0)
    return firsts.select("tree", F.col("run").alias("at"), F.expr(f"(n + {RUN - 1}) div {RUN}").alias("n"), whole.alias("digest"))


def _levels(leaves: DataFrame) -> list[DataFrame]:
    """The nodes of all levels, up to one per tree."""
    levels = [leaves.select("tree", "at", "n", "digest")]
    widest = leaves.agg(F.max("n")).first()[0] or 0
    while widest > 1:
        levels.append(materialize(_parents(levels[-1]), "tree-level"))
        widest = -(-widest // RUN)
    return levels


def _with_path(nodes: DataFrame, above: DataFrame) -> DataFrame:
    """Add ``path``: the siblings of each level from the node up, as its parent has them."""
    own = F.when(F.col("n") > 1, F.array(F.struct("before", "after"))).otherwise(F.array().cast("array<struct<before:string,after:string>>"))
    parents = above.select("tree", F.col("at").alias("run"), F.col("path").alias("_above"))
    return _with_siblings(nodes).join(parents, ["tree", "run"]).withColumn("path", F.concat(own, "_above")).drop("run", "before", "after", "_above")


def _paths(levels: list[DataFrame], top: DataFrame) -> DataFrame:
    """Paths of the level above the leaves; ``top`` has those of each tree's last node."""
    paths = top
    for nodes in reversed(levels[1:-1]):
        paths = _with_path(nodes, paths)
    return paths


def merkle_manifest(docs: DataFrame, received: Column | None = None) -> DataFrame:
    """Digests, proof and check of every row of ``docs``.

    ``docs`` needs ``doc_id``, ``source``, ``lang``, ``n_chars`` and ``text``. With
    ``received``, that text has arrived in place of ``text``, and the check tells whether
    the row still proves the root. Null values, also ids and sources, are values
    like any other; null sources form a source of their own and come first. Rows that
    repeat are leaves of their own. Other columns are ignored, and an empty table gives
    an empty manifest.

    Returns ``doc_id``, ``leaf``, ``subroot`` (of its source), ``root``, ``proof_sha256``
    (digest of all siblings from the leaf up), ``folded_root`` (recomputed from the row as
    received) and ``verified`` (whether that equals the root).
    """
    values = [F.col(name) for name in FIELDS]
    got = F.lit(None).cast("string")
    if received is not None:
        got = F.when(~received.eqNullSafe(F.col("text")), row_digest(*values[:-1], received))
    leaves = materialize(docs.select("doc_id", "source", row_digest(*values).alias("digest"), got.alias("got")), "leaves")
    order = [F.col("source").asc_nulls_first(), F.col("doc_id").asc_nulls_first(), F.col("digest")]
    placed = materialize(dense_keys(leaves, "place", order), "leaves-in-order")
    sources = placed.groupBy("source").agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("n"))
    sources = materialize(dense_keys(sources, "tree", [F.col("source").asc_nulls_first()]), "sources")
    same = placed["source"].eqNullSafe(sources["source"])
    leaves = placed.join(sources, same).select("tree", (F.col("place") - F.col("first")).alias("at"), "n", "doc_id", "digest", "got")
    leaves = materialize(leaves, "leaves-by-source")

    levels = _levels(leaves)
    subroots = levels[-1].select(F.lit(0).alias("tree"), (F.col("tree") - 1).alias("at"), "digest")
    subroots = materialize(subroots.crossJoin(F.broadcast(subroots.agg(F.count(F.lit(1)).alias("n")))), "subroots")
    upper = _levels(subroots)
    root = upper[-1].select(F.col("digest").alias("root"))
    end = upper[-1].withColumn("path", F.array().cast("array<struct<before:string,after:string>>"))
    tops = _with_path(subroots, _paths(upper, end)) if len(upper) > 1 else end
    tops = tops.select((F.col("at") + 1).alias("tree"), F.lit(0).cast("long").alias("at"), F.col("digest").alias("subroot"), "path")
    tops = materialize(tops, "source-paths")
    if len(levels) > 1:
        proven = _with_path(leaves, _paths(levels, tops)).join(tops.select("tree", "subroot"), "tree")
    else:
        proven = leaves.join(tops.select("tree", "subroot", "path"), "tree")
    proof = F.array_join(F.transform("path", lambda level: F.concat(level["before"], level["after"])), "")
    folded = F.aggregate("path", F.coalesce("got", "digest"), lambda own, level: _digest(level["before"], own, level["after"]))
    return (
        proven.crossJoin(F.broadcast(root))
        .select("doc_id", F.col("digest").alias("leaf"), "subroot", "root", _digest(proof).alias("proof_sha256"), folded.alias("folded_root"))
        .withColumn("verified", F.col("folded_root") == F.col("root"))
    )
