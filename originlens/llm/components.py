"""Groups of rows that belong together: equal keys, and rows reachable by links."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from originlens.session import shared_root

# A group's result is joined back to its rows over this many partitions.
SPREAD = 32


def saved(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the cluster's shared checkpoint folder."""
    context = df.sparkSession.sparkContext
    if not context.getCheckpointDir():
        context.setCheckpointDir(shared_root(df.sparkSession))
    return df.checkpoint()


def with_group_minimum(df: DataFrame, key: Column, row_id: str, first: str, size: str) -> DataFrame:
    """``df`` with the smallest id and the number of rows among those of equal ``key``.

    A null key stands alone. Groups are summed before the shuffle, and their
    results are joined back by key and a share of the ids, so that one group
    may hold most rows without filling one task.
    """
    rows = df.withColumn("_key", key)
    groups = (
        rows.filter(F.col("_key").isNotNull())
        .groupBy("_key")
        .agg(F.min(row_id).alias("_first"), F.count(F.lit(1)).alias("_size"))
        .filter("_size > 1")
        .withColumn("_share", F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1))))
    )
    rows = rows.withColumn("_share", F.coalesce(F.pmod(F.xxhash64(row_id), F.lit(SPREAD)), F.lit(0)).cast("int"))
    return rows.join(groups, ["_key", "_share"], "left").select(
        *[rows[c] for c in df.columns],
        F.coalesce("_first", F.col(row_id)).alias(first),
        F.coalesce("_size", F.lit(1)).cast("long").alias(size),
    )


def in_blocks(rows: DataFrame, group: list[str], size: str, block: int, tasks: int) -> DataFrame:
    """``rows`` dealt to tasks such that any two of one group meet in one, in bounded parts.

    ``size`` has the number of rows of a row's group. Small groups share the
    given number of ``task``s. A group of more than ``block`` rows is split,
    and each ``pair`` of its blocks is a task of its own; ``across`` says that
    ``block`` differs between the rows that are to meet there.
    """
    own = F.xxhash64(*group, "pair")
    return (
        rows.withColumn("blocks", F.ceil(F.col(size) / block).cast("int"))
        .withColumn("block", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .withColumn("pair", F.least("block", "other") * F.col("blocks") + F.greatest("block", "other"))
        .withColumn("across", F.col("block") != F.col("other"))
        .withColumn("task", F.when(F.col("blocks") > 1, own).otherwise(F.pmod(own, F.lit(tasks))))
        .drop("blocks", "other", size)
    )


def connected_components(links: DataFrame) -> DataFrame:
    """``(id, component)`` for every id in ``links(a, b)``; a component is named by its smallest id.

    Every id takes its smallest neighbour as parent, parents are followed up to
    their roots, and the roots' remaining links form the next, smaller graph.
    At least half of the linked ids leave in each round. Each table is kept in
    the checkpoint folder, so a lost executor costs no earlier round.
    """
    low, high = F.least("a", "b").alias("low"), F.greatest("a", "b").alias("high")
    links = saved(links.select(low, high).filter("low < high").distinct())
    ids = saved(links.select(F.explode(F.array("low", "high")).alias("id")).distinct())
    labels = ids.withColumn("component", F.col("id"))
    while not links.isEmpty():
        parents = _roots(saved(links.groupBy(F.col("high").alias("id")).agg(F.min("low").alias("parent"))))
        labels = saved(_replaced(labels, "component", parents))
        links = _replaced(_replaced(links, "low", parents), "high", parents)
        links = saved(
            links.select(F.least("low", "high").alias("low"), F.greatest("low", "high").alias("high"))
            .filter("low < high")
            .distinct()
        )
    return labels


def _replaced(df: DataFrame, column: str, parents: DataFrame) -> DataFrame:
    found = parents.select(F.col("id").alias("_id"), F.col("parent").alias("_parent"))
    joined = df.join(found, df[column] == F.col("_id"), "left")
    return joined.withColumn(column, F.coalesce("_parent", column)).select(df.columns)


def _roots(parents: DataFrame) -> DataFrame:
    """Follow each id's parents to the last one, doubling the step each time."""
    while True:
        above = parents.select(F.col("id").alias("_id"), F.col("parent").alias("_above"))
        if parents.join(above, parents["parent"] == F.col("_id"), "left_semi").isEmpty():
            return parents
        parents = saved(_replaced(parents, "parent", parents))
