"""Connected components of a graph that no single machine holds."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vintagebook.llm.common import SPREAD, checkpointed


def _to_smallest(links: DataFrame, larger_only: bool) -> DataFrame:
    """Link each node's neighbours to the smallest of them and itself.

    ``links`` (``a, b``) holds each node ``a`` with its neighbours ``b``. The
    links of a node are dealt to up to ``SPREAD`` tasks, so a node with a third
    of all links is no task of its own.
    """
    dealt = links.withColumn("spread", F.pmod(F.xxhash64("b"), F.lit(SPREAD)))
    whole = Window.partitionBy("a")  # at most SPREAD rows each
    least = (dealt.groupBy("a", "spread").agg(F.min("b").alias("least"))
             .withColumn("least", F.least(F.col("a"), F.min("least").over(whole))))
    joined = dealt.join(least, ["a", "spread"])
    if larger_only:
        return joined.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return (joined.where("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b"))
            .unionByName(least.where("a <> least").select("a", F.col("least").alias("b"))))


def components(links: DataFrame) -> DataFrame:
    """``node, root`` for every node of ``links`` (``a, b``), where ``root`` is
    the smallest node reachable.

    Alternates two steps until nothing changes: hang every node's larger
    neighbours, then all its smaller ones, under the smallest node it knows.
    Each round is stored in the shared checkpoint folder.
    """
    down = F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")
    now = checkpointed(links.where("a <> b").select(*down).distinct())
    seen = None
    while True:
        mark = now.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if mark == seen:
            break
        seen = mark
        both = now.unionByName(now.select(F.col("b").alias("a"), F.col("a").alias("b")))
        hung = _to_smallest(both, larger_only=True).where("a <> b").distinct()
        now = checkpointed(_to_smallest(hung.select(*down), larger_only=False).distinct())
    roots = now.select("b").distinct().select(F.col("b").alias("node"), F.col("b").alias("root"))
    return now.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(roots)
