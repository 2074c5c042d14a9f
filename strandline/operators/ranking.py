"""Ranks inside sorted groups without a single-task window.

A ``row_number`` window over a whole group puts that group in one task, which
fails when one group (a hot region, a whole table) holds a large share of the
rows. Here rows are range-partitioned on (group, order) so a large group is
spread over many sorted partitions; each partition numbers its rows locally
and a small table of per-partition counts supplies the offsets.

The sorted, locally numbered rows are checkpointed to the shared checkpoint
folder before the counts are taken: range bounds come from sampling, so two
evaluations of the same plan may cut partitions differently, and the counts
and the numbering must see the very same partitions. The checkpoint also
spares a lost executor from recomputing the sort.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strandline.common import cut_lineage



def rank_within(df: DataFrame, group: list[str], order: list, rank_col: str = "rank", partitions: int | None = None) -> DataFrame:
    """Add ``rank_col``: 1-based position of each row inside its group in
    ``order``; rows equal in the order take their ranks in any order.

    ``order`` entries are column names or sort expressions. The result comes
    out range-partitioned and sorted by (group, order).
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = [F.col(g) for g in group] + [F.col(o) if isinstance(o, str) else o for o in order]
    s = df.repartitionByRange(n, *keys).sortWithinPartitions(*keys)
    s = s.withColumn("_rk_part", F.spark_partition_id()).withColumn("_rk_id", F.monotonically_increasing_id())
    s = cut_lineage(s)
    grp = [F.col(g) for g in group]
    counts = s.groupBy("_rk_part", *grp).agg(F.count(F.lit(1)).alias("_rk_n"), F.min("_rk_id").alias("_rk_min"))
    before = Window.partitionBy(*grp).orderBy("_rk_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_rk_off", F.coalesce(F.sum("_rk_n").over(before), F.lit(0)))
    renamed = [F.col(g).alias(f"_rk_g{i}") for i, g in enumerate(group)]
    # Each range partition covers one contiguous key range, so this table has
    # at most (partitions + groups) rows: it is safe to broadcast as long as
    # the grouping key is bounded (regions of a plan, or no group at all).
    offsets = F.broadcast(offsets.select(F.col("_rk_part").alias("_rk_p"), *renamed, "_rk_off", "_rk_min"))
    keys_eq = [F.col("_rk_part") == F.col("_rk_p")] + [F.col(g).eqNullSafe(F.col(f"_rk_g{i}")) for i, g in enumerate(group)]
    joined = s.join(offsets, keys_eq, "inner")
    return joined.select(
        *[F.col(c) for c in df.columns],
        (F.col("_rk_off") + F.col("_rk_id") - F.col("_rk_min") + 1).cast("long").alias(rank_col),
    )
