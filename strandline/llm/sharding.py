"""Stable shards by jump consistent hashing, in Spark expressions only.

A key jumps through ever higher shard numbers; it lies in the last one below
the shard count. The jumps depend on the key alone, so adding a shard moves
only the keys whose next jump lands in it: 1/(n+1) of all, and no table of
shards is needed. The draw for each jump is ``xxhash64(key, shard)``, which is
the same on every platform.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Jumps taken before the rare rest is finished; a key makes about ln(shards).
_USUAL_JUMPS = 24
_ROWS_PER_RUN = 500_000


def jump_shard(key: Column, shards: int) -> Column:
    """Shard 0 to ``shards - 1`` of each key; null is a key like any other."""
    if shards < 1:
        raise ValueError("shards must be 1 or more")
    key = F.coalesce(F.xxhash64(key), F.lit(0))

    def jump(state: Column, _: Column) -> Column:
        after = state["next"]
        draw = (F.shiftrightunsigned(F.xxhash64(key, after), 33) + 1) / F.lit(float(1 << 31))
        return F.when(after < shards, F.struct(after.alias("at"), F.floor((after + 1) / draw).cast("long").alias("next"))).otherwise(state)

    start = F.struct(F.lit(0).cast("long").alias("at"), F.lit(0).cast("long").alias("next"))
    state = F.aggregate(F.sequence(F.lit(1), F.lit(min(shards, _USUAL_JUMPS))), start, jump)
    if shards > _USUAL_JUMPS:
        state = F.when(state["next"] < shards, F.aggregate(F.sequence(F.lit(_USUAL_JUMPS), F.lit(shards)), state, jump)).otherwise(state)
    return state["at"].cast("int")


def number_within(df: DataFrame, group: list[str], order: list[str], name: str, rows: int | None = None) -> DataFrame:
    """Number the rows of each group from 0 without gaps, in column ``name``.

    Each group is cut into runs by a hash of ``order``, so a task holds one run
    and never a whole group. Rows equal in ``order`` must be equal in all that
    matters, as any of them may come first. ``rows`` is the row count, if known.
    """
    runs = max(32, (rows if rows is not None else df.count()) // _ROWS_PER_RUN)
    cut = df.withColumn("_run", F.pmod(F.xxhash64(*order), F.lit(runs)).cast("int"))
    before = Window.partitionBy(*group).orderBy("_run").rowsBetween(Window.unboundedPreceding, -1)
    sizes = cut.groupBy(*group, "_run").agg(F.count(F.lit(1)).alias("_n"))
    sizes = sizes.withColumn("_before", F.coalesce(F.sum("_n").over(before), F.lit(0))).drop("_n")
    place = F.row_number().over(Window.partitionBy(*group, "_run").orderBy(*order))
    numbered = cut.withColumn("_place", place).join(sizes, [*group, "_run"])
    return numbered.select(*df.columns, (F.col("_before") + F.col("_place") - 1).alias(name))


def shard_documents(docs: DataFrame, shards: int) -> DataFrame:
    """Put every document into a shard by its id and number it there.

    Returns doc_id, size (UTF-8 bytes of the text plus 8 for the id),
    text_crc32, law ("key": id and shard count decide), shard, slot (from 0
    without gaps) and grown_shard, the shard after one more is added. A null
    text has no bytes; null and repeated ids are placed like others; other
    columns are ignored; an empty table gives an empty result.
    """
    text = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    placed = docs.select(
        "doc_id",
        (F.octet_length(text) + 8).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.lit("key").alias("law"),
        jump_shard(F.col("doc_id"), shards).alias("shard"),
        jump_shard(F.col("doc_id"), shards + 1).alias("grown_shard"),
    )
    placed = number_within(placed, ["shard"], ["doc_id", "text_crc32", "size"], "slot", docs.count())
    return placed.select("doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")
