"""Jump consistent hashing: stable keys go to shards without a table of ring positions.

A key jumps from shard to shard with draws that depend on the key alone. The
last jump that stays below the number of shards decides. One more shard can
only add one more jump, so rows move into the new shard and nowhere else.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickpulse.llm.columns import fresh, read_corpus

# Few keys jump more often than this; those that do go on in a second loop.
USUAL_JUMPS = 24


def _jump(state: Column, steps: Column, key: Column, shards: int) -> Column:
    """Apply up to ``size(steps)`` jumps to (shard so far, where the key jumps next)."""

    def once(at: Column, _: Column) -> Column:
        draw = (F.shiftrightunsigned(F.xxhash64(key, at["next"]), 33) + 1) / F.lit(float(1 << 31))
        further = F.struct(at["next"].alias("shard"), F.floor((at["next"] + 1) / draw).alias("next"))
        return F.when(at["next"] < shards, further).otherwise(at)

    return F.aggregate(steps, state, once)


def jump_shard(key: Column, shards: int) -> Column:
    """The shard of ``key``, from 0 to ``shards - 1``.

    A null key is a key like any other. Every jump goes at least one shard on,
    so ``shards`` jumps are always enough.
    """
    if shards < 1:
        raise ValueError("at least one shard is needed")
    start = F.struct(F.lit(-1).cast("long").alias("shard"), F.lit(0).cast("long").alias("next"))
    usual = min(shards, USUAL_JUMPS)
    first = _jump(start, F.sequence(F.lit(1), F.lit(usual)), key, shards)
    if usual == shards:
        return first["shard"].cast("int")
    rest = F.when(first["next"] >= shards, first).otherwise(
        _jump(first, F.sequence(F.lit(usual + 1), F.lit(shards)), key, shards))
    return rest["shard"].cast("int")


def assign_shards(df: DataFrame, key: str, shards: int, shard: str = "shard") -> DataFrame:
    """``df`` with the column ``shard``; a column of that name is replaced.

    No row moves between tasks: the shard is an expression over the key.
    Repeated keys share a shard. An empty table stays empty.
    """
    return df.withColumn(shard, jump_shard(F.col(key), shards))


def number_slots(df: DataFrame, shard: str = "shard", slot: str = "slot") -> DataFrame:
    """Number the rows of each shard from 0 without a gap.

    Rows are written once with the partition they were read in. Each partition
    numbers its own rows of a shard, and starts where the partitions before it
    end, so no shard has to fit into one task. Pass narrow rows: they are
    written to the checkpoint folder.
    """
    row, part, before = fresh(df, "row_"), fresh(df, "part_"), fresh(df, "before_")
    rows = df.withColumn(row, F.monotonically_increasing_id()).checkpoint()
    rows = rows.withColumn(part, F.shiftright(row, 33))
    counts = rows.groupBy(shard, part).agg(F.count("*").alias(before))
    earlier = Window.partitionBy(shard).orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select(F.col(shard).alias("shard_of_start"), F.col(part).alias("part_of_start"),
                           F.coalesce(F.sum(before).over(earlier), F.lit(0)).alias(before))
    own = F.row_number().over(Window.partitionBy(shard, part).orderBy(row)) - 1
    return (rows.withColumn(slot, own)
            .join(starts, (F.col(shard) == F.col("shard_of_start")) & (F.col(part) == F.col("part_of_start")))
            .withColumn(slot, (F.col(slot) + F.col(before)).cast("long"))
            .drop(row, part, before, "shard_of_start", "part_of_start"))


def document_shards(spark: SparkSession, base_dir: str, shards: int = 16) -> DataFrame:
    """The shard and slot of every document, and its shard if one more is added.

    The size is the text's UTF-8 bytes plus one; a null text counts as empty.
    """
    text = F.coalesce("text", F.lit(""))
    docs = read_corpus(spark, base_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
        F.lit("key").alias("law"))
    placed = assign_shards(assign_shards(docs, "doc_id", shards), "doc_id", shards + 1, "grown_shard")
    return number_slots(placed).select("doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")
