"""Operators on the message log: quarantine, delivery duplicates, lag and lateness."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from moodweave.sources.messages import message_fault, with_envelope


def with_malformed_reason(messages: DataFrame, value_col: str = "value", out_col: str = "reason") -> DataFrame:
    """Add the first reason a message cannot yield a post, or null when it can. The message is parsed once."""
    return with_envelope(messages, value_col).withColumn(out_col, message_fault(F.col(value_col), F.col("envelope"))).drop("envelope")


def malformed_messages(messages: DataFrame, keep: Sequence[str] = ("msg_partition", "msg_offset", "msg_time")) -> DataFrame:
    """Messages that cannot yield a post, with the first reason that applies."""
    return (with_malformed_reason(messages.select(*keep, "value"))
            .where(F.col("reason").isNotNull()).select(*keep, "reason"))


def dedup_messages(messages: DataFrame, ids: Column) -> DataFrame:
    """First delivery (smallest msg_time, then partition, then offset) of each non-null id.

    Messages without an id are all kept. The pick is an algebraic min over a
    struct, so a hot id is reduced map-side before the shuffle.
    """
    with_id = messages.withColumn("Id", ids)
    cols = [c for c in with_id.columns]
    order = ["msg_time", "msg_partition", "msg_offset"]
    rest = [c for c in cols if c not in order + ["Id"]]
    first = (with_id.where(F.col("Id").isNotNull())
             .groupBy("Id")
             .agg(F.min(F.struct(*order, *rest)).alias("m"))
             .select(*[F.col("m").getField(c).alias(c) for c in order + rest], "Id"))
    orphans = with_id.where(F.col("Id").isNull())
    return first.unionByName(orphans)


def duplicate_deliveries(decoded: DataFrame) -> DataFrame:
    """Ids found in two or more messages, with first/last arrival and distinct values.

    Counted in two levels (id, value) then id, so distinct values need no
    per-group set in memory.
    """
    per_value = (decoded.where(F.col("Id").isNotNull())
                 .groupBy("Id", F.sha2("value", 256))
                 .agg(F.count(F.lit(1)).alias("n"), F.min("msg_time").alias("first_time"),
                      F.max("msg_time").alias("last_time")))
    return (per_value.groupBy("Id")
            .agg(F.sum("n").alias("deliveries"), F.min("first_time").alias("first_time"),
                 F.max("last_time").alias("last_time"), F.count(F.lit(1)).alias("distinct_values"))
            .where(F.col("deliveries") >= 2))


def delivery_lag(decoded: DataFrame) -> DataFrame:
    """Per UTC hour of arrival: message count, lags over a minute, max and mean lag in ms.

    A lag beyond 64 bits is null: its message counts in ``n`` only.
    """
    lag = F.try_subtract(F.floor(F.unix_micros("msg_time") / 1000), F.col("CreatedAt"))
    second = F.unix_seconds("msg_time")
    return (decoded.where(F.col("CreatedAt").isNotNull())
            .select(F.timestamp_seconds(second - F.pmod(second, F.lit(3600))).alias("hour"), lag.alias("lag_ms"))
            .groupBy("hour")
            .agg(F.count(F.lit(1)).alias("n"),
                 F.count(F.when(F.col("lag_ms") > 60000, 1)).alias("late_1min"),
                 F.max("lag_ms").cast("bigint").alias("max_lag_ms"),
                 F.avg("lag_ms").alias("mean_lag_ms")))


def exclusive_running_max(df: DataFrame, order: Sequence[str], value: str, out: str,
                          chunks: int) -> DataFrame:
    """``out`` = max of ``value`` over all rows strictly before each row in ``order``.

    A global running max cannot run in one task at scale. Rows are range
    partitioned on the (unique) order into ``chunks`` balanced chunks; each
    chunk's max is taken, an exclusive prefix max over the (few) chunks is
    computed, and each row combines it with the running max inside its chunk.
    The input should be reliably checkpointed by the caller if it is costly.
    """
    ranged = (df.repartitionByRange(chunks, *order)
              .withColumn("_chunk", F.spark_partition_id()))
    ranged = ranged.checkpoint(eager=True)
    per_chunk = ranged.groupBy("_chunk").agg(F.max(value).alias("_chunk_max"))
    before = Window.orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    prefix = per_chunk.select("_chunk", F.max("_chunk_max").over(before).alias("_prefix"))
    inside = Window.partitionBy("_chunk").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return (ranged.join(F.broadcast(prefix), "_chunk")
            .withColumn(out, F.greatest(F.col("_prefix"), F.max(value).over(inside)))
            .drop("_chunk", "_prefix"))


def watermark_late_rows(decoded: DataFrame, delay_ms: int = 2000, window_ms: int = 5000,
                        chunks: int | None = None) -> DataFrame:
    """Posts a watermark on CreatedAt would drop as late when read in arrival order.

    Each message is taken as its own micro-batch: its watermark is the largest
    CreatedAt of all earlier messages minus the delay, and it is late when the
    end of its window is at or before that watermark.
    """
    order = ["msg_time", "msg_partition", "msg_offset"]
    kept = decoded.where(F.col("CreatedAt").isNotNull()).select(*order, "CreatedAt")
    n = chunks or int(kept.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    prior = exclusive_running_max(kept, order, "CreatedAt", "_prior_max", n)
    window_end = F.try_add(F.col("CreatedAt"), window_ms - F.pmod(F.col("CreatedAt"), F.lit(window_ms)))
    return (prior.withColumn("watermark_ms", F.try_subtract(F.col("_prior_max"), F.lit(delay_ms)).cast("bigint"))
            .where(window_end <= F.col("watermark_ms"))
            .select("msg_partition", "msg_offset", "CreatedAt", "watermark_ms"))


def explode_hashtags(decoded: DataFrame) -> DataFrame:
    """One row per hashtag entity of each decoded post, with its 0-based position."""
    return decoded.select("msg_partition", "msg_offset", "Id",
                          F.posexplode("hashtags").alias("pos", "tag"))
