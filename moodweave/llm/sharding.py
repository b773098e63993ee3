"""Even shards by consistent hashing with bounded loads.

Every shard owns many points on a hash ring. A row belongs to the next point
clockwise; when that point's shard is full, it continues to the next shard that isn't. Capacities differ by at
most one row and add up to the number of rows, so the shards do too.

The ring is divided into a fixed number of cells. Only the number of rows in each
cell is needed to plan who goes where; the plan is a table of bounded size, whatever the input.
"""

from __future__ import annotations

import json
import zlib

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

CELL_BITS = 14
VIRTUAL_NODES = 100


def ring_owners(shards: int, virtual_nodes: int = VIRTUAL_NODES) -> list[tuple[int, int]]:
    """Cell and shard of each virtual node, clockwise. A shard's points don't depend on the number of shards."""
    return sorted((zlib.crc32(f"shard {shard} point {point}".encode()) >> (32 - CELL_BITS), shard)
                  for shard in range(shards) for point in range(virtual_nodes))


def plan_ring(counts: dict[int, int], shards: int, virtual_nodes: int = VIRTUAL_NODES) -> list[dict[str, int]]:
    """Assign the rows of each cell to shards.

    Each entry sends the rows of ``cell`` whose place in it is from ``low`` up to ``high`` to
    ``shard``, where they take the slots from ``slot`` on.
    """
    points, total = ring_owners(shards, virtual_nodes), sum(counts.values())
    room = [total // shards + (shard < total % shards) for shard in range(shards)]
    used, plan, at = [0] * shards, [], 0
    for cell in sorted(counts):
        while at < len(points) and points[at][0] < cell:
            at += 1
        low, point = 0, at
        while low < counts[cell]:
            shard = points[point % len(points)][1]
            taken = min(room[shard] - used[shard], counts[cell] - low)
            if taken:
                plan.append({"cell": cell, "low": low, "high": low + taken, "shard": shard, "slot": used[shard]})
                used[shard] += taken
                low += taken
            point += 1
    return plan


def assign_shards(docs: DataFrame, shards: int = 40, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: the id, ``size`` (UTF-8 bytes of the text plus 16), ``text_crc32``, ``shard`` and ``slot``.

    Shards hold equally many rows, give or take one, and slots count from 0 without gaps. A row's
    place on the ring comes from its id, or from its text where the id is null. Null texts have
    no bytes. Repeated rows are rows of their own. Other columns are ignored.
    """
    if shards < 1:
        raise ValueError("at least one shard is needed")
    text = F.coalesce(F.col(text_col), F.lit(""))
    place = F.when(F.col(id_col).isNull(), F.xxhash64(text, F.lit("text"))).otherwise(F.xxhash64(F.col(id_col)))
    cell = F.shiftrightunsigned(place, 64 - CELL_BITS).cast("int")
    counts = {row.cell: row.n for row in docs.groupBy(cell.alias("cell")).agg(F.count("*").alias("n")).collect()}
    kind = "array<struct<cell:int,low:bigint,high:bigint,shard:int,slot:bigint>>"
    plan = docs.sparkSession.range(1).select(F.inline(F.from_json(F.lit(json.dumps(plan_ring(counts, shards))), kind)))
    rows = docs.select(F.col(id_col).alias("id"), (F.octet_length(text) + F.lit(16)).cast("bigint").alias("size"),
                       F.crc32(text.cast("binary")).alias("text_crc32"), place.alias("place"), cell.alias("at"))
    order = Window.partitionBy("at").orderBy("place", "id", "text_crc32", "size")
    ranked = rows.withColumn("rank", F.row_number().over(order) - 1)
    placed = ranked.join(F.broadcast(plan), (F.col("at") == F.col("cell")) & (F.col("rank") >= F.col("low"))
                         & (F.col("rank") < F.col("high")))
    return placed.select(F.col("id").alias(id_col), "size", "text_crc32", "shard",
                         (F.col("slot") + F.col("rank") - F.col("low")).alias("slot"))
