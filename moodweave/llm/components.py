"""Connected components of a link table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodweave.llm.tables import WorkTables


def connected_components(links: DataFrame, work: WorkTables | None = None) -> DataFrame:
    """Label each linked id with the smallest id it can reach; that smallest id itself has no row.

    ``links`` has two columns of one ordered type, in either order and with
    repeats allowed; the result has ``id`` and ``component``. Each pass hangs
    every id below the smallest neighbour it knows, so the number of passes
    grows with the logarithm of the component size. Aggregations combine before
    the shuffle and joins can be split, so an id with very many links is no
    bottleneck. An empty table gives an empty result. The result is a table of ``work``.
    """
    work = work or WorkTables(links.sparkSession)
    a, b = (F.col(c) for c in links.columns)
    edges = work.write_narrow(links.where(a != b).select(F.greatest(a, b).alias("id"), F.least(a, b).alias("component")).distinct(), "links")
    size = edges.count()
    while size:
        both = _rows(edges, ("id", "component"), ("component", "id"))
        lowest = both.groupBy("id").agg(F.min("component").alias("low"))
        lifted = (both.join(lowest, "id").where("component > id")
                  .select(F.col("component").alias("id"), F.least("low", "id").alias("component")).distinct())
        lowest = lifted.groupBy("id").agg(F.min("component").alias("low"))
        hung = _rows(lifted.join(lowest, "id"), ("component", "low"), ("id", "low")).where("id <> component").distinct()
        before, edges = edges, work.write_narrow(hung, "links")
        # Both tables have distinct rows, so they are equal if they have equally many and none is missing in the other.
        known, size = size, edges.count()
        same = size == known and edges.join(before, ["id", "component"], "left_anti").isEmpty()
        work.drop(before)
        if same:
            break
    return edges


def _rows(table: DataFrame, *pairs: tuple[str, str]) -> DataFrame:
    """Several rows of ``id`` and ``component`` for each row, one by each pair of columns."""
    made = [F.struct(F.col(a).alias("id"), F.col(b).alias("component")) for a, b in pairs]
    return table.select(F.inline(F.array(*made)))
