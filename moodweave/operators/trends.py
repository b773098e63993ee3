"""How emotions move: from day to day against the training corpus, and from one post of a user to the next."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from moodweave.functions.labels import canonical_emotion
from moodweave.operators.analytics import epoch_ms_to_day, users_of_ids
from moodweave.sources.corpus import row_fault

HOUR_MS = 3_600_000


def label_drift(labelled: DataFrame, corpus: DataFrame) -> DataFrame:
    """Share of each emotion among the posts of a day, next to its share of the valid corpus lines.

    Each day has a row for every emotion that occurs anywhere, also with 0 posts. Posts without a date in the calendar form a
    day of their own, null. ``corpus_share`` is null if there are no lines. Only counts per day and emotion are brought together.
    """
    emotion = canonical_emotion(F.col("emotion")).alias("emotion")
    posts = labelled.groupBy(epoch_ms_to_day(F.col("CreatedAt")).alias("day"), emotion).agg(F.count(F.lit(1)).alias("n"))
    lines = (corpus.where(row_fault(F.col("sentence"), F.col("emotion")).isNull()).groupBy(emotion).agg(F.count(F.lit(1)).alias("n"))
             .select(F.lit(None).cast("date").alias("day"), "emotion", "n"))
    both = posts.withColumn("curated", F.lit(False)).union(lines.withColumn("curated", F.lit(True)))
    groups = both.groupBy("curated", "day").agg(F.sum("n").alias("total"), F.map_from_entries(F.collect_list(F.struct("emotion", "n"))).alias("found"))
    everything = Window.partitionBy()
    corpus_side = F.max(F.when(F.col("curated"), F.struct("total", F.map_entries("found").alias("found")))).over(everything)
    emotions = F.array_distinct(F.flatten(F.collect_list(F.map_keys("found")).over(everything)))
    rows = (groups.select("*", corpus_side.alias("corpus"), emotions.alias("emotions")).where(~F.col("curated"))
            .select("day", "total", "found", "corpus", F.explode("emotions").alias("emotion")))
    count = F.coalesce(F.try_element_at("found", F.col("emotion")), F.lit(0))
    lines_of = F.coalesce(F.try_element_at(F.map_from_entries("corpus.found"), F.col("emotion")), F.lit(0))
    return rows.select("day", "emotion", count.alias("posts"), (count / F.col("total")).alias("post_share"),
                       F.when(F.col("corpus").isNotNull(), lines_of / F.col("corpus.total")).alias("corpus_share"))


def emotion_transitions(labelled: DataFrame, decoded: DataFrame) -> DataFrame:
    """How often a user's labelled post with one emotion is followed by one with another, and its share of all that follow the first.

    Posts without an id, a time or a user are left out. They are put in order within each hour of a user; only counts per
    hour are then chained, so an account that writes a large part of all posts is spread over many tasks.
    """
    at, number = F.col("CreatedAt").cast("bigint"), F.col("Id").cast("bigint")
    posts = (labelled.where(F.col("Id").isNotNull() & F.col("CreatedAt").isNotNull()).join(users_of_ids(decoded), "Id")
             .select("user_id", F.floor(at / HOUR_MS).alias("hour"), at.alias("at"), number.alias("number"), "emotion"))
    in_hour = Window.partitionBy("user_id", "hour").orderBy("at", "number", "emotion")
    steps = (posts.select("user_id", "hour", "emotion", F.lead("emotion").over(in_hour).alias("next"), F.row_number().over(in_hour).alias("place"))
             .groupBy("user_id", "hour", "emotion", "next").agg(F.count(F.lit(1)).alias("n"), F.min("place").alias("place")))
    # The last post of an hour is followed by the first one of the user's next hour with posts.
    later = Window.partitionBy("user_id").orderBy(F.desc("hour")).rangeBetween(Window.unboundedPreceding, -1)
    first_later = F.last(F.when(F.col("place") == 1, F.col("emotion")), ignorenulls=True).over(later)
    pairs = (steps.select("emotion", F.coalesce("next", first_later).alias("next_emotion"), "n").where("next_emotion IS NOT NULL")
             .groupBy("emotion", "next_emotion").agg(F.sum("n").alias("pairs")))
    return pairs.withColumn("share", F.col("pairs") / F.sum("pairs").over(Window.partitionBy("emotion")))
