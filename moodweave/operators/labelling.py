"""Weak labelling: posts vote for an emotion with their emoji through a lexicon.

Stage order: decode -> detect language on the raw text -> clean -> require an
emoticon in the cleaned text -> extract distinct emoji -> join the lexicon ->
collect votes per post -> plurality vote -> drop invalid -> sanitise.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodweave.functions.emoji import (EMOTICONS, VOTING_EMOJI, emoji_codepoints, extract_emoji,
                                       has_code_point_in)
from moodweave.functions.plan import compute_once
from moodweave.functions.text import CLEANING_RULES, clean_text, sanitize_sentence
from moodweave.functions.votes import INVALID, plurality_vote
from moodweave.operators.language import detect_language
from moodweave.sources.messages import with_payload
from moodweave.sources.reference import BROADCAST_ROW_LIMIT, read_lexicon

POST_KEYS = ["key", "CreatedAt", "Location", "value"]


def prepare_posts(messages: DataFrame, words_to_langs: Mapping[str, Sequence[str]], lang: str = "en",
                  keep: Sequence[str] = (), rules=CLEANING_RULES,
                  require_in_raw: Sequence[tuple[int, int]] | None = None) -> DataFrame:
    """Raw messages -> cleaned posts ``key, CreatedAt, Location, value`` in language ``lang``.

    Undecodable messages and null texts give no row. ``keep`` carries message
    columns along (e.g. ``msg_time`` for streaming). ``require_in_raw`` drops,
    before the costly language scoring, texts with no code point in those
    ranges; it is only safe for ranges that cleaning can never add.
    """
    p = F.col("payload")
    posts = (with_payload(messages)
             .select(*keep, p.getField("Id").alias("_id"), p.getField("CreatedAt").alias("_created"),
                     p.getField("User").getField("Location").alias("Location"),
                     p.getField("Text").alias("_text"))
             .where(F.col("_text").isNotNull()))
    if require_in_raw is not None:
        posts = posts.where(has_code_point_in(F.col("_text"), require_in_raw))
    posts = detect_language(posts, "_text", words_to_langs).where(F.col("language") == lang)
    return posts.select(*keep,
                        F.col("_id").cast("string").alias("key"),
                        F.col("_created").cast("string").alias("CreatedAt"),
                        "Location",
                        clean_text(F.col("_text"), rules).alias("value"))


def filter_has_emoticon(posts: DataFrame, ranges: Sequence[tuple[int, int]] = EMOTICONS) -> DataFrame:
    """Posts whose cleaned value holds a code point in ``ranges`` (the Emoticons block)."""
    return posts.where(has_code_point_in(F.col("value"), ranges))


def with_codes(posts: DataFrame, ranges: Sequence[tuple[int, int]] = VOTING_EMOJI) -> DataFrame:
    """Add ``codes``: the post's distinct voting emoji as U+ codes, first-seen order."""
    return posts.withColumn("codes", emoji_codepoints(extract_emoji(F.col("value"), ranges)))


def lexicon_side(lexicon: DataFrame, limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """The complete lexicon rows, marked for broadcast when they fit the bound.

    Beyond the bound the join falls back to a shuffle join, planned by Spark.
    """
    return broadcast_if_small(read_lexicon(lexicon), limit)


def broadcast_if_small(table: DataFrame, limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """The table, marked for broadcast if it has at most ``limit`` rows."""
    return F.broadcast(table) if table.limit(limit + 1).count() <= limit else table


def join_lexicon(coded_posts: DataFrame, lexicon: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """One row per post and lexicon row whose codepoint is one of the post's codes.

    The array-membership predicate is rewritten as explode + equi-join, which
    plans as a broadcast hash join instead of a nested-loop join.
    """
    exploded = coded_posts.select(*carry, *POST_KEYS, F.explode("codes").alias("codepoint"))
    return exploded.join(lexicon_side(lexicon), "codepoint").select(*carry, *POST_KEYS, "codepoint", "emotion")


def collect_votes(joined: DataFrame, extra_keys: Sequence[str] = ()) -> DataFrame:
    """Votes per distinct post (nulls group together), repeats kept, sorted by code point."""
    return (joined.groupBy(*POST_KEYS, *extra_keys)
            .agg(F.array_sort(F.collect_list("emotion")).alias("votes")))


def vote(collected: DataFrame) -> DataFrame:
    """Add ``label``: the plurality emotion, or ``invalid``."""
    return collected.withColumn("label", plurality_vote(F.col("votes")))


def tally_votes(posts: DataFrame, lexicon: DataFrame, extra_keys: Sequence[str] = (), ranges: Sequence[tuple[int, int]] = EMOTICONS) -> DataFrame:
    """One row per distinct post, nulls equal: ``copies``, ``votes``, the ``emotions`` voted for, and the ``first`` and ``last`` leading one.

    Equal posts are counted before anything else. Each casts the votes of all its copies, so the text is shuffled once, and a
    post that is repeated very often stays small. Posts without an emoticon, or whose emoji the lexicon lacks, have no votes.
    ``lexicon`` is the result of ``lexicon_side``; its further columns split the votes, and ``extra_keys`` the posts.
    """
    keys, sides = [*POST_KEYS, *extra_keys], [c for c in lexicon.columns if c not in ("codepoint", "emotion")]
    distinct = posts.groupBy(*keys).agg(F.count(F.lit(1)).alias("copies"))
    codes = F.when(has_code_point_in(F.col("value"), ranges), emoji_codepoints(extract_emoji(F.col("value"))))
    coded = distinct.select(*keys, "copies", F.explode_outer(codes).alias("codepoint"))
    counts = (coded.join(lexicon, "codepoint", "left").groupBy(*keys, *sides, "emotion")
              .agg(F.max("copies").alias("copies"), F.coalesce(F.sum(F.when(F.col("emotion").isNotNull(), F.col("copies"))), F.lit(0)).alias("n")))
    return counts.groupBy(*keys, *sides).agg(F.max("copies").alias("copies"), *tally_columns())


def tally_columns() -> list[Column]:
    """``votes``, ``emotions``, ``first`` and ``last``, aggregated from the number ``n`` of votes for each emotion."""
    return [F.sum("n").alias("votes"), F.count("emotion").alias("emotions"),
            F.min(F.struct((-F.col("n")).alias("n"), "emotion")).getField("emotion").alias("first"),
            F.max(F.struct("n", "emotion")).getField("emotion").alias("last")]


def tally_outcome() -> Column:
    """How the vote of a row of ``tally_votes`` ended: no_vote, single, plurality, tie or invalid."""
    return (F.when(F.col("votes") == 0, "no_vote").when(F.col("votes") == 1, "single")
            .when(F.col("emotions") == F.col("votes"), INVALID)
            .when(F.col("first") == F.col("last"), "plurality").otherwise("tie"))


def tally_label() -> Column:
    """The emotion that a row of ``tally_votes`` elects; null without votes or if they are invalid."""
    return F.when((F.col("votes") == 1) | (F.col("emotions") < F.col("votes")), F.col("first"))


def elect(posts: DataFrame, lexicon: DataFrame) -> DataFrame:
    """The label of each distinct post with a vote, as ``vote`` gives it to the collected votes."""
    voted = tally_votes(posts, lexicon_side(lexicon)).where("votes > 0")
    return voted.select(*POST_KEYS, F.coalesce(tally_label(), F.lit(INVALID)).alias("label"))


def filter_decided(voted: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Decided posts as labelled records; the sentence is the cleaned value, unsanitised."""
    return voted.where(F.col("label") != F.lit(INVALID)).select(
        *carry, "CreatedAt", "key", F.col("value").alias("sentence"), F.col("label").alias("emotion"), "Location")


def labelled_records(decided: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Final records ``CreatedAt, Id, sentence, emotion, Location`` with emoji stripped."""
    return decided.select(*carry, "CreatedAt", F.col("key").alias("Id"),
                          sanitize_sentence(F.col("sentence")).alias("sentence"), "emotion", "Location")


def encode_labelled_json(records: DataFrame) -> DataFrame:
    """Outgoing message: ``key`` (the post id) and a flat JSON ``value``; null fields omitted."""
    return records.select(
        F.col("Id").alias("key"),
        F.to_json(F.struct("CreatedAt", "Id", "sentence", "emotion", "Location")).alias("value"))


def label_posts(messages: DataFrame, lexicon: DataFrame, words_to_langs: Mapping[str, Sequence[str]],
                lang: str = "en") -> DataFrame:
    """Raw messages -> labelled sentences ``CreatedAt, Id, sentence, emotion, Location``.

    The whole input counts as one window: identical posts pool their votes.
    Posts without an emoticon in the raw text are dropped before language
    scoring, which is safe because cleaning never adds code points.
    """
    prepared = prepare_posts(messages, words_to_langs, lang, require_in_raw=EMOTICONS)
    return labelled_records(filter_decided(elect(filter_has_emoticon(prepared), lexicon)))


def vote_outcomes(emoticon_posts: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Distinct emoticon posts counted by how their vote ended."""
    return (tally_votes(emoticon_posts, lexicon_side(lexicon)).groupBy(tally_outcome().alias("outcome"))
            .agg(F.count(F.lit(1)).alias("groups")))


def labelling_funnel(messages: DataFrame, lexicon: DataFrame, words_to_langs: Mapping[str, Sequence[str]], lang: str = "en") -> DataFrame:
    """Messages by the step that loses them: no_text, other_language, no_emoticon, no_vote, invalid, or labelled at last.

    A group of equal posts passes its outcome to all its messages by their number, so the log is read once and never joined to itself.
    """
    p = F.col("payload")
    posts = with_payload(messages).select(
        p["Id"].cast("string").alias("key"), p["CreatedAt"].cast("string").alias("CreatedAt"),
        p["User"]["Location"].alias("Location"), p["Text"].alias("text"))
    cleaned = detect_language(posts, "text", words_to_langs).withColumn("value", clean_text(F.col("text")))
    lost = (F.when(F.col("text").isNull(), "no_text").when(F.col("language") != lang, "other_language")
            .when(~has_code_point_in(F.col("value"), EMOTICONS), "no_emoticon"))
    fated = compute_once(cleaned.select("key", "CreatedAt", "Location", "value", "language", "text"), lost=lost)
    groups = fated.select("lost", *(F.when(F.col("lost").isNull(), F.col(c)).alias(c) for c in POST_KEYS))
    tallied = tally_votes(groups, lexicon_side(lexicon), ["lost"])
    outcome = tally_outcome()
    fate = F.coalesce("lost", F.when(outcome.isin("no_vote", INVALID), outcome).otherwise("labelled"))
    fates = ("no_text", "other_language", "no_emoticon", "no_vote", INVALID, "labelled")
    none = messages.sparkSession.createDataFrame([(name, 0) for name in fates], "fate string, copies bigint")
    return (tallied.select(fate.alias("fate"), "copies").union(none).groupBy("fate").agg(F.sum("copies").alias("messages")))


def lexicon_change(posts: DataFrame, lexicon: DataFrame, revised: DataFrame) -> DataFrame:
    """Distinct emoticon posts by their label under two lexicons; both elections count the votes of one pass."""
    both = (read_lexicon(lexicon).withColumn("side", F.lit("old")).unionByName(read_lexicon(revised).withColumn("side", F.lit("new"))))
    tallied = tally_votes(posts, broadcast_if_small(both)).withColumn("label", tally_label())
    labels = tallied.groupBy(*POST_KEYS).agg(*(F.max(F.when(F.col("side") == side, F.col("label"))).alias(f"{side}_emotion")
                                               for side in ("old", "new")))
    return labels.groupBy("old_emotion", "new_emotion").agg(F.count(F.lit(1)).alias("posts"))


def lexicon_candidates(posts: DataFrame, lexicon: DataFrame) -> DataFrame:
    """For each emoji that the lexicon lacks, the most frequent label of the posts it appears in, and that label's share.

    A distinct post counts once for each of its emoji. Ties go to the emotion first in code-point order.
    """
    decided = tally_votes(posts, lexicon_side(lexicon)).select(tally_label().alias("label"), "value").where("label IS NOT NULL")
    codes = with_codes(decided).select("label", F.explode("codes").alias("codepoint"))
    counts = codes.groupBy("codepoint", "label").agg(F.count(F.lit(1)).alias("n"))
    known = broadcast_if_small(read_lexicon(lexicon).select("codepoint").distinct())
    best = F.min(F.struct((-F.col("n")).alias("n"), "label"))
    return (counts.join(known, "codepoint", "left_anti").groupBy("codepoint").agg(F.sum("n").alias("posts"), best.alias("best"))
            .select("codepoint", "posts", F.col("best.label").alias("emotion"), (-F.col("best.n") / F.col("posts")).alias("share")))
