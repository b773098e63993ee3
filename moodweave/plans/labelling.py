"""Jobs over the message log: decoding, cleaning, language and emoji labelling."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from moodweave.functions import emoji as E
from moodweave.functions import text as X
from moodweave.operators import analytics as A
from moodweave.operators import labelling as L
from moodweave.operators import messages as G
from moodweave.operators.language import detect_language
from moodweave.plans.inputs import Tables
from moodweave.sources import messages as M
from moodweave.session import new_work_dir, shared_dir
from moodweave.sources.quarantine import faulty_lexicon_rows, write_quarantine
from moodweave.sources.reference import read_lexicon_file, unambiguous_rows, write_lexicon_file

KEY = ["msg_partition", "msg_offset"]


def _decoded(t: Tables) -> DataFrame:
    return M.decode_posts(t.messages)


def decode_posts(spark: SparkSession, root: str) -> DataFrame:
    """Every message as a typed post; bad messages keep null post columns."""
    return _decoded(Tables(spark, root))


def project_posts(spark: SparkSession, root: str) -> DataFrame:
    """Decoded posts flattened to string key, creation time, location and text."""
    return M.project_posts(_decoded(Tables(spark, root)))


def extract_json_text(spark: SparkSession, root: str) -> DataFrame:
    """Post text read from each message's JSON by path."""
    t = Tables(spark, root)
    return M.extract_json_text(t.messages).select(*KEY, "text")


def clean_text(spark: SparkSession, root: str) -> DataFrame:
    """Post text after the seven ordered cleaning rewrites."""
    d = _decoded(Tables(spark, root)).where(F.col("Text").isNotNull())
    return d.select(*KEY, X.clean_text(F.col("Text")).alias("value"))


def strip_urls(spark: SparkSession, root: str) -> DataFrame:
    """Post text without http links."""
    return _decoded(Tables(spark, root)).select(*KEY, X.strip_urls(F.col("Text")).alias("text"))


def sanitize_sentence(spark: SparkSession, root: str) -> DataFrame:
    """Post text with non-ASCII-word characters replaced by spaces."""
    return _decoded(Tables(spark, root)).select(*KEY, X.sanitize_sentence(F.col("Text")).alias("sentence"))


def tokenize_words(spark: SparkSession, root: str) -> DataFrame:
    """Lower-cased ASCII word tokens of each post."""
    return _decoded(Tables(spark, root)).select(*KEY, X.ascii_words(F.col("Text")).alias("words"))


def remove_stop_words(spark: SparkSession, root: str) -> DataFrame:
    """Post word tokens without English stop words."""
    t = Tables(spark, root)
    words = X.ascii_words(F.col("Text"))
    return _decoded(t).select(*KEY, X.remove_words(words, t.english_stop_words).alias("filtered"))


def enrich_payload_json(spark: SparkSession, root: str) -> DataFrame:
    """Decoded payload re-serialised with its stop-word-free tokens as FilteredText."""
    t = Tables(spark, root)
    payload = F.col("payload")
    decoded = M.with_payload(t.messages).where(payload.isNotNull())
    tokens = decoded.withColumn("_tokens", X.remove_words(X.ascii_words(payload.getField("Text")), t.english_stop_words))
    out = M.enrich_payload_json(tokens, "_tokens", payload_col="payload")
    return out.select(*KEY, F.col("value_json").alias("value"))


def detect_language_job(spark: SparkSession, root: str) -> DataFrame:
    """Language code and winning stop-word hits for each message's raw text."""
    t = Tables(spark, root)
    d = _decoded(t).select(*KEY, "Text")
    return detect_language(d, "Text", t.language_words).select(*KEY, "language", "hits")


def filter_language(spark: SparkSession, root: str, lang: str = "en") -> DataFrame:
    """Messages whose detected language is ``lang``."""
    t = Tables(spark, root)
    d = _decoded(t).select(*KEY, "Text")
    return detect_language(d, "Text", t.language_words).where(F.col("language") == lang).select(*KEY, "Text")


def language_mix(spark: SparkSession, root: str) -> DataFrame:
    """Messages per detected language and their share of the table."""
    t = Tables(spark, root)
    d = detect_language(_decoded(t).select("Text"), "Text", t.language_words)
    counts = d.groupBy("language").agg(F.count(F.lit(1)).alias("posts"))
    return counts.withColumn("share", F.col("posts") / F.sum("posts").over(Window.partitionBy()))


def prepare_posts(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned English posts keyed by post id."""
    t = Tables(spark, root)
    return L.prepare_posts(t.messages, t.language_words)


def filter_has_emoticon(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned English posts holding an Emoticons-block code point."""
    t = Tables(spark, root)
    return L.filter_has_emoticon(L.prepare_posts(t.messages, t.language_words, require_in_raw=E.EMOTICONS))


def extract_emoji(spark: SparkSession, root: str) -> DataFrame:
    """Distinct voting emoji of each post text, in first-seen order."""
    d = _decoded(Tables(spark, root)).where(F.col("Text").isNotNull())
    return d.select(*KEY, E.extract_emoji(F.col("Text")).alias("emoji"))


def emoji_codepoints(spark: SparkSession, root: str) -> DataFrame:
    """Extracted emoji written as U+ codes."""
    d = _decoded(Tables(spark, root)).where(F.col("Text").isNotNull())
    return d.select(*KEY, E.emoji_codepoints(E.extract_emoji(F.col("Text"))).alias("codepoints"))


def lexicon_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Code points listed more than once, and whether their rows disagree."""
    lex = Tables(spark, root).lexicon.where(F.col("codepoint").isNotNull())
    return (lex.groupBy("codepoint")
            .agg(F.count(F.lit(1)).alias("n_rows"),
                 F.array_sort(F.collect_set("emotion")).alias("emotions"))
            .where(F.col("n_rows") > 1)
            .withColumn("conflicting", F.size("emotions") > 1))


def _emoticon_posts(t: Tables) -> DataFrame:
    return L.filter_has_emoticon(L.prepare_posts(t.messages, t.language_words, require_in_raw=E.EMOTICONS))


def join_lexicon(spark: SparkSession, root: str) -> DataFrame:
    """One row per emoticon post and matching lexicon row."""
    t = Tables(spark, root)
    return L.join_lexicon(L.with_codes(_emoticon_posts(t)), t.lexicon)


def collect_votes(spark: SparkSession, root: str) -> DataFrame:
    """Matched emotions per distinct post, repeats kept, sorted."""
    return L.collect_votes(join_lexicon(spark, root))


def plurality_vote(spark: SparkSession, root: str) -> DataFrame:
    """Plurality label (or invalid) per distinct post."""
    t = Tables(spark, root)
    return L.elect(_emoticon_posts(t), t.lexicon)


def filter_decided(spark: SparkSession, root: str) -> DataFrame:
    """Decided posts as labelled records, not yet sanitised."""
    return L.filter_decided(plurality_vote(spark, root))


def label_posts(spark: SparkSession, root: str) -> DataFrame:
    """Flagship: labelled English sentences with the emoji stripped."""
    t = Tables(spark, root)
    return L.label_posts(t.messages, t.lexicon, t.language_words)


def encode_labelled_json(spark: SparkSession, root: str) -> DataFrame:
    """Outgoing key and flat JSON value per labelled sentence."""
    return L.encode_labelled_json(label_posts(spark, root))


def vote_outcomes(spark: SparkSession, root: str) -> DataFrame:
    """Emoticon posts broken down by how their vote ended."""
    t = Tables(spark, root)
    return L.vote_outcomes(_emoticon_posts(t), t.lexicon)


def labelling_funnel(spark: SparkSession, root: str) -> DataFrame:
    """How many messages each step of the labelling job loses."""
    t = Tables(spark, root)
    return L.labelling_funnel(t.messages, t.lexicon, t.language_words)


def lexicon_candidates(spark: SparkSession, root: str) -> DataFrame:
    """Suggested emotion of each emoji that the lexicon lacks, from the labels of its posts."""
    t = Tables(spark, root)
    return L.lexicon_candidates(_emoticon_posts(t), t.lexicon)


def lexicon_change_impact(spark: SparkSession, root: str, lexicon_file: str | None = None, quarantine: str | None = None) -> DataFrame:
    """Posts by their label under the current lexicon and under the one of a comma-separated file, before it goes live.

    Lines of the file with a missing field are set aside in ``quarantine``. Without a file, one is made
    from the current lexicon, without the emoji that have several emotions and without repeated rows.
    """
    t = Tables(spark, root)
    if lexicon_file is None:
        lexicon_file = f"{new_work_dir(spark, 'lexicon')}/file"
        write_lexicon_file(unambiguous_rows(t.lexicon), lexicon_file)
    revised = read_lexicon_file(spark, lexicon_file)
    write_quarantine(faulty_lexicon_rows(revised, "lexicon_file"), quarantine or new_work_dir(spark, "quarantine"))
    return L.lexicon_change(_emoticon_posts(t), t.lexicon, revised)


# Reports over labelled posts -------------------------------------------------

def emotion_counts(spark: SparkSession, root: str) -> DataFrame:
    """Labelled posts per emotion."""
    return A.count_by(label_posts(spark, root), ["emotion"])


def emotion_by_location(spark: SparkSession, root: str) -> DataFrame:
    """Labelled posts per location (as stored) and emotion."""
    return A.count_by(label_posts(spark, root), ["Location", "emotion"])


def emotion_by_hour(spark: SparkSession, root: str) -> DataFrame:
    """Hourly series of labelled posts per emotion by creation time."""
    hour = A.epoch_ms_to_hour(F.col("CreatedAt")).alias("hour")
    return A.count_by(label_posts(spark, root), [hour, "emotion"])


def emotion_by_hashtag(spark: SparkSession, root: str) -> DataFrame:
    """Labelled posts per lower-cased hashtag and emotion."""
    t = Tables(spark, root)
    return A.emotion_by_hashtag(L.label_posts(t.messages, t.lexicon, t.language_words), _decoded(t))


def top_labelling_users(spark: SparkSession, root: str) -> DataFrame:
    """Twenty users with most labelled posts and their most frequent emotion."""
    t = Tables(spark, root)
    return A.top_labelling_users(L.label_posts(t.messages, t.lexicon, t.language_words), _decoded(t))


def approx_distinct_users(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct users per UTC day and emotion among labelled posts."""
    t = Tables(spark, root)
    owned = (L.label_posts(t.messages, t.lexicon, t.language_words)
             .where(F.col("Id").isNotNull()).join(A.users_of_ids(_decoded(t)), "Id"))
    day = A.epoch_ms_to_day(F.col("CreatedAt")).alias("day")
    return (owned.where(F.col("CreatedAt").isNotNull())
            .groupBy(day, "emotion")
            .agg(F.approx_count_distinct("user_id", 0.01).alias("users")))


def approx_text_length_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate 50th, 90th and 99th percentile of text length per language."""
    t = Tables(spark, root)
    d = detect_language(_decoded(t).where(F.col("Text").isNotNull()).select("Text"), "Text", t.language_words)
    q = F.percentile_approx(F.char_length("Text"), [0.5, 0.9, 0.99], 10000)
    return (d.groupBy("language")
            .agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
            .select("language", "n", *[F.col("q")[i].cast("bigint").alias(c)
                                       for i, c in enumerate(["p50", "p90", "p99"])]))


def sample_posts_per_emotion(spark: SparkSession, root: str, n: int = 100, seed: int = 7) -> DataFrame:
    """Up to ``n`` random labelled posts per emotion, reproducible by seed."""
    cols = ["CreatedAt", "Id", "sentence", "emotion", "Location"]
    return A.sample_per_group(label_posts(spark, root), "emotion", n, seed, cols).select(*cols)


def emoji_frequency(spark: SparkSession, root: str) -> DataFrame:
    """Emoticon posts per extracted emoji code and whether the lexicon knows it."""
    t = Tables(spark, root)
    return A.emoji_frequency(L.with_codes(_emoticon_posts(t)), t.lexicon)


def top_hashtags(spark: SparkSession, root: str) -> DataFrame:
    """Top ten hashtags per detected language by distinct posts."""
    t = Tables(spark, root)
    d = detect_language(_decoded(t).select("Id", "Text", "hashtags"), "Text", t.language_words)
    return A.hashtag_tops(d, 10)


def hashtag_text_mismatch(spark: SparkSession, root: str) -> DataFrame:
    """First deliveries whose hashtag entities differ from the #words of their text."""
    t = Tables(spark, root)
    payload = M.parse_envelope(F.col("value")).getField("payload")
    first = G.dedup_messages(t.messages, payload.getField("Id")).where(F.col("Id").isNotNull())
    d = M.decode_posts(first.drop("Id")).where(F.col("Id").isNotNull() & F.col("Text").isNotNull())
    text_tags = X.hash_words(F.col("Text"))
    entity_tags = F.array_sort(F.array_distinct(F.filter(F.coalesce("hashtags", F.array().cast("array<string>")),
                                                          lambda h: h.isNotNull())))
    return (d.select("Id", text_tags.alias("text_tags"), entity_tags.alias("entity_tags"))
            .where(F.col("text_tags") != F.col("entity_tags")))


# Message-log reports ----------------------------------------------------------

def explode_hashtags(spark: SparkSession, root: str) -> DataFrame:
    """One row per hashtag entity of each decoded post."""
    return G.explode_hashtags(_decoded(Tables(spark, root)))


def duplicate_deliveries(spark: SparkSession, root: str) -> DataFrame:
    """Post ids delivered more than once."""
    t = Tables(spark, root)
    d = t.messages.select("msg_time", "value", M.parse_envelope(F.col("value")).getField("payload").getField("Id").alias("Id"))
    return G.duplicate_deliveries(d)


def dedup_messages(spark: SparkSession, root: str) -> DataFrame:
    """First delivery of every post id; messages without an id are kept."""
    t = Tables(spark, root)
    ids = M.parse_envelope(F.col("value")).getField("payload").getField("Id")
    return G.dedup_messages(t.messages, ids).select(
        "msg_partition", "msg_offset", "msg_time", "msg_key", "value", "Id")


def delivery_lag(spark: SparkSession, root: str) -> DataFrame:
    """Hourly lag of arrival time behind creation time."""
    return G.delivery_lag(_decoded(Tables(spark, root)))


def watermark_late_rows(spark: SparkSession, root: str) -> DataFrame:
    """Posts a 2-second creation-time watermark drops when read in arrival order."""
    shared_dir(spark)
    return G.watermark_late_rows(_decoded(Tables(spark, root)))


# Reference SQL (DuckDB), used by the tests to check the jobs above ------------------

# Decoded posts: a field counts only when the envelope and payload are JSON
# objects; a 64-bit Id must be a JSON integer.
DECODED_POSTS_SQL = r"""
    SELECT msg_partition, msg_offset, msg_time, p,
           CASE WHEN json_type(p, '$.Id') IN ('BIGINT', 'UBIGINT')
                THEN TRY_CAST(json_extract_string(p, '$.Id') AS BIGINT) END AS Id,
           CASE WHEN json_type(p, '$.CreatedAt') IN ('BIGINT', 'UBIGINT')
                THEN TRY_CAST(json_extract_string(p, '$.CreatedAt') AS BIGINT) END AS CreatedAt,
           json_extract_string(p, '$.Text') AS Text,
           CASE WHEN json_type(p, '$.User') = 'OBJECT' THEN json_extract_string(p, '$.User.Location') END AS Location
    FROM (SELECT msg_partition, msg_offset, msg_time,
                 CASE WHEN json_valid(s) AND json_type(s) = 'OBJECT' AND json_type(s, '$.payload') = 'OBJECT'
                      THEN json_extract(s, '$.payload') END AS p
          FROM (SELECT msg_partition, msg_offset, msg_time, try(decode(value)) AS s FROM post_messages))"""

# Language by stop-word hits per language; ties go to the first code, no hits give und.
LANGUAGE_SQL = r"""
    SELECT d.msg_partition, d.msg_offset, coalesce(b.lang, 'und') AS language, coalesce(b.n, 0) AS hits
    FROM ({decoded}) d
    LEFT JOIN (
        SELECT msg_partition, msg_offset, lang, n FROM (
            SELECT msg_partition, msg_offset, lang, n,
                   row_number() OVER (PARTITION BY msg_partition, msg_offset ORDER BY n DESC, lang) AS rn
            FROM (SELECT t.msg_partition, t.msg_offset, s.lang, count(*) AS n
                  FROM (SELECT msg_partition, msg_offset,
                               unnest(list_transform(regexp_extract_all(Text, '\p{{L}}+'), lambda x: lower(x))) AS w
                        FROM ({decoded}) WHERE Text IS NOT NULL) t
                  JOIN lang_stopwords s ON s.word = t.w
                  GROUP BY ALL))
        WHERE rn = 1) b
    ON d.msg_partition = b.msg_partition AND d.msg_offset = b.msg_offset""".format(decoded=DECODED_POSTS_SQL)

CLEAN_SQL = r"""regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(
    regexp_replace({col}, '[\r\n]', '.', 'g'), 'http[^ \t\n\v\f\r]+', '', 'g'), '#', '', 'g'),
    '@[A-Za-z0-9_]+', '', 'g'), 'RT', '', 'g'), 'www[^ \t\n\v\f\r]+', '', 'g'), ':', '', 'g')"""

PREPARE_POSTS_SQL = r"""
SELECT CAST(d.Id AS VARCHAR) AS key, CAST(d.CreatedAt AS VARCHAR) AS CreatedAt, d.Location,
       {clean} AS value
FROM ({decoded}) d JOIN ({language}) l USING (msg_partition, msg_offset)
WHERE d.Text IS NOT NULL AND l.language = 'en'""".format(
    clean=CLEAN_SQL.format(col="d.Text"), decoded=DECODED_POSTS_SQL, language=LANGUAGE_SQL)

VOTED_POSTS_SQL = r"""
    WITH posts AS ({prepare}),
    emoticon AS (SELECT * FROM posts WHERE regexp_matches(value, '[\x{{1F600}}-\x{{1F64F}}]')),
    coded AS (SELECT key, CreatedAt, Location, value,
                     unnest(list_distinct(list_transform(
                         regexp_extract_all(value, '[\x{{1F300}}-\x{{1F64F}}\x{{1F900}}-\x{{1F9FF}}]'),
                         lambda e: 'U+' || to_hex(unicode(e))))) AS codepoint
              FROM emoticon),
    joined AS (SELECT c.key, c.CreatedAt, c.Location, c.value, x.emotion
               FROM coded c JOIN emoji_lexicon x ON x.codepoint = c.codepoint
               WHERE x.emotion IS NOT NULL),
    per_emotion AS (SELECT key, CreatedAt, Location, value, emotion, count(*) AS c FROM joined GROUP BY ALL),
    ranked AS (SELECT *, sum(c) OVER g AS n, count(*) OVER g AS nd,
                      row_number() OVER (g ORDER BY c DESC, emotion) AS rn
               FROM per_emotion WINDOW g AS (PARTITION BY key, CreatedAt, Location, value))
    SELECT key, CreatedAt, Location, value,
           CASE WHEN n = 1 OR nd < n THEN emotion ELSE 'invalid' END AS label
    FROM ranked WHERE rn = 1""".format(prepare=PREPARE_POSTS_SQL)

LABEL_POSTS_SQL = r"""
SELECT CreatedAt, key AS Id, regexp_replace(value, '[^ ''a-zA-Z0-9,.?!]', ' ', 'g') AS sentence,
       label AS emotion, Location
FROM ({voted}) WHERE label <> 'invalid'""".format(voted=VOTED_POSTS_SQL)

EMOTION_COUNTS_SQL = f"SELECT emotion, count(*) AS posts FROM ({LABEL_POSTS_SQL}) GROUP BY emotion"

EMOTION_BY_LOCATION_SQL = f"SELECT Location, emotion, count(*) AS posts FROM ({LABEL_POSTS_SQL}) GROUP BY ALL"

PLURALITY_VOTE_SQL = VOTED_POSTS_SQL

DETECT_LANGUAGE_SQL = LANGUAGE_SQL

LANGUAGE_MIX_SQL = f"""
SELECT language, count(*) AS posts, count(*) / (SELECT count(*) FROM post_messages) AS share
FROM ({LANGUAGE_SQL}) GROUP BY language"""

CLEAN_TEXT_SQL = """
SELECT msg_partition, msg_offset, {clean} AS value FROM ({decoded}) WHERE Text IS NOT NULL""".format(
    clean=CLEAN_SQL.format(col="Text"), decoded=DECODED_POSTS_SQL)

READ_LEXICON_SQL = "SELECT codepoint, emotion FROM emoji_lexicon WHERE codepoint IS NOT NULL AND emotion IS NOT NULL"

DELIVERY_LAG_SQL = f"""
SELECT date_trunc('hour', timezone('UTC', msg_time)) AS hour, count(*) AS n,
       count(*) FILTER (WHERE lag_ms > 60000) AS late_1min, max(lag_ms) AS max_lag_ms, avg(lag_ms) AS mean_lag_ms
FROM (SELECT msg_time, floor(epoch_us(msg_time) / 1000)::BIGINT - CreatedAt AS lag_ms
      FROM ({DECODED_POSTS_SQL}) WHERE CreatedAt IS NOT NULL)
GROUP BY 1"""

DUPLICATE_DELIVERIES_SQL = f"""
SELECT d.Id, count(*) AS deliveries, timezone('UTC', min(d.msg_time)) AS first_time,
       timezone('UTC', max(d.msg_time)) AS last_time,
       count(DISTINCT m.value) AS distinct_values
FROM ({DECODED_POSTS_SQL}) d JOIN post_messages m USING (msg_partition, msg_offset)
WHERE d.Id IS NOT NULL GROUP BY d.Id HAVING count(*) >= 2"""

EMOTION_BY_HOUR_SQL = f"""
SELECT date_trunc('hour', make_timestamp(TRY_CAST(CreatedAt AS BIGINT) * 1000)) AS hour, emotion, count(*) AS posts
FROM ({LABEL_POSTS_SQL}) GROUP BY ALL"""

FILTER_HAS_EMOTICON_SQL = fr"""
SELECT key, CreatedAt, Location, value FROM ({PREPARE_POSTS_SQL})
WHERE regexp_matches(value, '[\x{{1F600}}-\x{{1F64F}}]')"""

LEXICON_CONFLICTS_SQL = """
SELECT codepoint, count(*) AS n_rows, list_sort(list_distinct(list(emotion))) AS emotions,
       len(list_distinct(list(emotion))) > 1 AS conflicting
FROM emoji_lexicon WHERE codepoint IS NOT NULL GROUP BY codepoint HAVING count(*) > 1"""

EMOJI_FREQUENCY_SQL = fr"""
WITH codes AS (
  SELECT unnest(list_distinct(list_transform(
           regexp_extract_all(value, '[\x{{1F300}}-\x{{1F64F}}\x{{1F900}}-\x{{1F9FF}}]'),
           lambda e: 'U+' || to_hex(unicode(e))))) AS codepoint
  FROM ({FILTER_HAS_EMOTICON_SQL}))
SELECT codepoint, count(*) AS posts,
       codepoint IN (SELECT codepoint FROM emoji_lexicon WHERE codepoint IS NOT NULL) AS in_lexicon
FROM codes GROUP BY codepoint"""

VOTE_OUTCOMES_SQL = fr"""
WITH e AS ({FILTER_HAS_EMOTICON_SQL}),
coded AS (
  SELECT key, CreatedAt, Location, value,
         unnest(list_distinct(list_transform(
           regexp_extract_all(value, '[\x{{1F300}}-\x{{1F64F}}\x{{1F900}}-\x{{1F9FF}}]'),
           lambda x: 'U+' || to_hex(unicode(x))))) AS codepoint
  FROM e),
per AS (
  SELECT c.key, c.CreatedAt, c.Location, c.value, x.emotion, count(*) AS c
  FROM coded c JOIN emoji_lexicon x ON x.codepoint = c.codepoint
  WHERE x.emotion IS NOT NULL GROUP BY ALL),
stats AS (
  SELECT g.key, g.CreatedAt, g.Location, g.value,
         coalesce(sum(p.c), 0) AS n, count(p.emotion) AS nd, coalesce(max(p.c), 0) AS mx,
         list(p.c) AS counts
  FROM (SELECT DISTINCT key, CreatedAt, Location, value FROM e) g
  LEFT JOIN per p ON g.key IS NOT DISTINCT FROM p.key AND g.CreatedAt IS NOT DISTINCT FROM p.CreatedAt
       AND g.Location IS NOT DISTINCT FROM p.Location AND g.value IS NOT DISTINCT FROM p.value
  GROUP BY ALL)
SELECT CASE WHEN n = 0 THEN 'no_vote' WHEN n = 1 THEN 'single' WHEN nd = n THEN 'invalid'
            WHEN len(list_filter(counts, lambda c: c = mx)) = 1 THEN 'plurality' ELSE 'tie' END AS outcome,
       count(*) AS groups
FROM stats GROUP BY 1"""

REFERENCE_SQL = {
    "vote_outcomes": VOTE_OUTCOMES_SQL,
    "emotion_by_hour": EMOTION_BY_HOUR_SQL,
    "filter_has_emoticon": FILTER_HAS_EMOTICON_SQL,
    "lexicon_conflicts": LEXICON_CONFLICTS_SQL,
    "emoji_frequency": EMOJI_FREQUENCY_SQL,
    "read_lexicon": READ_LEXICON_SQL,
    "clean_text": CLEAN_TEXT_SQL,
    "detect_language": DETECT_LANGUAGE_SQL,
    "language_mix": LANGUAGE_MIX_SQL,
    "prepare_posts": PREPARE_POSTS_SQL,
    "plurality_vote": PLURALITY_VOTE_SQL,
    "label_posts": LABEL_POSTS_SQL,
    "emotion_counts": EMOTION_COUNTS_SQL,
    "emotion_by_location": EMOTION_BY_LOCATION_SQL,
    "delivery_lag": DELIVERY_LAG_SQL,
    "duplicate_deliveries": DUPLICATE_DELIVERIES_SQL,
}
