"""The raw message log and its decoding into typed posts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodweave.functions.json import json_object, json_string
from moodweave.functions.plan import compute_once, let
from moodweave.functions.text import utf8_text


# Strings are read as variants first, since numbers and objects would turn into strings otherwise.
ENVELOPE = ("payload:struct<CreatedAt:bigint,Id:bigint,Text:variant,User:struct<Id:bigint,timestamp:variant,Name:variant,ScreenName:variant,"
            "Location:variant>,HashtagEntities:array<struct<Text:variant>>>,")


def parse_envelope(value: Column) -> Column:
    """Message bytes -> the typed envelope struct, parsed once.

    Invalid UTF-8 becomes U+FFFD first. A field whose JSON value has the wrong
    type is null without affecting its neighbours. A null value, or one that
    is not exactly one JSON object, gives null. Of a repeated field the last one counts.
    """
    def typed(found: Column) -> Column:
        p = found["payload"]
        user = F.struct(p["User"]["Id"].alias("Id"), json_string(p["User"]["timestamp"]).try_cast("timestamp").alias("timestamp"),
                        *(json_string(p["User"][name]).alias(name) for name in ("Name", "ScreenName", "Location")))
        tags = F.transform(p["HashtagEntities"], lambda tag: F.when(tag.isNotNull(), F.struct(json_string(tag["Text"]).alias("Text"))))
        payload = F.struct(p["CreatedAt"].alias("CreatedAt"), p["Id"].alias("Id"), json_string(p["Text"]).alias("Text"),
                           F.when(p["User"].isNotNull(), user).alias("User"), tags.alias("HashtagEntities"))
        return F.when(found.isNotNull(), F.struct(F.when(p.isNotNull(), payload).alias("payload")))
    return let(json_object(utf8_text(value), ENVELOPE), typed)


def message_fault(value: Column, envelope: Column) -> Column:
    """Why a message yields no post, given its parsed envelope; null when it yields one.

    null_value, not_json (not a JSON object once read as UTF-8), no_payload,
    no_text (no string Text field, matched with case) and bad_id (Id missing,
    null or not a 64-bit integer), in this order.
    """
    payload = envelope["payload"]
    return (F.when(value.isNull(), "null_value").when(envelope.isNull(), "not_json").when(payload.isNull(), "no_payload")
            .when(payload["Text"].isNull(), "no_text").when(payload["Id"].isNull(), "bad_id"))


def with_envelope(messages: DataFrame, value_col: str = "value") -> DataFrame:
    """Add the decoded ``envelope`` next to the message columns, parsed once per row."""
    return compute_once(messages, envelope=parse_envelope(F.col(value_col)))


def with_payload(messages: DataFrame, value_col: str = "value") -> DataFrame:
    """Add the decoded ``payload`` struct next to the message columns, parsed once per row."""
    return compute_once(messages, payload=parse_envelope(F.col(value_col)).getField("payload"))


def decode_posts(messages: DataFrame, value_col: str = "value") -> DataFrame:
    """One typed post per message, bad messages included with null post columns."""
    p = F.col("payload")
    user = p.getField("User")
    return (with_payload(messages, value_col)
            .select(*[c for c in messages.columns if c not in (value_col, "msg_key")],
                    p.getField("CreatedAt").alias("CreatedAt"),
                    p.getField("Id").alias("Id"),
                    p.getField("Text").alias("Text"),
                    user.getField("Id").alias("user_id"),
                    user.getField("timestamp").alias("user_ts"),
                    user.getField("Name").alias("user_name"),
                    user.getField("ScreenName").alias("screen_name"),
                    user.getField("Location").alias("location"),
                    F.transform(p.getField("HashtagEntities"), lambda h: h.getField("Text")).alias("hashtags")))


def project_posts(decoded: DataFrame) -> DataFrame:
    """Flatten decoded posts to string key, creation time, location and text."""
    return decoded.select(
        *[c for c in ("msg_partition", "msg_offset") if c in decoded.columns],
        F.col("Id").cast("string").alias("key"),
        F.col("CreatedAt").cast("string").alias("CreatedAt"),
        F.col("location").alias("Location"),
        F.col("Text").alias("text"))


def extract_json_text(messages: DataFrame, path: str = "$.payload.Text",
                      value_col: str = "value", out_col: str = "text") -> DataFrame:
    """The value at a JSON path of each message; null when the message is not valid JSON."""
    text = utf8_text(F.col(value_col))
    return messages.withColumn(out_col, F.when(json_object(text).isNotNull(), F.get_json_object(text, path)))


def enrich_payload_json(messages: DataFrame, tokens_col: str, value_col: str = "value",
                        payload_col: str | None = None) -> DataFrame:
    """Re-serialise the decoded payload with ``tokens_col`` added as FilteredText.

    Only schema fields are written, in schema order; null fields are omitted at
    every level. Messages without a payload give null. ``payload_col`` names the
    payload that ``with_payload`` has added; without it, ``value_col`` is parsed.
    """
    payload = parse_envelope(F.col(value_col)).getField("payload") if payload_col is None else F.col(payload_col)
    enriched = F.when(payload.isNotNull(), payload.withField("FilteredText", F.col(tokens_col)))
    return messages.withColumn("value_json", F.to_json(enriched))
