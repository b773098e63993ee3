"""Fixed schemas and label sets. Schemas are declared, never inferred."""

from __future__ import annotations

from pyspark.sql import types as T

# Columns of the raw message log (one row per message read from the input topic).
MESSAGE_SCHEMA = T.StructType([
    T.StructField("msg_partition", T.IntegerType()),
    T.StructField("msg_offset", T.LongType()),
    T.StructField("msg_time", T.TimestampType()),
    T.StructField("msg_key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
])

MESSAGE_KEY = ["msg_partition", "msg_offset"]

# A labelled record as published and archived: every field a string.
LABELLED_FIELDS = ["CreatedAt", "Id", "sentence", "emotion", "Location"]

ARCHIVE_SCHEMA = T.StructType([T.StructField(f, T.StringType()) for f in LABELLED_FIELDS])

# The six emotions and their fixed label ids, in id order.
EMOTIONS = ["sadness", "anger", "love", "surprise", "fear", "joy"]
LABEL_IDS = {name: float(i) for i, name in enumerate(EMOTIONS)}

# The lexicon spells anger as "angry"; training and evaluation read it as anger.
LABEL_ALIASES = {"angry": "anger"}

CORPUS_SCHEMA = T.StructType([
    T.StructField("sentence", T.StringType()),
    T.StructField("emotion", T.StringType()),
])
