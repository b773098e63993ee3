"""Comparing published labels with the labels that their messages should have."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodweave.functions.json import json_object, json_string
from moodweave.functions.plan import compute_once
from moodweave.schemas import LABELLED_FIELDS


def decode_published(messages: DataFrame) -> DataFrame:
    """The record fields of published messages, and ``fault`` where the value holds no record.

    ``not_json`` means that it isn't a JSON object, ``wrong_type`` that a field is neither a string nor null. Omitted fields are null.
    """
    parsed = compute_once(messages.select("value"), record=json_object(F.col("value"), "".join(f"{name}:variant," for name in LABELLED_FIELDS)))
    fields = {name: F.col("record")[name] for name in LABELLED_FIELDS}

    def mistyped(field: Column) -> Column:
        return F.coalesce(~F.schema_of_variant(field).isin("STRING", "VOID"), F.lit(False))

    wrong = F.exists(F.array(*(mistyped(field) for field in fields.values())), lambda bad: bad)
    return parsed.select("value", *(json_string(field).alias(name) for name, field in fields.items()),
                         F.when(F.col("record").isNull(), "not_json").when(wrong, "wrong_type").alias("fault"))


def differing_labels(published: DataFrame, expected: DataFrame) -> DataFrame:
    """Records that were not published as often as expected: lost, repeated or unexpected ones. Nulls are equal."""
    sides = (published.select(*LABELLED_FIELDS, F.lit(1).alias("published"), F.lit(0).alias("expected"))
             .union(expected.select(*LABELLED_FIELDS, F.lit(0), F.lit(1))))
    return (sides.groupBy(*LABELLED_FIELDS).agg(F.sum("published").alias("published"), F.sum("expected").alias("expected"))
            .where("published <> expected"))
