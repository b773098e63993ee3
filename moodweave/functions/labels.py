"""Label ids: emotion names to the fixed ids 0-5 and back."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from moodweave.schemas import EMOTIONS, LABEL_ALIASES, LABEL_IDS

VALID_LABELS = list(EMOTIONS) + list(LABEL_ALIASES)


def label_id_map(aliases: Mapping[str, str] = LABEL_ALIASES) -> Column:
    """Literal map from each accepted spelling to its id as a double."""
    pairs: list[Column] = []
    for name, idx in LABEL_IDS.items():
        pairs += [F.lit(name), F.lit(idx)]
    for alias, target in aliases.items():
        pairs += [F.lit(alias), F.lit(LABEL_IDS[target])]
    return F.create_map(*pairs)


def label_id(emotion: Column, aliases: Mapping[str, str] = LABEL_ALIASES) -> Column:
    """Id of an emotion name, exact match; null for unknown, empty or null names."""
    return F.try_element_at(label_id_map(aliases), emotion)


def canonical_emotion(emotion: Column, aliases: Mapping[str, str] = LABEL_ALIASES) -> Column:
    """The emotion with aliases resolved (angry -> anger); unknown names pass through."""
    out = emotion
    for alias, target in aliases.items():
        out = F.when(emotion == F.lit(alias), F.lit(target)).otherwise(out)
    return out


def emotion_name(label: Column) -> Column:
    """Emotion name of an id 0-5; null for anything else."""
    names = F.array(*[F.lit(e) for e in EMOTIONS])
    idx = label.cast("int")
    return F.when((label == idx) & idx.between(0, len(EMOTIONS) - 1), F.get(names, idx))


def is_valid_sentence(sentence: Column) -> Column:
    """True when the sentence has a character other than a space."""
    return F.coalesce(F.regexp_replace(sentence, " ", "") != F.lit(""), F.lit(False))


def is_valid_label(emotion: Column, aliases: Mapping[str, str] = LABEL_ALIASES) -> Column:
    return F.coalesce(emotion.isin(list(EMOTIONS) + list(aliases)), F.lit(False))
