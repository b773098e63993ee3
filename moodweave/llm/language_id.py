"""Language identification by a small byte convolutional network, trained and applied in numpy.

Text is cut into fixed-length windows of UTF-8 bytes. Filters of several widths slide over
the embedded bytes of a window; the largest response of each filter feeds a softmax over the languages. A
text's prediction averages those of all its windows.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from moodweave.llm.tables import strings

UNKNOWN = "und"
WINDOW_BYTES = 128
WIDTHS = (2, 3, 4)
FILTERS = 16
EMBEDDING = 8


@dataclass
class LanguageModel:
    """Weights of the network; ``filters`` has a column per filter, short ones padded with zeros."""

    languages: list[str]
    embedding: np.ndarray
    filters: np.ndarray
    bias: np.ndarray
    output: np.ndarray

    def _patches(self, windows: np.ndarray) -> np.ndarray:
        embedded = self.embedding[windows].reshape(len(windows), -1)
        steps = windows.shape[1] - max(WIDTHS) + 1
        view = np.lib.stride_tricks.as_strided(embedded, (len(windows), steps, max(WIDTHS) * EMBEDDING),
                                               (embedded.strides[0], EMBEDDING * 4, 4))
        return view.reshape(-1, view.shape[2])

    def pooled(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The patches, the filters' responses, and the largest response of each filter, per window."""
        patches = self._patches(windows)
        responses = (patches @ self.filters).reshape(len(windows), -1, self.filters.shape[1])
        return patches, responses, np.maximum(responses.max(axis=1) + self.bias, 0)

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """The softmax over the languages for each window of bytes."""
        parts = [self._softmax(self.pooled(windows[at:at + 64])[2]) for at in range(0, len(windows), 64)]
        return np.concatenate(parts) if parts else np.zeros((0, len(self.languages)), np.float32)

    def _softmax(self, features: np.ndarray) -> np.ndarray:
        scores = np.hstack([features, np.ones((len(features), 1), np.float32)]) @ self.output
        scores = np.exp(scores - scores.max(axis=1, keepdims=True))
        return scores / scores.sum(axis=1, keepdims=True)


def _windows(raw: bytes) -> np.ndarray:
    """All windows of a text; the last is filled up with zeros."""
    count = max(1, -(-len(raw) // WINDOW_BYTES))
    return np.frombuffer(raw.ljust(count * WINDOW_BYTES, b"\0"), np.uint8).reshape(count, WINDOW_BYTES)


def fit(texts: list[str], labels: list[str], epochs: int = 12, rate: float = 0.01, seed: int = 1) -> LanguageModel:
    """Train the network on short labelled texts with the Adam optimiser."""
    random = np.random.RandomState(seed)
    languages = sorted(set(labels))
    truth = np.array([languages.index(label) for label in labels])
    windows = np.concatenate([_windows(text.encode("utf-8", "replace")[:WINDOW_BYTES]) for text in texts])
    span, total = max(WIDTHS) * EMBEDDING, len(WIDTHS) * FILTERS
    mask = np.repeat((np.arange(span)[:, None] < np.array(WIDTHS) * EMBEDDING).astype(np.float32), FILTERS, axis=1)
    model = LanguageModel(languages, random.randn(256, EMBEDDING).astype(np.float32),
                          (random.randn(span, total) * 0.2).astype(np.float32) * mask, np.zeros(total, np.float32),
                          np.zeros((total + 1, len(languages)), np.float32))
    weights = [model.embedding, model.filters, model.bias, model.output]
    moments, step = [(np.zeros_like(w), np.zeros_like(w)) for w in weights], 0
    for _ in range(epochs):
        order = random.permutation(len(windows))
        for at in range(0, len(order), 64):
            rows = order[at:at + 64]
            patches, responses, features = model.pooled(windows[rows])
            error = model._softmax(features)
            error[np.arange(len(rows)), truth[rows]] -= 1
            error /= len(rows)
            inputs = np.hstack([features, np.ones((len(rows), 1), np.float32)])
            back = (error @ model.output[:-1].T) * (features > 0)
            best = responses.argmax(axis=1)
            chosen = patches.reshape(len(rows), -1, span)[np.arange(len(rows))[:, None], best]
            to_embedding = np.zeros_like(model.embedding)
            at_bytes = windows[rows][np.arange(len(rows))[:, None, None], best[:, :, None] + np.arange(max(WIDTHS))]
            np.add.at(to_embedding, at_bytes.reshape(-1),
                      (back[:, :, None] * model.filters.T).reshape(-1, EMBEDDING))
            gradients = [to_embedding, np.einsum("nf,nfs->sf", back, chosen) * mask, back.sum(axis=0), inputs.T @ error]
            step += 1
            for weight, gradient, (mean, square) in zip(weights, gradients, moments):
                mean += 0.1 * (gradient - mean)
                square += 0.001 * (gradient ** 2 - square)
                weight -= rate * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.999 ** step)) + 1e-8)
    return model


def train_language_model(docs: DataFrame, text_col: str = "text", lang_col: str = "lang",
                         per_language: int = 400, windows: int = 4) -> LanguageModel | None:
    """Train on a bounded sample: up to ``per_language`` labelled texts of each language, a few windows of each.

    Texts and window positions are chosen by hash, so equal tables give equal models.
    Rows without a label or a letter don't count; without any others there is no model.
    """
    text = F.col(text_col)
    places = F.transform(F.sequence(F.lit(1), F.lit(windows)), lambda i: F.substring(
        text, (F.pmod(F.xxhash64(text, i), F.greatest(F.length(text) - WINDOW_BYTES, F.lit(1))) + 1).cast("int"),
        F.lit(WINDOW_BYTES)))
    chosen = (docs.where(F.col(lang_col).isNotNull() & text.rlike(r"\p{L}"))
              .select(F.col(lang_col).alias("lang"), F.xxhash64(text).alias("at"), places.alias("parts"))
              .withColumn("n", F.row_number().over(Window.partitionBy("lang").orderBy("at")))
              .where(F.col("n") <= per_language).select("lang", F.explode("parts").alias("part")))
    rows = sorted((row.lang, row.part) for row in chosen.collect())
    return fit([part for _, part in rows], [lang for lang, _ in rows]) if rows else None


def predicted_language(text: Column, model: LanguageModel | None) -> Column:
    """The language and its mean probability, as ``struct<lang, score>``.

    A text that is null or has no letter gives ``und`` with score 0, and so does every text without a model.
    """
    @F.arrow_udf("struct<lang:string,score:double>")
    def predict(texts: pa.Array) -> pa.Array:
        langs, scores = [], []
        for value in strings(texts):
            if model is None or not any(map(str.isalpha, value)):
                langs.append(UNKNOWN)
                scores.append(0.0)
                continue
            total, raw = np.zeros(len(model.languages)), value.encode("utf-8", "replace")
            for at in range(0, len(raw), 1 << 20):
                windows = _windows(raw[at:at + (1 << 20)])
                sizes = np.full(len(windows), WINDOW_BYTES)
                sizes[-1] = (len(raw[at:at + (1 << 20)]) - 1) % WINDOW_BYTES + 1
                total += sizes @ model.probabilities(windows)
            langs.append(model.languages[int(total.argmax())])
            scores.append(min(1.0, float(total.max() / len(raw))))
        return pa.StructArray.from_arrays([pa.array(langs, pa.string()), pa.array(scores, pa.float64())],
                                          ["lang", "score"])
    return predict(text)


def identify_language(docs: DataFrame, model: LanguageModel | None, id_col: str = "doc_id",
                      text_col: str = "text") -> DataFrame:
    """One row per input row: the id, ``lang_pred`` and ``score``. Only the text is looked at."""
    return (docs.select(F.col(id_col), predicted_language(F.col(text_col), model).alias("p"))
            .select(F.col(id_col), F.col("p.lang").alias("lang_pred"), F.col("p.score").alias("score")))
