"""Finding personal data by weak supervision, with Spark's built-in functions only.

Well-formed addresses, cards and phone numbers are always reported. Weaker candidates, such as local numbers, bank
accounts and names after a title, are judged by three labelers: the form of the value, word lists, and the
words before it. Expectation-maximisation over all candidates of the corpus estimates how far each labeler
can be trusted, and its estimates then train a logistic classifier on features of the span.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodweave.llm.expressions import let, matches

BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "number", "account", "name")
# Possessive repeats and the looks behind keep long runs linear; they don't change what matches.
PATTERNS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    "number": r"(?<![0-9A-Za-z+.-])(?:\([0-9]{3}\)\x20?|[0-9]{3}[\x20.-])[0-9]{2,3}[\x20.-][0-9]{4}(?![0-9A-Za-z-])",
    "account": r"(?<![0-9A-Za-z])[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]{4}){2,7}(?:\x20?[A-Z0-9]{1,3})?(?![0-9A-Za-z])",
    "name": r"(?<!\p{L})(?:Mr|Mrs|Ms|Dr|Prof|Herr|Frau|Mme|Sr|Sra)\.?\x20\p{Lu}\p{Ll}+(?:\x20\p{Lu}\p{Ll}+)?",
}
_OCTETS = r"^(?:0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])(?:\.|$)){4}$"
# Words that announce personal data, in lower case.
CUES = ("account", "address", "call", "card", "cell", "contact", "e-mail", "email", "fax", "iban", "mail", "mobile",
        "name", "phone", "signed", "social security", "ssn", "tel", "telephone", "telefon", "téléphone", "teléfono")
# Common given names, and country codes of bank accounts.
GIVEN_NAMES = ("Alexander", "Ana", "Anna", "Antonio", "Carlos", "Carmen", "David", "Elizabeth", "Emma", "Hans", "James",
               "Jean", "Jennifer", "John", "José", "Juan", "Julia", "Laura", "Lucía", "Maria", "Marie", "Mary", "Michael",
               "Patricia", "Peter", "Pierre", "Robert", "Sophie", "Thomas", "William")
ACCOUNT_COUNTRIES = ("AT", "BE", "CH", "DE", "DK", "ES", "FI", "FR", "GB", "IE", "IT", "LU", "NL", "NO", "PL", "PT", "SE")
VOTES = ("form", "listed", "announced")
CONTEXT_CHARS = 40


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _well_formed(kind: str, value: Column) -> Column:
    if kind == "ip":
        return value.rlike(_OCTETS)
    if kind == "card":
        return F.length(_digits(value)).between(12, 19) & F.call_function("luhn_check", _digits(value))
    if kind == "phone":
        return F.length(_digits(value)).between(9, 15)
    return F.lit(True)


def _of_kind(text: Column, kind: str) -> Column:
    found = matches(text, PATTERNS[kind], lambda value: _well_formed(kind, value))
    return F.transform(found, lambda x: F.struct(F.lit(KINDS.index(kind)).alias("k"), x["start"].alias("start"),
                                                 x["end"].alias("end"), x["value"].alias("value")))


def _candidates(text: Column) -> Column:
    """Base spans, and weaker candidates that touch none of them, with the labelers' votes."""
    none = F.array().cast("array<struct<k:int,start:int,end:int,value:string>>")
    signs = {"email": text.contains("@"), "phone": text.contains("+"), "name": F.lit(True), "account": F.lit(True)}
    spans = {kind: F.when(signs.get(kind, text.rlike("[0-9][^A-Za-z]{5,}[0-9]")), _of_kind(text, kind)).otherwise(none)
             for kind in KINDS}
    base = F.concat(*(spans[kind] for kind in BASE_KINDS))
    weak = F.concat(*(spans[kind] for kind in KINDS[len(BASE_KINDS):]))
    free = let(base, lambda b: F.concat(b, F.filter(weak, lambda x: ~F.exists(
        b, lambda y: (x["start"] < y["end"]) & (y["start"] < x["end"])))))
    return F.transform(free, lambda x: _with_votes(text, x))


def _with_votes(text: Column, span: Column) -> Column:
    value, kind = span["value"], span["k"]
    start = F.greatest(span["start"] - CONTEXT_CHARS, F.lit(0))
    before = F.lower(F.substring(text, start + 1, span["start"] - start))
    listed = (value.rlike(r"\b(?:" + "|".join(GIVEN_NAMES) + r")\b") | value.rlike("^(?:" + "|".join(ACCOUNT_COUNTRIES) + ")[0-9]{2}")
              | value.rlike(r"\.(?:com|org|net|edu|gov|de|fr|es|uk|io)$"))
    form = (F.when(kind == KINDS.index("number"), ~_digits(value).rlike("^[01]|^(.)\\1+$"))
            .when(kind == KINDS.index("account"), _digits(value).rlike("[1-9]") & F.length(value).between(15, 42))
            .when(kind == KINDS.index("name"), value.rlike(r"\x20\p{Lu}\p{Ll}+\x20\p{Lu}")).otherwise(True))
    announced = before.rlike(r"(?<!\p{L})(?:" + "|".join(CUES) + r")(?!\p{L})")
    return F.struct(kind.alias("k"), span["start"].alias("start"), span["end"].alias("end"), form.alias("form"),
                    listed.alias("listed"), announced.alias("announced"))


@dataclass
class SpanClassifier:
    """Weights of a logistic classifier over a span's kind and votes."""

    kinds: list[float]
    votes: list[float]
    bias: float

    def accepts(self, span: Column) -> Column:
        """Whether a candidate is personal data; base spans always are."""
        score = F.lit(self.bias) + F.element_at(F.array(*map(F.lit, self.kinds)), span["k"] + 1)
        for name, weight in zip(VOTES, self.votes):
            score = score + F.when(span[name], weight).otherwise(0.0)
        return (span["k"] < len(BASE_KINDS)) | (score > 0)


def estimate_reliability(patterns: list[tuple[tuple[bool, ...], bool, int]], rounds: int = 30) -> dict:
    """Probability that a span is personal data, for each pattern of votes.

    ``patterns`` has the votes, whether the spans are known to be personal data, and
    their number. Labelers are taken to err independently, more often right than wrong.
    """
    right, wrong, prior = [0.8] * len(VOTES), [0.2] * len(VOTES), 0.5
    chance: dict = {}
    for _ in range(rounds):
        for votes, known, _ in patterns:
            yes, no = prior, 1 - prior
            for vote, r, w in zip(votes, right, wrong):
                yes, no = yes * (r if vote else 1 - r), no * (w if vote else 1 - w)
            chance[votes, known] = 1.0 if known else yes / (yes + no)
        mass = [sum(n * chance[v, k] for v, k, n in patterns), sum(n * (1 - chance[v, k]) for v, k, n in patterns)]
        prior = min(0.9, (mass[0] + 1) / (sum(mass) + 2))
        for i in range(len(VOTES)):
            hits = [sum(n * chance[v, k] for v, k, n in patterns if v[i]), sum(n * (1 - chance[v, k]) for v, k, n in patterns if v[i])]
            right[i] = max(0.5, (hits[0] + 8) / (mass[0] + 10))
            wrong[i] = min(0.5, (hits[1] + 2) / (mass[1] + 10))
    for number in range(2 ** len(VOTES)):
        votes = tuple(bool(number >> i & 1) for i in range(len(VOTES)))
        odds = math.log(prior / (1 - prior)) + sum(math.log(r / w) if v else math.log((1 - r) / (1 - w))
                                                   for v, r, w in zip(votes, right, wrong))
        chance.setdefault((votes, False), 1 / (1 + math.exp(-odds)))
    return chance


def fit_classifier(counts: list[tuple[int, tuple[bool, ...], int]], steps: int = 400) -> SpanClassifier:
    """Train the span classifier on the estimated labels of (kind, votes, number of spans)."""
    grouped: dict = {}
    for kind, votes, n in counts:
        key = votes, kind < len(BASE_KINDS)
        grouped[key] = grouped.get(key, 0) + n
    chance = estimate_reliability([(votes, known, n) for (votes, known), n in sorted(grouped.items())])
    rows = [(kind, votes, chance[votes, kind < len(BASE_KINDS)], math.log1p(n)) for kind, votes, n in sorted(counts)]
    # Each pattern of votes counts a little for every weak kind, so that a kind without spans is judged by its votes.
    rows += [(kind, votes, p, 0.5) for (votes, known), p in sorted(chance.items()) if not known
             for kind in range(len(BASE_KINDS), len(KINDS))]
    model, total = SpanClassifier([0.0] * len(KINDS), [0.0] * len(VOTES), 0.0), sum(row[3] for row in rows)
    for _ in range(steps):
        kinds, weights, bias = [0.01 * w for w in model.kinds], [0.0] * len(VOTES), 0.0
        for kind, votes, p, n in rows:
            score = model.bias + model.kinds[kind] + sum(w for w, vote in zip(model.votes, votes) if vote)
            error = (1 / (1 + math.exp(-score)) - p) * n / total
            bias += error
            kinds[kind] += error
            weights = [g + error * vote for g, vote in zip(weights, votes)]
        model = SpanClassifier([w - 2 * g for w, g in zip(model.kinds, kinds)],
                               [w - 2 * g for w, g in zip(model.votes, weights)], model.bias - 2 * bias)
    return model


def train_span_classifier(docs: DataFrame, text_col: str = "text") -> SpanClassifier:
    """Estimate the labelers' reliability from all candidates of a corpus and train the classifier.

    Only the numbers of spans per kind and pattern of votes reach the driver, at most 56 rows.
    """
    spans = docs.select(F.explode(_candidates(F.coalesce(F.col(text_col), F.lit("")))).alias("s")).select("s.*")
    counts = spans.groupBy("k", *VOTES).agg(F.count("*").alias("n")).collect()
    return fit_classifier([(row.k, tuple(row[name] for name in VOTES), row.n) for row in counts])


def personal_spans(text: Column, classifier: SpanClassifier) -> Column:
    """Personal data in a text as ``array<struct<start, k, end>>``, by start and kind; ``k`` counts in ``KINDS``."""
    found = F.filter(_candidates(F.coalesce(text, F.lit(""))), classifier.accepts)
    return F.sort_array(F.transform(found, lambda x: F.struct(x["start"].alias("start"), x["k"].alias("k"),
                                                              x["end"].alias("end"))))


def find_personal_data(docs: DataFrame, classifier: SpanClassifier, id_col: str = "doc_id",
                       text_col: str = "text") -> DataFrame:
    """One row per input row: the id and ``spans``; none for null and empty texts. Other columns are ignored."""
    spans = F.array(F.struct(personal_spans(F.col(text_col), classifier).alias("spans")))
    return docs.select(F.col(id_col).alias("id"), F.inline_outer(spans)).toDF(id_col, "spans")


def masked(text: Column, spans: Column) -> Column:
    """The text with each span replaced by its kind in angle brackets; of overlapping spans the first counts."""
    names = F.array(*(F.lit(f"<{kind}>") for kind in KINDS))

    def step(state: Column, x: Column) -> Column:
        gap = F.substring(text, state["at"] + 1, x["start"] - state["at"])
        return F.when(x["start"] < state["at"], state).otherwise(F.struct(
            x["end"].alias("at"), F.concat(state["parts"], F.array(gap, F.element_at(names, x["k"] + 1))).alias("parts")))

    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts"))
    return F.when(F.size(spans) == 0, text).otherwise(F.aggregate(spans, start, step, lambda state: F.concat(
        F.array_join(state["parts"], ""), F.substring(text, state["at"] + 1, F.length(text)))))
