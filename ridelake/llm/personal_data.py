"""Find personal data by labelers that vote, without labelled examples.

Patterns propose spans. Three labelers judge each one: its format, lists of
known values, and the words before it. Expectation-maximisation estimates how
reliable each labeler is for what it votes, from how often votes agree over
all documents, and gives each combination of votes a probability. A logistic
span classifier learns from these and decides.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.llm.spans import count_of, find_spans, listed, rank_of
from ridelake.llm.storage import stored
from ridelake.sources.tables import read_table

LOCAL = "A-Za-z0-9._%+-"
BASE_PATTERNS = {
    "email": rf"(?:\G|(?<![{LOCAL}]))[{LOCAL}]++@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)++",
    # Nothing that fails from the first digit of a run succeeds from a later one.
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9]){15,}+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
MORE_PATTERNS = {
    "number": r"(?<![0-9A-Za-z+._-])[0-9(][0-9().-]{5,30}[0-9](?![0-9A-Za-z])",
    "name": r"\b(?:Mr|Mrs|Ms|Dr|Prof|Herr|Frau|Madame|Monsieur|Señora|Señor)\.?+ \p{Lu}\p{L}++(?: \p{Lu}\p{L}++)?",
}
KINDS = [*BASE_PATTERNS, *MORE_PATTERNS]

PART = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})"
#: What the value of a known issuer, country, network or family looks like.
KNOWN = {
    "email": r"(?i)\.(?:com|org|net|edu|gov|info|io|de|fr|es|uk|eu|us)\z",
    "ip": r"\A(?!0|10\.|127\.|169\.254\.|192\.168\.|2[2-5][0-9]\.)",
    "card": r"\A(?:4|5[1-5]|2[2-7]|3[47]|6011|65)",
    "phone": r"\A\+(?:1|7|2[07]|3[0-69]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58])",
    "number": r"\A(?:\([2-9][0-9]{2}\)|0[1-9]|[2-9][0-9]{2}[.-])",
    "name": r"(?i)\b(?:smith|jones|brown|miller|garcia|martin|müller|schmidt|dubois|lopez|wilson|taylor)\b",
}
#: Words that announce a value, in English, German, French and Spanish.
CUES = {
    "email": "mail|contact|write|kontakt|contacto|courriel|correo",
    "ip": "ip|address|host|server|adresse|dirección",
    "card": "card|visa|credit|karte|carte|tarjeta",
    "phone": "phone|call|tel|mobile|fax|telefon|téléphone|teléfono",
    "number": "phone|call|tel|mobile|fax|account|konto|compte|cuenta|passport|id",
    "name": "name|by|from|dear|von|de|par|por",
}
CONTEXT = 40


def _digits(found: Column) -> Column:
    return F.regexp_replace(found, "[^0-9]", "")


def _luhn(digits: Column) -> Column:
    """The check digit of a card number is right."""
    each = F.transform(F.split(F.reverse(digits), ""), lambda d, k: F.when(k % 2 == 0, F.expr("0") + d.cast("int")).otherwise(
        F.element_at(F.array(*(F.lit(v) for v in (0, 2, 4, 6, 8, 1, 3, 5, 7, 9))), d.cast("int") + 1)))
    return F.aggregate(each, F.lit(0), lambda s, d: s + d) % 10 == 0


def _valid(kind: str, found: Column) -> Column:
    """Whether a match of a basic pattern is such a value."""
    size = F.length(_digits(found))
    return {
        "email": F.lit(True),
        "ip": found.rlike(rf"\A{PART}(?:\.{PART}){{3}}\z"),
        "card": F.when(size <= 19, _luhn(_digits(found))).otherwise(F.lit(False)),
        "phone": size.between(8, 15),
    }[kind]


def _well_formed(kind: str, found: Column) -> Column:
    """The vote on the format, stricter than the pattern that proposed the span."""
    size = F.length(_digits(found))
    return {
        "email": found.rlike(r"\A[A-Za-z0-9][^@]*+@[^@]*\.[A-Za-z]{2,}\z") & ~found.contains(".."),
        "ip": ~found.rlike(r"(?:\A|\.)0[0-9]"),
        "card": size.isin(16, 19),
        "phone": size.between(10, 14),
        "number": size.between(9, 12),
        "name": F.length(found) >= 7,
    }[kind]


def _candidates(text: Column, kind: str) -> Column:
    """Proposed spans of a kind with the three votes and a size class."""
    spans = find_spans(text, kind, {**BASE_PATTERNS, **MORE_PATTERNS}[kind])
    if kind in BASE_PATTERNS:
        spans = F.filter(spans, lambda s: _valid(kind, s["found"]))

    def vote(s: Column) -> Column:
        before = F.lower(F.substring(text, F.greatest(s["start"] - CONTEXT, F.lit(0)) + 1, F.least(s["start"], F.lit(CONTEXT))))
        return F.struct(
            s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end"),
            _well_formed(kind, s["found"]).cast("int").alias("format"),
            s["found"].rlike(KNOWN[kind]).cast("int").alias("known"),
            before.rlike(rf"(?:\A|\P{{L}})(?:{CUES[kind]})(?:\P{{L}}|\z)").cast("int").alias("cue"),
            F.least(F.floor((s["end"] - s["start"]) / 8), F.lit(3)).cast("int").alias("size"))

    return F.transform(spans, vote)


VOTES = ["format", "known", "cue"]
FEATURES = ["kind", *VOTES, "size"]


def vote_probabilities(cells: list[dict], rounds: int = 50) -> np.ndarray:
    """Probability that spans with a combination of votes are personal data, by expectation-maximisation.

    Given what a span is, the labelers are taken to vote independently, each
    with its own reliability for a yes and a no; how common personal data is
    differs by kind. The first guess is the share of votes for it.
    """
    weight = np.array([c["n"] for c in cells], float)
    votes = np.array([[c[v] for v in VOTES] for c in cells], float)
    kinds = np.array([KINDS.index(c["kind"]) for c in cells])
    real = (votes.sum(1) + 0.5) / (len(VOTES) + 1)
    for _ in range(rounds):
        share = (np.bincount(kinds, weight * real, len(KINDS)) + 1) / (np.bincount(kinds, weight, len(KINDS)) + 2)
        odds = np.log(share[kinds] / (1 - share[kinds]))
        rates = [((weight * part) @ votes + 1) / ((weight * part).sum() + 2) for part in (real, 1 - real)]
        odds += votes @ np.log(rates[0] / rates[1]) + (1 - votes) @ np.log((1 - rates[0]) / (1 - rates[1]))
        real = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
    return real


def train_span_classifier(cells: list[dict], steps: int = 500) -> dict[tuple[str, object], float]:
    """Weight of each feature value, by logistic regression on the probabilities of the votes."""
    values = sorted({(f, c[f]) for c in cells for f in FEATURES}, key=str)
    x = np.array([[float(c[f] == v) for f, v in values] for c in cells])
    target, weight = vote_probabilities(cells), np.array([c["n"] for c in cells], float)
    weight /= weight.sum()
    w = np.zeros(len(values))
    for _ in range(steps):
        w -= 2 * (x.T @ (weight * (1 / (1 + np.exp(-x @ w)) - target)) + 1e-4 * w)
    return dict(zip(values, w.tolist()))


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """All spans of personal data per document: ``doc_id`` and ``spans``.

    Valid e-mail and IP addresses, card and phone numbers always stay; other
    numbers and names stay if the classifier takes them for personal data.
    Spans are sorted by kind and start and count code points. A null text
    counts as empty and has no spans. Every row gives a row, whatever its id.
    """
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    docs = docs.select(F.col(id_col).alias("doc_id"), text.alias("text"))
    judged = stored(docs.select("doc_id", F.concat(*(_candidates(F.col("text"), k) for k in KINDS)).alias("spans")), "judged-spans")
    cells = judged.select(F.inline("spans")).groupBy(*FEATURES).agg(F.count("*").alias("n")).collect()
    weights = train_span_classifier([c.asDict() for c in cells]) if cells else {}

    def stays(s: Column) -> Column:
        score = F.lit(0.0)
        for (feature, value), weight in weights.items():
            score = score + F.when(s[feature] == value, F.lit(weight)).otherwise(F.lit(0.0))
        return s["kind"].isin(list(BASE_PATTERNS)) | (score >= 0)

    ordered = F.array_sort(F.transform(F.filter("spans", stays), lambda s: F.struct(
        rank_of(s["kind"], KINDS).alias("rank"), s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))))
    return judged.select("doc_id", ordered.alias("spans"))


def personal_data_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Personal data in all documents: counts per basic kind, a digest of those and all spans."""
    base = F.filter("spans", lambda s: s["kind"].isin(list(BASE_PATTERNS)))
    return find_personal_data(read_table(spark, sf_dir, "documents")).select(
        "doc_id", *(count_of(F.col("spans"), kind).alias(f"n_{kind}") for kind in BASE_PATTERNS),
        F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))
