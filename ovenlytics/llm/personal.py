"""Personal data in texts: exact patterns plus spans learned by weak supervision.

Four kinds follow fixed patterns (e-mail, IP, card and phone numbers) and always count.  Further
candidates (credentials, numbers written other ways) are voted on by labelers that look at their
form, at lists of known words and prefixes, or at the words before them.  No labeler is trusted
as such: expectation maximisation over the vote counts of the whole corpus estimates how reliable
each one is, and its posteriors train a logistic classifier that accepts or rejects candidates.
"""

from __future__ import annotations

import re
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ovenlytics.llm.tables import stored, with_text_columns
from ovenlytics.sources.tables import table_path

FIXED_KINDS = ("email", "ip", "card", "phone")
LEARNED_KINDS = ("secret", "number")

_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_DIGIT = re.compile("[0-9]")
_VALUE = re.compile(r"[=:] ?[\"']?([A-Za-z0-9+/_.-]{6,})")
_KEY = re.compile(r"\b(?=[A-Z]*[0-9])[A-Z][A-Z0-9]{11,}\b")
_NUMBER = re.compile(r"(?<![0-9+])(?:\([0-9]{2,4}\) ?)?[0-9]{2,}(?:[ ./-]?[0-9]{2,})+")

# Words and prefixes that the list labelers know.
SECRET_NAMES = frozenset("password passwd pwd pass token secret key apikey api_key access_key auth credential".split())
SECRET_STARTS = ("AKIA", "ASIA", "ghp_", "sk-", "xox", "eyJ")
NUMBER_CUES = frozenset("tel phone mobile call fax card account iban ssn passport telefon handy teléfono téléphone".split())
PLAIN_NAMES = frozenset("http https page version id width height time date href src class style copyright".split())
_WORD_BEFORE = re.compile(r"([^\W\d]+)[\W]*$")


def luhn(digits: str) -> bool:
    odd = sum(map(int, digits[-1::-2]))
    return (odd + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])) % 10 == 0


def emails(text: str) -> list[tuple[str, int, int]]:
    """Each ``@`` is looked at once, so text without spaces takes no longer than other text."""
    out, at = [], 0
    sign = text.find("@")
    while sign >= 0:
        before = text[at:sign]
        start = at + len(before.rstrip(_LOCAL))
        domain = _DOMAIN.match(text, sign + 1) if start < sign else None
        at = domain.end() if domain else sign + 1
        if domain:
            out.append(("email", start, at))
        sign = text.find("@", at)
    return out


def fixed_spans(text: str) -> list[tuple[str, int, int]]:
    """Spans of the fixed kinds by start, then kind; each kind's matches are leftmost and do
    not overlap, and matches that fail their check are dropped."""
    out = emails(text)
    if _DIGIT.search(text):
        for m in _IP.finditer(text):
            if all(len(p) <= 3 and int(p or 0) <= 255 for p in (x.lstrip("0") for x in m[0].split("."))):
                out.append(("ip", *m.span()))
        for m in _CARD.finditer(text):
            if m.end() - m.start() >= 12:
                digits = m[0].replace(" ", "").replace("-", "")
                if 12 <= len(digits) <= 19 and luhn(digits):
                    out.append(("card", *m.span()))
        for m in _PHONE.finditer(text):
            if 9 <= sum(map(m[0].count, "0123456789")) <= 15:
                out.append(("phone", *m.span()))
    out.sort(key=lambda s: (s[1], FIXED_KINDS.index(s[0])))
    return out


class Candidate(NamedTuple):
    kind: str
    start: int
    end: int
    signature: str  # kind, votes and shape, the only things the classifier sees


def _signature(kind: str, text: str, start: int, end: int) -> str:
    value, before = text[start:end], text[max(0, start - 32):start]
    cue = _WORD_BEFORE.search(before)
    cue = cue[1].lower() if cue else ""
    digits, letters = sum(c.isdigit() for c in value), sum(c.isalpha() for c in value)
    if kind == "secret":
        form = 1 if digits >= 2 and letters >= 2 and len(value) >= 12 else -1 if not digits or not letters else 0
        listed = 1 if cue in SECRET_NAMES or value.startswith(SECRET_STARTS) else -1 if cue in PLAIN_NAMES else 0
        context = 1 if re.search("[=:] ?[\"']$", before) or "=" in before[-2:] else 0
    else:
        form = 1 if 9 <= digits <= 16 else -1 if digits < 7 else 0
        listed = -1 if re.fullmatch(r"(?:19|20)[0-9]{2}[./-][0-9]{2}(?:[./-][0-9]{2})?", value) else 1 if value[0] in "(0" else 0
        context = 1 if cue in NUMBER_CUES else -1 if cue in PLAIN_NAMES else 0
    return f"{kind},{form},{listed},{context},{min(4, len(value) // 8)}"


def candidates(text: str, taken: list[tuple[str, int, int]]) -> list[Candidate]:
    """Spans that may be personal and do not overlap the fixed ones, in order of their start."""
    out, busy = [], [(a, b) for _, a, b in taken]
    found = [("secret", *m.span(1)) for m in _VALUE.finditer(text)]
    if _DIGIT.search(text):
        found += [("secret", *m.span()) for m in _KEY.finditer(text)]
        found += [("number", *m.span()) for m in _NUMBER.finditer(text)]
    found.sort(key=lambda s: (s[1], -s[2]))
    edge, k = 0, 0
    busy.sort()
    for kind, a, b in found:
        while k < len(busy) and busy[k][1] <= a:
            k += 1
        if a >= edge and not (k < len(busy) and busy[k][0] < b):
            out.append(Candidate(kind, a, b, _signature(kind, text, a, b)))
            edge = b
    return out


def label_spans(docs: DataFrame, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """``docs`` with ``fixed`` and ``candidates``, the spans found in each whole text (code
    points, end exclusive).  Null and empty texts have none."""
    def start():
        def run(column) -> list:
            fixed, more = [], []
            for at in range(0, len(column), 500):
                for t in column.slice(at, 500).to_pylist():
                    spans = fixed_spans(t) if t else []
                    fixed.append([dict(zip(("kind", "start", "end"), s)) for s in spans])
                    more.append([c._asdict() for c in candidates(t, spans)] if t else [])
            return [fixed, more]
        return run
    span = "kind: string, start: long, end: long"
    return with_text_columns(docs, text, f"fixed array<struct<{span}>>, "
                             f"candidates array<struct<{span}, signature: string>>", start, keep)


# ---- learning from the votes --------------------------------------------------

def vote_posteriors(votes: np.ndarray, counts: np.ndarray, rounds: int = 50) -> np.ndarray:
    """Probability that each vote pattern marks personal data, by expectation maximisation over
    a two-class model in which each labeler has its own chances of voting for, against or not
    at all.  Starts from the majority of the votes."""
    each = np.stack([votes == v for v in (-1, 0, 1)], axis=2).astype(float)  # pattern, labeler, vote
    p = 1 / (1 + np.exp(-2.0 * votes.sum(1)))
    for _ in range(rounds):
        score = []
        for q in (p, 1 - p):
            weight = q * counts
            chance = (np.einsum("p,plv->lv", weight, each) + 1) / (weight.sum() + 3)
            score.append(np.einsum("plv,lv->p", each, np.log(chance)) + np.log(weight.sum() + 1))
        p = 1 / (1 + np.exp(np.clip(score[1] - score[0], -500, 500)))
    return p


def accepted_signatures(labelled: DataFrame, threshold: float = 0.5) -> list[str]:
    """The candidate signatures that the trained classifier takes for personal data.

    Only counts per signature reach the driver: there are fewer than 300 signatures, however
    large the corpus.
    """
    rows = (labelled.select(F.explode("candidates.signature").alias("signature"))
            .groupBy("signature").count().orderBy("signature").collect())
    if not rows:
        return []
    parts = [r["signature"].split(",") for r in rows]
    counts = np.array([r["count"] for r in rows], float)
    votes = np.array([[int(v) for v in p[1:4]] for p in parts])
    target = np.empty(len(rows))
    for kind in LEARNED_KINDS:
        own = np.array([p[0] == kind for p in parts])
        if own.any():
            target[own] = vote_posteriors(votes[own], counts[own])
    # Logistic regression on kind, votes and length, weighted by (damped) counts.
    features = [{f"{p[0]}.{i}={v}" for i, v in enumerate(p)} for p in parts]
    names = sorted(set().union(*features))
    x = np.array([[n in f for n in names] for f in features], float)
    weight, beta = np.sqrt(counts), np.zeros(len(names))
    for _ in range(25):  # Newton steps
        q = 1 / (1 + np.exp(-x @ beta))
        slope = x.T @ (weight * (target - q)) - 0.1 * beta
        beta += np.linalg.solve((x.T * (weight * q * (1 - q) + 1e-6)) @ x + 0.1 * np.eye(len(names)), slope)
    return [r["signature"] for r, p in zip(rows, 1 / (1 + np.exp(-x @ beta))) if p >= threshold]


# ---- results ------------------------------------------------------------------

def _joined(spans: Column) -> Column:
    order = F.array(*[F.lit(k) for k in (*FIXED_KINDS, *LEARNED_KINDS)])
    ranked = F.array_sort(F.transform(spans, lambda s: F.struct(
        s["start"].alias("start"), F.array_position(order, s["kind"]).alias("order"), s["kind"].alias("kind"), s["end"].alias("end"))))
    return F.concat_ws(",", F.transform(ranked, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])))


def find_personal_data(docs: DataFrame, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """``docs`` (or its columns ``keep``) with ``fixed`` and ``learned``, arrays of spans
    (kind, start, end) of personal data in each whole text.

    The text is scanned once; its spans are stored in the shared checkpoint folder, and the
    classifier learns from all of them.  One row comes back per input row; null and empty
    texts have no spans.
    """
    labelled = stored(label_spans(docs, text, keep), "personal-spans")
    accepted = accepted_signatures(labelled)
    learned = F.filter("candidates", lambda c: c["signature"].isin(accepted) if accepted else F.lit(False))
    return labelled.withColumn("learned", F.transform(learned, lambda c: F.struct(
        c["kind"].alias("kind"), c["start"].alias("start"), c["end"].alias("end")))).drop("candidates")


def mask_personal_data(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with every span of personal data replaced by its kind in angle brackets, such
    as ``<email>``; all columns and rows stay, and null texts stay null."""
    accepted = frozenset(accepted_signatures(label_spans(docs, text, keep=[])))

    def masked(t: str) -> str:
        spans = fixed_spans(t)
        spans = sorted([*spans, *(c[:3] for c in candidates(t, spans) if c.signature in accepted)], key=lambda s: s[1:])
        out, at = [], 0
        for kind, a, b in spans:
            if a >= at:
                out += [t[at:a], f"<{kind}>"]
            at = max(at, b)
        return "".join([*out, t[at:]]) if spans else t

    start = lambda: lambda column: [[t and masked(t) for t in column.to_pylist()]]
    return with_text_columns(docs, text, f"`{text}` string", start).select(*docs.columns)


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data of every document: counts of the fixed kinds, a digest of their spans,
    and all spans as text."""
    docs = spark.read.parquet(table_path(folder, "documents"))
    found = find_personal_data(docs, keep=["doc_id"])
    count = lambda kind: F.size(F.filter("fixed", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *[count(k) for k in FIXED_KINDS],
                        F.sha2(_joined(F.col("fixed")), 256).alias("base_sha256"),
                        _joined(F.concat("fixed", "learned")).alias("spans"))
