"""Personal data in text, found by labelling functions whose reliability is estimated, not given.

Well-formed addresses, card and phone numbers are always reported. Looser candidates (numbers in
groups, spelled-out mail addresses, numbers that fail a check) are judged by weak supervision:
four labellers, on form, on known prefixes and domains, on length and on the words before, vote
on every candidate of the corpus or abstain. Expectation-maximisation on the counts of vote
patterns estimates how reliable each labeller is, and a logistic span classifier is trained on
the resulting probabilities. Patterns are few, so only their counts reach the driver.
"""

from __future__ import annotations

import hashlib
import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone")

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+")
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_SPELLED = re.compile(r"(?<![\w.+-])[\w.+-]{1,64}\x20?[(\[]\x20?at\x20?[)\]]\x20?[\w-]{1,63}(?:(?:\.|\x20?[(\[]\x20?dot\x20?[)\]]\x20?)[\w-]{1,63})+", re.A | re.I)
_GROUPED = re.compile(r"(?<![\w.+-])\(?[0-9]{2,5}\)?(?:[\x20./-]{1,2}[0-9]{2,5}){1,5}(?![\w-])")

#: Words that come before a phone number, card number or address, in English, German, French and Spanish.
CUES = {
    "phone": frozenset("call phone tel telephone mobile cell fax telefon handy anrufen appeler portable teléfono llamar móvil".split()),
    "card": frozenset("card credit visa mastercard amex karte kreditkarte carte tarjeta".split()),
    "email": frozenset("mail email e-mail contact write courriel correo kontakt".split()),
    "ip": frozenset("ip host address server from client adresse dirección".split()),
}
#: Words that come before other numbers.
OTHER_NUMBERS = frozenset("version v release isbn page pages section chapter no nr license licence order item §".split())
_CARD_STARTS = ("34", "37", "4", "51", "52", "53", "54", "55", "6011", "65")
_DOMAINS = frozenset("com org net edu gov info io de fr es eu uk".split())


def _digits(value: str) -> str:
    return "".join(c for c in value if "0" <= c <= "9")


def _luhn(digits: str) -> bool:
    doubled = [sum(divmod(2 * int(d), 10)) for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Leftmost mail addresses, found from each @ so that long words cost no more than others."""
    end, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > end and text[start - 1] in _LOCAL:
            start -= 1
        if start < at and (domain := _DOMAIN.match(text, at + 1)):
            end = domain.end()
            yield start, end
        at = text.find("@", max(at + 1, end))


def _well_formed(kind: str, value: str) -> bool:
    if kind == "ip":
        return all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in value.split("."))
    digits = _digits(value)
    return 12 <= len(digits) <= 19 and _luhn(digits) if kind == "card" else 9 <= len(digits) <= 15


def spans(text: str) -> tuple[list[tuple[int, int, str]], list[tuple[int, int, str]]]:
    """Certain spans and further candidates as (start, end, kind); no candidate overlaps a certain span."""
    certain = [(*s, "email") for s in _emails(text)] if "@" in text else []
    loose = [(*m.span(), "email") for m in _SPELLED.finditer(text)] if "(" in text or "[" in text else []
    if any(d in text for d in "0123456789"):
        for kind, pattern in (("ip", _IP), ("card", _CARD), ("phone", _PHONE)):
            for m in pattern.finditer(text):
                if _well_formed(kind, m[0]):
                    certain.append((*m.span(), kind))
                elif kind != "card":
                    loose.append((*m.span(), kind))
        loose += [(*m.span(), "phone" if len(_digits(m[0])) < 12 else "card") for m in _GROUPED.finditer(text)]
    taken = sorted(certain)
    ends = list(accumulate((e for _, e, _ in taken), max))
    free, last = [], 0
    for start, end, kind in sorted(loose, key=lambda s: (s[0], -s[1])):
        before = bisect_left(taken, (end,))
        if start >= last and (not before or ends[before - 1] <= start):
            free.append((start, end, kind))
            last = end
    return certain, free


def votes(text: str, span: tuple[int, int, str], certain: bool) -> tuple[int, ...]:
    """Kind, the four labellers' votes (0 against, 1 for, 2 abstains) and the size class of a span."""
    start, end, kind = span
    value, digits = text[start:end], _digits(text[start:end])
    before = re.findall(r"[^\s:;,.()]+", text[max(0, start - 40) : start].lower())[-3:]
    form = 1 if certain else 0 if kind in ("ip", "card") else 2
    if kind == "email":
        known = int(value.rpartition(".")[2].rstrip(")] ").lower() in _DOMAINS)
    elif kind == "ip":
        known = 0 if value.startswith(("0", "127.", "255.")) else 2
    elif kind == "card":
        known = int(digits.startswith(_CARD_STARTS))
    else:
        known = 1 if value.startswith(("+", "(")) else 2
    usual = {"email": 6 <= len(value) <= 64, "ip": len(value) >= 7, "card": len(digits) in (15, 16), "phone": 10 <= len(digits) <= 13}[kind]
    cue = 1 if CUES[kind].intersection(before) else 0 if OTHER_NUMBERS.intersection(before) else 2
    return KINDS.index(kind), form, known, int(usual), cue, min(len(digits) // 3, 6)


def _features(patterns: np.ndarray) -> np.ndarray:
    """One-hot of kind, votes and size class, and a constant."""
    sizes = (4, 3, 3, 3, 3, 7)
    return np.hstack([np.eye(n)[patterns[:, k]] for k, n in enumerate(sizes)] + [np.ones((len(patterns), 1))])


class SpanClassifier:
    """Learns from counts of vote patterns which spans are personal data."""

    def __init__(self, counts: dict[tuple[int, ...], int], turns: int = 50):
        patterns = np.array(sorted(counts), np.int64).reshape(-1, 6)
        weight = np.array([counts[tuple(p)] for p in patterns.tolist()], np.float64)
        self.reliability, truth = self._estimate(patterns[:, 1:5], weight, turns)
        x, self.weights = _features(patterns), np.zeros(24)
        for _ in range(turns if len(x) else 0):  # Newton's method with a small penalty
            p = 1 / (1 + np.exp(-x @ self.weights))
            slope = x.T @ (weight * (p - truth)) + self.weights
            curve = (x * (weight * p * (1 - p))[:, None]).T @ x + np.eye(24)
            self.weights -= np.linalg.solve(curve, slope)

    @staticmethod
    def _estimate(votes: np.ndarray, weight: np.ndarray, turns: int) -> tuple[np.ndarray, np.ndarray]:
        """Reliability, as P(vote | truth) for each labeller, and P(true) of each pattern."""
        cast = np.eye(3)[votes]
        truth = ((votes == 1).sum(axis=1) + 0.5) / ((votes < 2).sum(axis=1) + 1) if len(votes) else np.zeros(0)
        table = np.full((2, votes.shape[1], 3), 1 / 3)
        for _ in range(turns if len(votes) else 0):
            for k, share in enumerate((1 - truth, truth)):
                seen = np.einsum("n,nlv->lv", weight * share, cast) + 1
                table[k] = seen / seen.sum(axis=1, keepdims=True)
            prior = np.clip((weight * truth).sum() / weight.sum(), 0.01, 0.99)
            log = np.einsum("nlv,klv->kn", cast, np.log(table))
            truth = 1 / (1 + np.exp(log[0] - log[1]) * (1 - prior) / prior)
        return table, truth

    def accept(self, patterns: list[tuple[int, ...]]) -> np.ndarray:
        return _features(np.array(patterns, np.int64).reshape(-1, 6)) @ self.weights > 0


def learn(docs: DataFrame) -> SpanClassifier:
    """A classifier from the votes on all candidates of ``docs`` (text)."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter[tuple[int, ...]] = Counter()
        for batch in batches:
            for text in batch.column("text").to_pylist():
                certain, loose = spans(text or "")
                seen.update(votes(text, s, True) for s in certain)
                seen.update(votes(text, s, False) for s in loose)
        yield pa.RecordBatch.from_arrays([pa.array([list(p) for p in seen], pa.list_(pa.int32())), pa.array(seen.values(), pa.int64())], names=["pattern", "n"])

    rows = docs.select("text").mapInArrow(count, "pattern array<int>, n long").groupBy("pattern").agg(F.sum("n")).collect()  # at most 4 * 3**4 * 7 rows
    return SpanClassifier({tuple(pattern): n for pattern, n in rows})


def written(found: list[tuple[int, int, str]]) -> str:
    """``kind:start:end`` by start, then in the order of KINDS, joined by commas."""
    return ",".join(f"{kind}:{start}:{end}" for start, end, kind in sorted(found, key=lambda s: (s[0], KINDS.index(s[2]), s[1])))


def find_personal_data(docs: DataFrame, classifier: SpanClassifier) -> DataFrame:
    """Per row of ``docs`` (doc_id, text), the personal data in its whole text.

    Returns doc_id; n_email, n_ip, n_card and n_phone, the well-formed spans; base_sha256, the
    digest of these as written by ``written``; spans, these and the accepted candidates; n_added.
    Positions count characters, the end is exclusive. Null counts as empty. Other columns are
    ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(classifier)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text in batch.column("text").to_pylist():
                certain, loose = spans(text or "")
                keep = shared.value.accept([votes(text, s, False) for s in loose]) if loose else []
                added = [s for s, good in zip(loose, keep) if good]
                kinds = [kind for _, _, kind in certain]
                rows.append([*map(kinds.count, KINDS), hashlib.sha256(written(certain).encode()).hexdigest(), written(certain + added), len(added)])
            types = [pa.int64()] * 4 + [pa.string()] * 2 + [pa.int64()]
            columns = [pa.array([r[k] for r in rows], kind) for k, kind in enumerate(types)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id").cast(pa.int64()), *columns], names=["doc_id", *(f"n_{k}" for k in KINDS), "base_sha256", "spans", "n_added"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, n_email long, n_ip long, n_card long, n_phone long, base_sha256 string, spans string, n_added long")
