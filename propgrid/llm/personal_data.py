"""Personal data in texts: exact patterns, and credentials found by weak supervision.

Mail addresses, IP addresses, card and phone numbers follow fixed patterns with checks. Other tokens with digits are
candidates for credentials. Pattern, word-list and context labelers vote on them; expectation-maximisation estimates how
far each can be trusted, and a linear classifier trained on the result decides on every candidate.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from propgrid.llm.tables import text_slices
from propgrid.llm.toxicity import fit_linear, label_model

KINDS = ("email", "ip", "card", "phone", "secret")
LOCAL = re.compile(r"[A-Za-z0-9._%+-]")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"(?<![0-9])[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
DIGIT = re.compile(r"[0-9]")
CANDIDATE = re.compile(r"(?<!\S)[^\s0-9]*+[0-9]\S*")
EDGES = "\"'`.,;:!?()[]{}<>|"

# Words that announce a credential.
CREDENTIAL_WORDS = ("password", "passwd", "passphrase", "pwd", "secret", "token", "api_key", "apikey", "api-key", "key",
                    "credential", "auth", "bearer", "private", "contraseña", "passwort", "kennwort", "motdepasse")
PROSE = re.compile(r"[a-zà-ÿ]{4,}", re.I)
LABELERS = (
    lambda value, before: re.fullmatch(r"[0-9a-fA-F]{12,}", value) is not None,
    lambda value, before: len(value) >= 10 and sum(c.isdigit() for c in value) >= 3 and any(map(str.isalpha, value)),
    lambda value, before: len(set(value)) >= 9 and PROSE.search(value) is None,
    lambda value, before: any(w in before for w in CREDENTIAL_WORDS),
    lambda value, before: before.rstrip(" \"'").endswith(("=", ":")),
    lambda value, before: re.match(r"(?:AKIA|ghp_|gho_|sk-|sk_|xox[abp]-|eyJ|AIza)", value) is not None,
)
SHAPES = 8  # further indicators for the classifier: steps of length and of the share of digits


def luhn(digits: str) -> bool:
    total = sum(map(int, digits[-1::-2])) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return total % 10 == 0


def email_spans(text: str) -> Iterator[tuple[int, int]]:
    """Matches around each @, without trying every start of a long run of letters."""
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and LOCAL.match(text, start - 1):
            start -= 1
        domain = DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            yield start, domain.end()
            done = domain.end()
        at = text.find("@", max(at + 1, done))


def _is_byte(digits: str) -> bool:
    """Whether a number of any length is at most 255."""
    digits = digits.lstrip("0")
    return len(digits) <= 3 and int(digits or "0") <= 255


def base_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, index of the kind, end) of mail and IP addresses, card and phone numbers, in order."""
    spans = [(a, 0, b) for a, b in email_spans(text)]
    if DIGIT.search(text):
        spans += [(m.start(), 1, m.end()) for m in IP.finditer(text) if all(_is_byte(p) for p in m[0].split("."))]
        for m in CARD.finditer(text):
            digits = m[0].replace(" ", "").replace("-", "")
            if 14 <= len(digits) <= 19 and luhn(digits):
                spans.append((m.start(), 2, m.end()))
        if "+" in text:
            spans += [(m.start(), 3, m.end()) for m in PHONE.finditer(text)
                      if 10 <= sum(c.isdigit() for c in m[0]) <= 15]
    return sorted(spans)


def candidates(text: str, taken: list[tuple[int, int, int]]) -> Iterator[tuple[int, int, list[int]]]:
    """Tokens of eight or more characters with a digit outside known spans: start, end and the indicators that hold."""
    if not DIGIT.search(text):
        return
    k = 0
    for m in CANDIDATE.finditer(text):
        start, end = m.span()
        mark = max(m[0].rfind("="), m[0].rfind(":"))
        if 0 <= mark < len(m[0]) - 8:
            start += mark + 1
        while start < end and text[start] in EDGES:
            start += 1
        while end > start and text[end - 1] in EDGES:
            end -= 1
        while k < len(taken) and taken[k][2] <= start:
            k += 1
        if end - start < 8 or k < len(taken) and taken[k][0] < end:
            continue
        value, before = text[start:end], text[max(0, start - 24):start].lower()
        if not any(map(str.isalpha, value)):  # a number alone announces nothing
            continue
        digits = sum(c.isdigit() for c in value) / len(value)
        yield start, end, [*(i for i, vote in enumerate(LABELERS) if vote(value, before)),
                           len(LABELERS) + min(3, len(value) // 12), len(LABELERS) + 4 + min(3, int(4 * digits))]


@dataclass
class SpanModel:
    weight: np.ndarray
    bias: float

    def accepts(self, indicators: list[int]) -> bool:
        return bool(self.weight[indicators].sum() + self.bias > 0)


def fit_spans(docs: DataFrame, share: float = 0.7) -> SpanModel:
    """Fit on the candidates of all documents, so that rare kinds of credentials count too.

    ``share`` is the expected share of credentials among candidates. Without any candidate nothing is accepted. The
    labelers' votes reach the driver once for each combination, with its count.
    """
    def votes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, texts in text_slices(batches):
            found = Counter(",".join(map(str, c[2])) for t in texts.to_pylist() for c in candidates(t, base_spans(t)))
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.string()), pa.array(found.values(), pa.int64())],
                                             ["votes", "times"])

    counts = (docs.select("text").mapInArrow(votes, "votes string, times long").groupBy("votes")
              .agg(F.sum("times").alias("times")).orderBy("votes").collect())
    size = len(LABELERS) + SHAPES
    if not counts:
        return SpanModel(np.zeros(size), -1.0)
    seen, times = [[int(i) for i in r["votes"].split(",")] for r in counts], np.array([r["times"] for r in counts], float)
    row, term = np.repeat(np.arange(len(seen)), [len(s) for s in seen]), np.array([t for s in seen for t in s])
    table = np.zeros((len(seen), len(LABELERS)))
    table[row[term < len(LABELERS)], term[term < len(LABELERS)]] = 1
    target = label_model(table, share, abstain=True, times=times)
    penalty = min(1e-4, 1 / times.sum())  # weighs as much as one candidate, so a rare labeler keeps its say
    return SpanModel(*fit_linear(row, term, target, size, penalty, times=times))


def personal_spans(docs: DataFrame, model: SpanModel) -> DataFrame:
    """Spans of every whole text: doc_id and ``spans``, a list of (kind, start, end) in code points, end exclusive.

    Ordered by start, then by kind. Null and empty texts have none; repeated rows are reported each time.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    span = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in text_slices(batches):
            out = []
            for text in texts.to_pylist():
                spans = base_spans(text)
                spans += [(a, 4, b) for a, b, hints in candidates(text, spans) if shared.value.accepts(hints)]
                out.append([{"kind": KINDS[k], "start": a, "end": b} for a, k, b in sorted(spans)])
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(out, pa.list_(span))], ["doc_id", "spans"])

    return docs.select("doc_id", "text").mapInArrow(
        run, "doc_id long, spans array<struct<kind: string, start: long, end: long>>")


def mask_spans(text: str, spans: list[tuple[str, int, int]]) -> str:
    """The text with each span replaced by its kind in angle brackets; of overlapping spans the first counts."""
    parts, at = [], 0
    for kind, start, end in spans:
        if start >= at:
            parts += [text[at:start], f"<{kind}>"]
            at = end
    return "".join(parts) + text[at:]
