"""Personal data in texts: fixed patterns, made consistent over each document by a skip-chain random field.

Patterns find email addresses, IP addresses, card and phone numbers.  In the
documents where they do, these matches and all other long numbers are the nodes
of a conditional random field, however their digits are grouped.  Neighbours are
linked, and so are numbers anywhere in the document whose last digits agree.
Matches are held at label 1; loopy message passing carries it over the links, so
that a phone number is also marked where it stands without its plus sign.  A
number without a link to a match is never marked.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from epispark.llm.rows import column, other_columns
from epispark.llm.tokens import word_blocks
from epispark.session import ship_package

KINDS = ("email", "ip", "card", "phone")
# What the random field adds.
REPEATED = "repeated"
# At most this many documents with digits or addresses are read to fit the field's weights.
TRAINING_DOCS = 1000
ROUNDS = 6
# Numbers are the same when this many last digits agree, which leaves out a country code or a leading zero.
SAME_DIGITS = 9
# Log odds that a match gives to the same number elsewhere, at least: few texts of the sample show such repeats.
LEAST_PULL = 8.0

_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
# A match starts at the start of a run of digits, so long runs are read once.
_IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
# Numbers that no pattern needs to recognise: eight digits or more in a row, or shorter groups with little between them.
_NUMBER = re.compile(r"(?<![0-9])(?:[0-9]{8,}|[0-9]{1,7}(?:[ ().-]{1,3}[0-9]{1,7}(?![0-9]))+)(?![0-9])")
_MAY_MATCH = np.isin(np.arange(256), [64, *range(48, 58)])
_SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))


def luhn(digits: str) -> bool:
    total = 0
    for i, d in enumerate(reversed(digits)):
        n = int(d) * (1 + i % 2)
        total += n - 9 if n > 9 else n
    return total % 10 == 0


def pattern_spans(text: str) -> list[tuple[str, int, int]]:
    """Matches of the four patterns, by kind and position in code points, end exclusive."""
    found, end = [], 0
    for m in _DOMAIN.finditer(text):
        start = m.start()
        while start > end and text[start - 1] in _LOCAL:
            start -= 1
        if start < m.start():
            end = m.end()
            found.append(("email", start, end))
    for m in _IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part[-3:]) <= 255 for part in m[0].split(".")):
            found.append(("ip", *m.span()))
    for kind, pattern, least, most in (("card", _CARD, 13, 19), ("phone", _PHONE, 9, 15)):
        for m in pattern.finditer(text):
            digits = re.sub("[^0-9]", "", m[0])
            if least <= len(digits) <= most and (kind == "phone" or luhn(digits)):
                found.append((kind, *m.span()))
    return found


@dataclass
class Nodes:
    """The numbers and pattern matches of some documents, in order, and the links between them."""

    doc: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    known: np.ndarray
    features: np.ndarray
    chain: np.ndarray
    skip: np.ndarray


def field_nodes(texts: dict[int, str], found: dict[int, list]) -> Nodes:
    """Nodes of the documents in which patterns found something."""
    rows, features, keys = [], [], []
    for i, spans in found.items():
        text = texts[i]
        taken = sorted((a, b) for _, a, b in spans)
        own = [(a, b, True) for a, b in taken]
        starts = [a for a, _ in taken]
        for m in _NUMBER.finditer(text):
            at = bisect_left(starts, m.end())
            if not at or taken[at - 1][1] <= m.start():
                own.append((*m.span(), False))
        for a, b, known in sorted(own):
            part = text[a:b]
            digits = re.sub("[^0-9]", "", part)
            if known or len(digits) >= SAME_DIGITS:
                rows.append((i, a, b, known))
                features.append((1.0, min(len(digits), 20) / 10, len(digits) >= 13, len(digits) / len(part), "." in part))
                keys.append(digits[-SAME_DIGITS:] if len(digits) >= SAME_DIGITS and "@" not in part else part)
    doc, starts, ends, known = (np.array(c, np.int64) for c in zip(*rows)) if rows else [np.zeros(0, np.int64)] * 4
    near = np.flatnonzero(np.diff(doc) == 0)
    numbers = np.unique(np.array(keys, object).astype(str), return_inverse=True)[1] if keys else doc
    order = np.lexsort((np.arange(len(doc)), numbers, doc))
    same = np.flatnonzero((np.diff(numbers[order]) == 0) & (np.diff(doc[order]) == 0))
    return Nodes(doc, starts, ends, known.astype(bool), np.array(features, float).reshape(-1, 5), np.column_stack([near, near + 1]),
                 np.column_stack([order[same], order[same + 1]]))


def marginals(nodes: Nodes, weights: np.ndarray) -> np.ndarray:
    """Log odds of every node after a fixed number of rounds of loopy sum-product message passing."""
    unary = np.where(nodes.known, 50.0, nodes.features @ weights[:-2])
    edges = np.concatenate([nodes.chain, nodes.skip]).astype(np.int64).reshape(-1, 2)
    pull = np.concatenate([np.full(len(nodes.chain), weights[-2]), np.full(len(nodes.skip), weights[-1])])
    source, target = np.concatenate([edges, edges[:, ::-1]]).T if len(edges) else np.zeros((2, 0), np.int64)
    pull, back = np.concatenate([pull, pull]), np.roll(np.arange(2 * len(edges)), len(edges))
    messages = np.zeros(2 * len(edges))
    for _ in range(ROUNDS):
        belief = unary + np.bincount(target, messages, minlength=len(unary))
        rest = belief[source] - messages[back]
        messages = np.logaddexp(0, rest + pull) - np.logaddexp(0, rest)
    return unary + np.bincount(target, messages, minlength=len(unary))


def _supported(nodes: Nodes) -> np.ndarray:
    """Which nodes are the same number as a pattern match of their document."""
    # Skip links join equal numbers one after the other, so each run of them is one number.
    group = np.arange(len(nodes.doc))
    for a, b in nodes.skip:
        group[b] = group[a]
    return np.isin(group, group[nodes.known])


def repeated_numbers(texts: dict[int, str], found: dict[int, list], weights: np.ndarray) -> dict[int, list]:
    """Spans of numbers that the field marks beside the patterns' own matches."""
    nodes = field_nodes(texts, found)
    out: dict[int, list] = {}
    for k in np.flatnonzero(~nodes.known & _supported(nodes) & (marginals(nodes, weights) > 0)):
        out.setdefault(int(nodes.doc[k]), []).append((REPEATED, int(nodes.starts[k]), int(nodes.ends[k])))
    return out


def fit_field(docs: DataFrame, text: str = "text") -> np.ndarray:
    """Fit the field's weights by pseudo-likelihood on numbers that the patterns mark in a bounded sample.

    Each node's label is predicted from its own features and the labels linked
    to it; the weights of the latter become the links' potentials.  The sample
    is chosen by a hash of the text, so reruns agree.
    """
    order = F.xxhash64("text")
    share = min(10 * TRAINING_DOCS / max(docs.count(), 1), 1)
    sample = (docs.select(column(text).alias("text")).where(F.pmod(order, F.lit(1 << 20)) < share * (1 << 20))
              .where(F.col("text").rlike(r"\+[0-9]|[0-9]{4}[ -]?[0-9]{4}")).orderBy(order, "text").limit(TRAINING_DOCS).collect())
    texts = {i: r["text"] for i, r in enumerate(sample)}
    found = {i: spans for i, t in texts.items() if (spans := pattern_spans(t))}
    nodes = field_nodes(texts, found)
    y = nodes.known.astype(float)
    linked = [np.bincount(np.concatenate([e[:, 0], e[:, 1]]).astype(np.int64), np.concatenate([y[e[:, 1]], y[e[:, 0]]]), minlength=len(y))
              for e in (nodes.chain, nodes.skip)]
    x = np.column_stack([nodes.features, *linked])
    weights = np.zeros(x.shape[1])
    for _ in range(25):  # Newton steps with a small ridge
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        hessian = (x * (p * (1 - p))[:, None]).T @ x + np.eye(len(weights))
        weights += np.linalg.solve(hessian, x.T @ (y - p) - weights)
    # Features say how a number looks, not whose it is: they may not outweigh the same number's match.
    return np.append(np.clip(weights[:-2], -1, 1), [max(weights[-2], 0), max(weights[-1], LEAST_PULL)])


def _replaced(text: str, spans: list[tuple[str, int, int]]) -> str:
    parts, done = [], 0
    for kind, start, end in sorted(spans, key=lambda s: (s[1], -s[2])):
        if start >= done:
            parts += [text[done:start], f"[{kind}]"]
        done = max(done, end)
    return "".join(parts) + text[done:]


def find_personal_data(docs: DataFrame, text: str = "text", redact: bool = False) -> DataFrame:
    """Add ``spans`` to every document: kind, start and end in code points, by kind and start.

    Kinds are those of the patterns and ``repeated`` for what the field adds;
    pattern matches always stay.  With ``redact`` the text has ``[kind]`` in
    their place.  Null texts stay null and, like empty ones, have no spans; rows
    stay as they are; an input column ``spans`` is replaced.
    """
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(fit_field(docs, text))
    kept = other_columns(docs, ["spans"])
    at = kept.index(text)
    rows = docs.select(*[column(c).alias(f"c{i}") for i, c in enumerate(kept)])

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in word_blocks(batch.column(at)):
                may = np.flatnonzero(block.totals(_MAY_MATCH[block.data]))
                texts = {int(i): block.data[block.offsets[i]:block.offsets[i + 1]].tobytes().decode("utf-8", "replace") for i in may}
                spans = {i: own for i, t in texts.items() if (own := pattern_spans(t))}
                for i, own in repeated_numbers(texts, spans, shared.value).items():
                    spans[i] = spans[i] + own
                n = len(block.offsets) - 1
                part = batch.slice(block.rows.start, n)
                columns = part.columns
                if redact and spans:
                    whole = columns[at].to_pylist()
                    for i, found in spans.items():
                        whole[i] = _replaced(whole[i], found)
                    columns[at] = pa.array(whole, columns[at].type)
                listed = [[dict(zip(("kind", "start", "end"), s)) for s in spans.get(i, [])] for i in range(n)]
                yield pa.RecordBatch.from_arrays([*columns, pa.array(listed, _SPANS)], [*part.schema.names, "spans"])

    schema = T.StructType([*rows.schema.fields]).add("spans", T.ArrayType(T.StructType.fromDDL("kind string, start long, end long")))
    return rows.mapInArrow(find, schema).toDF(*kept, "spans")


def span_report(found: DataFrame) -> DataFrame:
    """Counts by kind, a digest of the pattern matches and a listing of all spans."""
    listing = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    of_kind = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")
    return found.select("doc_id", *[of_kind(k).alias(f"n_{k}") for k in KINDS],
                        F.sha2(listing(F.filter("spans", lambda s: s["kind"] != REPEATED)), 256).alias("base_sha256"),
                        listing(F.col("spans")).alias("spans"))
