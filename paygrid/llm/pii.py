"""Finding personal data: exact patterns, and a character tagger for what they miss.

The patterns find e-mail and IP addresses, card numbers that pass the Luhn
test and international phone numbers. A bidirectional LSTM with CRF
transitions is trained on labelled spans and reads every character of every
text in overlapping windows. Each character takes its label from the window
in whose middle it lies, so spans are whole across windows. Spans of the
tagger are added where no pattern matched.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .tables import texts
from .tagger import Tagger, classes
from .words import chunks

KINDS = ("email", "ip", "card", "phone")
# What may stand before the @ of an e-mail address, and what follows it.
NAME_CHARS = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
DOMAIN = re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
# Each pattern reads a run of digits once: none can match from within a run that it fails on.
PATTERNS = {
    "ip": re.compile(r"(?<![0-9])[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)"),
    "card": re.compile(r"[0-9]([\x20-]?[0-9])+"),
    "phone": re.compile(r"\+[0-9][\x20().0-9-]+[0-9]"),
}
WINDOW, OVERLAP = 256, 32
LEAST_CHARS = 7
MOST_TEXTS = 500

Span = tuple[int, int, int]  # number of the kind, start, end (exclusive), in code points


def luhn(digits: str) -> bool:
    """Whether a card number's check digit is right."""
    doubled = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 * (d > 9) for d in doubled)) % 10 == 0


def _valid(kind: str, found: str) -> bool:
    if kind == "ip":
        parts = [part.lstrip("0") for part in found.split(".")]
        return all(len(part) <= 3 and int(part or 0) <= 255 for part in parts)
    digits = re.sub("[^0-9]", "", found)
    if kind == "card":
        return 16 <= len(digits) <= 19 and luhn(digits)
    return 8 <= len(digits) <= 15


def emails(text: str) -> Iterator[tuple[int, int]]:
    """Leftmost addresses: the name characters right before an @, and the domain behind it.

    Every character is looked at once or twice, whatever the text.
    """
    at, free = text.find("@"), 0
    while at >= 0:
        start = free + len(text[free:at].rstrip(NAME_CHARS))
        found = DOMAIN.match(text, at + 1) if start < at else None
        free = at + 1
        if found:
            yield start, found.end()
            free = found.end()
        at = text.find("@", free)


def base_spans(text: str) -> list[Span]:
    """Leftmost matches of each pattern that hold up, by kind and place."""
    out = [(0, *span) for span in emails(text)]
    for number, kind in enumerate(KINDS[1:], 1):
        if kind != "phone" or "+" in text:
            out += [(number, *m.span()) for m in PATTERNS[kind].finditer(text) if _valid(kind, m[0])]
    return out


def training_windows(labelled: list[tuple[str, list[Span]]], width: int = 96,
                     seed: int = 1) -> tuple[np.ndarray, np.ndarray]:
    """Windows of character classes and labels around spans and at random places.

    Phone numbers are also shown without their leading plus, as people write
    them, which the patterns don't know.
    """
    draw, codes, tags = np.random.default_rng(seed), [], []

    def add(text: str, spans: list[Span], at: int) -> None:
        label = np.zeros(len(text), np.uint8)
        for kind, start, end in spans:
            label[start:end] = kind + 1
        at = max(0, min(at, len(text) - width))
        x, y = classes(text)[at:at + width], label[at:at + width]
        codes.append(np.pad(x, (0, width - len(x)), constant_values=4))
        tags.append(np.pad(y, (0, width - len(y))))

    for text, spans in labelled:
        for at in draw.integers(0, max(1, len(text) - width), 2).tolist():
            add(text, spans, at)
        for kind, start, end in spans[:20]:
            add(text, spans, start - int(draw.integers(10, width - 30)))
            if kind == KINDS.index("phone"):
                before, after = text[max(0, start - 40):start], text[start + 1:end + 60]
                shown = before + after
                add(shown, [(kind, len(before), len(before) + end - start - 1)], 0)
    return np.array(codes), np.array(tags)


def fit(docs: DataFrame, most: int = MOST_TEXTS) -> Tagger | None:
    """Train on up to ``most`` texts that may hold spans and as many of any kind.

    Texts are drawn by hash and labelled by the patterns. None when no text
    has a span.
    """
    rows = texts(docs)
    likely = rows.filter(F.col("text").contains("@") | F.col("text").rlike("[0-9]{3}"))
    drawn = {r[0] for some in (likely, rows) for r in
             some.select("doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(most).collect()}
    found = rows.filter(F.col("doc_id").isin(list(drawn))).orderBy("doc_id").collect()
    labelled = [(r["text"], base_spans(r["text"])) for r in found]
    if not any(spans for _, spans in labelled):
        return None
    return Tagger.fit(*training_windows(labelled), kinds=len(KINDS) + 1)


def tagged_spans(some: list[str], tagger: Tagger) -> list[list[Span]]:
    """Spans of the tagger in each text: runs of one label of at least seven characters."""
    stride, half = WINDOW - OVERLAP, OVERLAP // 2
    # One blank stretch between texts keeps them apart; then all are cut alike.
    gap = np.full(OVERLAP, 4, np.uint8)
    parts, starts, at = [gap], [], OVERLAP
    for text in some:
        starts.append(at)
        parts += [classes(text), gap]
        at += len(text) + OVERLAP
    count = max(1, -(-(at - OVERLAP) // stride))
    data = np.pad(np.concatenate(parts), (0, count * stride + OVERLAP - at), constant_values=4) \
        if count * stride + OVERLAP > at else np.concatenate(parts)
    windows = np.lib.stride_tricks.sliding_window_view(data, WINDOW)[::stride][:count]
    tags = tagger.decode(np.ascontiguousarray(windows.T))
    labels = np.zeros(len(data) + WINDOW, np.uint8)
    labels[half:half + count * stride] = tags[half:half + stride].T.ravel()
    edges = np.flatnonzero(np.diff(labels)) + 1
    out: list[list[Span]] = [[] for _ in some]
    owner = np.searchsorted(starts, edges, "right") - 1
    for start, end, text in zip(edges.tolist(), edges[1:].tolist(), owner.tolist()):
        kind = int(labels[start])
        if kind and text >= 0:
            first, last = start - starts[text], min(end - starts[text], len(some[text]))
            if last - first >= LEAST_CHARS:
                out[text].append((kind - 1, first, last))
    return out


def apart(new: list[Span], known: list[Span], length: int) -> list[Span]:
    """The new spans that overlap no known one, in a text of so many characters."""
    if not new or not known:
        return new
    edges = np.zeros(length + 1, np.int64)
    np.add.at(edges, [s[1] for s in known], 1)
    np.add.at(edges, [s[2] for s in known], -1)
    taken = np.concatenate([[0], np.cumsum(np.cumsum(edges) > 0)])
    return [s for s in new if taken[s[1]] == taken[s[2]]]


def find(docs: DataFrame, tagger: Tagger | None) -> DataFrame:
    """``doc_id``, ``base`` and ``added``: arrays of ``kind, start, end`` by kind and place.

    Places count code points; ``end`` is exclusive. Null and empty texts have
    no spans. Added spans overlap no base span.
    """
    sent = docs.sparkSession.sparkContext.broadcast(tagger)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            body, ids = batch["text"].tolist(), batch["doc_id"].to_numpy()
            for start, end in chunks(body, 1_000_000):
                some = body[start:end]
                base = [base_spans(t) for t in some]
                more = tagged_spans(some, sent.value) if sent.value else [[] for _ in some]
                more = [apart(new, known, len(text)) for new, known, text in zip(more, base, some)]
                yield pd.DataFrame({"doc_id": ids[start:end]} | {
                    name: [[{"kind": KINDS[k], "start": a, "end": b} for k, a, b in sorted(s)] for s in spans]
                    for name, spans in (("base", base), ("added", more))})

    spans = "array<struct<kind:string,start:long,end:long>>"
    return texts(docs).mapInPandas(run, f"doc_id long, base {spans}, added {spans}")
