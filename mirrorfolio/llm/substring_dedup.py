"""Passages that earlier documents hold already, found by relative Lempel-Ziv parsing.

A document is written as copies out of the reference text, which is all documents with a smaller
doc_id. From left to right, each factor is the stretch that can be copied from one earlier
document; where a factor ends, the windows of words across its end are looked up as well, since
another document may hold them. Factors of at least ``window`` words are duplicate spans.

The reference is indexed by its windows of ``window`` successive words, in blocks by their codes:
each window lies in one block, with the first document that holds it, and a document asks every
block that can hold one of its windows. Only text that may repeat at all is indexed: every window is represented
by its least run of ``ANCHOR_WORDS`` words (its anchor), equal windows have equal anchors, and an
anchor that a single document holds rules its windows out. About one word in five starts an anchor.

All steps over several documents are aggregations and joins by code, which combine or split a
passage that very many documents share.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mirrorfolio.llm.words import UNSPACED, Words, byte_texts, slices
from mirrorfolio.session import materialize, short_stage

WINDOW_WORDS = 13
ANCHOR_WORDS = 6
BASE = 0x9E3779B97F4A7C15


def _runs(codes: np.ndarray, width: int) -> np.ndarray:
    """Codes of all runs of ``width`` successive words: a polynomial in their codes, put together from halves."""
    if len(codes) < width:
        return codes[:0]
    if width == 1:
        return codes
    size = width // 2
    half = _runs(codes, size)
    runs = half[: len(half) - size] * np.uint64(pow(BASE, size, 1 << 64)) + half[size:]
    return runs if width % 2 == 0 else runs[:-1] * np.uint64(BASE) + codes[width - 1 :]


def _least(values: np.ndarray, width: int) -> np.ndarray:
    """The least of every ``width`` successive values."""
    span = 1
    while 2 * span <= width:
        values, span = np.minimum(values[:-span], values[span:]), 2 * span
    return np.minimum(values[: len(values) - (width - span)], values[width - span :])


def _anchors(codes: np.ndarray, window: int, anchor: int) -> np.ndarray:
    """The anchor of each window of a text; none if the text is shorter than a window."""
    return _least(_runs(codes, anchor), window - anchor + 1) if len(codes) >= window else codes[:0]


def _texts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, list[bytes | None], Words]]:
    for batch in batches:
        texts = byte_texts(batch.column("text"))
        for start, end in slices(texts):
            yield batch.slice(start, end - start), texts[start:end], Words(texts[start:end], UNSPACED)


def _pairs(ids: pa.Array, lists: list[np.ndarray], name: str) -> pa.RecordBatch:
    """One row for each code of each document."""
    repeated = ids.cast(pa.int64()).take(pa.array(np.repeat(np.arange(len(lists)), [len(x) for x in lists])))
    codes = np.concatenate([*lists, np.zeros(0, np.uint64)]).view(np.int64)
    return pa.RecordBatch.from_arrays([repeated, pa.array(codes)], names=["doc_id", name])


def _anchors_of(window: int, anchor: int) -> Callable:
    """Function for mapInArrow: the distinct anchors of each document."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, _, words in _texts(batches):
            ends = zip(words.first[:-1], words.first[1:])
            yield _pairs(rows.column("doc_id"), [np.unique(_anchors(words.codes[a:b], window, anchor)) for a, b in ends], "anchor")

    return run


def _windows_of(window: int, anchor: int) -> Callable:
    """Function for mapInArrow: the distinct windows of each document that have one of its ``anchors``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, _, words in _texts(batches):
            found = []
            for a, b, wanted in zip(words.first[:-1], words.first[1:], rows.column("anchors")):
                shared = np.isin(_anchors(words.codes[a:b], window, anchor), wanted.values.to_numpy().view(np.uint64))
                found.append(np.unique(_runs(words.codes[a:b], window)[shared]))
            yield _pairs(rows.column("doc_id"), found, "code")

    return run


def factors(codes: np.ndarray, known: np.ndarray, sources: np.ndarray, window: int) -> list[tuple[int, int, int]]:
    """Greedy parse of a text given by its window codes: (start, end, source) of each copied factor.

    ``known`` holds the codes of windows found in the reference, and ``sources`` the first document of
    each. A factor goes on while its source does; one that starts inside the factor before it comes
    from the check across that factor's end.
    """
    if not len(known) or not len(codes):
        return []
    order = np.argsort(known)
    known, sources = known[order], sources[order]
    place = np.minimum(np.searchsorted(known, codes), len(known) - 1)
    held = known[place] == codes
    source = sources[place]
    goes_on = np.r_[False, held[1:] & held[:-1] & (source[1:] == source[:-1])]
    starts = np.flatnonzero(held & ~goes_on)
    ends = np.flatnonzero(held & ~np.r_[goes_on[1:], False])
    return [(int(a), int(b) + window, int(s)) for a, b, s in zip(starts, ends, source[starts])]


SPANS = "array<struct<start:int,end:int,source:bigint>>"


def _parse(window: int) -> Callable:
    """Function for mapInArrow: text and windows found elsewhere to spans and what is left."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts, words in _texts(batches):
            counts, removed, spans, left = np.diff(words.first), [], [], []
            for n, (text, found) in enumerate(zip(texts, rows.column("found"))):
                parsed = []
                if found.is_valid:
                    codes = _runs(words.codes[words.first[n] : words.first[n + 1]], window)
                    known, sources = (found.values.field(name).to_numpy() for name in ("code", "source"))
                    parsed = factors(codes, known.view(np.uint64), sources, window)
                kept, at, whole = [], 0, (text or b"").split()  # splits at the bytes that end a word here
                for start, end, _ in parsed:
                    kept += whole[at:start]
                    at = max(at, end)
                kept += whole[at:]
                removed.append(len(whole) - len(kept))
                spans.append([{"start": a, "end": b, "source": s} for a, b, s in parsed])
                left.append(b" ".join(kept))
            span = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("source", pa.int64())]))
            yield pa.RecordBatch.from_arrays(
                [rows.column("doc_id"), pa.array(counts, pa.int64()), pa.array(removed, pa.int64()), pa.array(spans, span),
                 pa.array(left, pa.binary()).cast(pa.string()), pa.array([hashlib.sha256(x).hexdigest() for x in left])],
                names=["doc_id", "n_words", "n_removed", "spans", "kept_text", "kept_sha256"],
            )

    return run


def repeated_passages(docs: DataFrame, window: int = WINDOW_WORDS, anchor: int = ANCHOR_WORDS) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): what earlier documents hold already, and what is left.

    Words stand between white space (ASCII) and are compared as they are. Returns doc_id; n_words;
    n_removed, the words covered by any ``window`` successive words that also occur in a document with a
    smaller doc_id; spans, the copied factors as word positions (end exclusive) with the document they
    come from; kept_text, the other words joined by one space, and its SHA-256 in hex.

    The input text alone decides: a removed passage still counts as earlier text. Texts shorter
    than ``window`` words stay whole, and null texts have no words. Rows that repeat a doc_id are no
    earlier text for each other. Rows without doc_id stay whole. Other columns are ignored.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    known = docs.where("doc_id is not null")
    with short_stage(known.mapInArrow(_anchors_of(window, anchor), "doc_id long, anchor long")) as pairs:
        shared = pairs.groupBy("anchor").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).where("first < last")
        asked = pairs.join(shared, "anchor", "left_semi").groupBy("doc_id").agg(F.collect_list("anchor").alias("anchors"))
        windows = materialize(known.join(asked, "doc_id").mapInArrow(_windows_of(window, anchor), "doc_id long, code long"))
    index = windows.groupBy("code").agg(F.min("doc_id").alias("source"))
    found = windows.join(index, "code").where("source < doc_id").groupBy("doc_id").agg(F.collect_set(F.struct("code", "source")).alias("found"))
    return docs.join(found, "doc_id", "left").mapInArrow(
        _parse(window), f"doc_id long, n_words long, n_removed long, spans {SPANS}, kept_text string, kept_sha256 string"
    )
