"""Benchmark decontamination: verbatim passages of evaluation items found in training text.

Every slice of the training text becomes a word-level suffix array, and the windows of the
evaluation items are looked up in it by binary search. A window is ``WINDOW_WORDS`` successive
words of an item; a shorter item is one window. The suffix array leaves out only suffixes that
cannot begin with a window: those in stretches of item words shorter than the shortest window.

The evaluation items are the fixed side. They travel to the tasks in blocks of at most
``BLOCK_WORDS`` words, and each block takes one pass over the training text.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import cached_property, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mirrorfolio.llm.words import CodeIndex, Words, byte_texts, slices

WINDOW_WORDS = 10
BLOCK_WORDS = 2_000_000
PLAIN_STEPS = 32


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes of an array of small non-negative numbers, in order."""
    order = np.argsort(text, kind="stable")
    rank = np.zeros(len(text), np.int64)
    step = 0
    while len(text):
        key = text.astype(np.int64) if step == 0 else rank * (len(text) + 1) + np.r_[rank[step:] + 1, np.zeros(min(step, len(text)), np.int64)][: len(text)]
        order = np.argsort(key, kind="stable")
        rank[order] = np.cumsum(np.r_[0, np.diff(key[order]) != 0])
        if rank[order[-1]] == len(text) - 1:
            break
        step = max(1, 2 * step)
    return order


class Numbers:
    """An array of numbers from 0 whose stretches can be compared in constant time.

    Two stretches are taken as equal if their polynomials agree modulo two primes, computed from
    prefix sums on first use.
    """

    PRIMES = ((2_147_483_647, 1_103_515_245), (2_147_483_629, 69_621))  # with the point of evaluation

    def __init__(self, values: np.ndarray):
        self.values = values

    def __len__(self) -> int:
        return len(self.values)

    @cached_property
    def _sums(self) -> list[tuple[np.ndarray, np.ndarray]]:
        """Per prime, the powers of the point and the prefix sums of the polynomial."""
        out = []
        for prime, point in self.PRIMES:
            powers = np.ones(1, np.int64)
            while len(powers) <= len(self.values):
                powers = np.r_[powers, powers * (powers[-1] * point % prime) % prime]
            terms = (self.values + 1) * powers[: len(self.values)] % prime
            out.append((powers, np.r_[0, np.cumsum(terms) % prime]))
        return out

    def same(self, at: np.ndarray, other: Numbers, at_other: np.ndarray, size: np.ndarray) -> np.ndarray:
        """Whether the stretches of ``size`` numbers from ``at`` here and ``at_other`` there are equal, pairwise."""
        equal = np.ones(len(at), bool)
        for (prime, _), (powers, sums), (far_powers, far_sums) in zip(self.PRIMES, self._sums, other._sums):
            here, there = (sums[at + size] - sums[at]) % prime, (far_sums[at_other + size] - far_sums[at_other]) % prime
            equal &= here * far_powers[at_other] % prime == there * powers[at] % prime
        return equal


def common(a: Numbers, at_a: np.ndarray, b: Numbers, at_b: np.ndarray, most: np.ndarray) -> np.ndarray:
    """Length of the common beginning of a[at_a:] and b[at_b:], at most ``most``, pairwise.

    The first ``PLAIN_STEPS`` numbers are compared one by one, what is longer by bisection.
    """
    size = np.zeros(len(at_a), np.int64)
    most = np.minimum(np.minimum(len(a) - at_a, len(b) - at_b), most)
    open_ = np.flatnonzero(most > 0)
    for step in range(PLAIN_STEPS):
        open_ = open_[a.values[at_a[open_] + step] == b.values[at_b[open_] + step]]
        size[open_] += 1
        open_ = open_[most[open_] > step + 1]
        if not len(open_):
            return size
    low, high, at_a, at_b = size[open_], most[open_], at_a[open_], at_b[open_]
    while (low < high).any():
        middle = (low + high + 1) // 2
        equal = a.same(at_a, b, at_b, middle)
        low, high = np.where(equal, middle, low), np.where(equal, high, middle - 1)
    size[open_] = low
    return size


def find(text: Numbers, order: np.ndarray, other: Numbers, at: np.ndarray, most: np.ndarray, after: bool) -> np.ndarray:
    """Binary search of ``other[at:at + most]`` among the sorted suffixes of ``text``.

    Returns the place of the first suffix that is not smaller, or with ``after`` of the first
    that is larger and does not begin with it.
    """
    low, high = np.zeros(len(at), np.int64), np.full(len(at), len(order), np.int64)
    most = np.minimum(most, len(other) - at)
    while (open_ := np.flatnonzero(low < high)).size:
        middle = (low[open_] + high[open_]) // 2
        start, query, size = order[middle], at[open_], most[open_]
        same = common(text, start, other, query, size)
        ended = start + same >= len(text)
        left = np.where(ended, -1, text.values[np.minimum(start + same, len(text) - 1)])
        right = other.values[np.minimum(query + same, len(other) - 1)]
        smaller = np.where(same == size, after, left < right)
        low[open_] = np.where(smaller, middle + 1, low[open_])
        high[open_] = np.where(smaller, high[open_], middle)
    return low


class ItemWindows:
    """The distinct windows of some evaluation items, ready to be looked up.

    ``text`` holds the items' words as numbers from 1, with a 0 after each item.
    """

    def __init__(self, items: list[tuple[str | None, bytes | None]], window: int = WINDOW_WORDS):
        words = Words([text for _, text in items])
        counts = np.diff(words.first)
        known, numbers = np.unique(words.codes, return_inverse=True)
        self.known = CodeIndex(known)
        owner = np.repeat(np.arange(len(items)), counts)
        text = np.zeros(len(numbers) + len(items), np.int64)
        place = np.arange(len(numbers)) + owner
        text[place] = numbers + 1
        sizes = np.minimum(counts, window)[owner]
        left = words.first[1:][owner] - np.arange(len(numbers))
        starts = np.flatnonzero(left >= sizes)
        starts, owner, sizes = place[starts], owner[starts], sizes[starts]
        keys: dict[bytes, int] = {}
        group = np.array([keys.setdefault(text[s : s + n].tobytes(), len(keys)) for s, n in zip(starts, sizes)], np.int64)
        first = np.unique(group, return_index=True)[1]
        self.at, self.size = starts[first], sizes[first]
        ids = [item for item, _ in items]
        self.items: list[set[str]] = [set() for _ in keys]
        for g, o in zip(group, owner):
            if ids[o] is not None:
                self.items[g].add(ids[o])
        self.order, self.text = suffix_array(text), Numbers(text)

    def numbers(self, codes: np.ndarray) -> np.ndarray:
        """The words' numbers in ``text``, 0 for words of no item."""
        out = np.zeros(len(codes), np.int64)
        at, place = self.known.places(codes)
        out[at] = place + 1
        return out

    def matches(self, texts: list[bytes | None]) -> Iterator[tuple[int, np.ndarray, set[str], int, int]]:
        """Per text: number of words, positions of hit words, ids of the items found, and the
        length and position of the longest verbatim match with any item."""
        words = Words(texts)
        counts = np.diff(words.first)
        hits = [np.zeros(0, np.int64)] * len(texts)
        found: list[set[str]] = [set() for _ in texts]
        longest, longest_at = np.zeros(len(texts), np.int64), np.full(len(texts), -1)
        if len(self.at) and len(words.codes):
            numbers = self.numbers(words.codes)
            owner = np.repeat(np.arange(len(texts)), counts)
            breaks = np.flatnonzero(np.r_[True, (numbers[1:] == 0) | (numbers[:-1] == 0) | (owner[1:] != owner[:-1])])
            runs = np.diff(np.r_[breaks, len(numbers)])
            kept = np.flatnonzero((runs >= self.size.min()) & (numbers[breaks] > 0))
            places = np.concatenate([np.r_[breaks[k] : breaks[k] + runs[k], -1] for k in kept] or [np.zeros(0, np.int64)])
            text = Numbers(np.where(places >= 0, numbers[places], 0) if len(places) else places)
            order = suffix_array(text.values)
            low = find(text, order, self.text, self.at, self.size, False)
            high = find(text, order, self.text, self.at, self.size, True)
            times = high - low
            window = np.repeat(np.arange(len(self.at)), times)
            at = order[np.repeat(low - np.r_[0, np.cumsum(times)[:-1]], times) + np.arange(len(window))]
            start = places[at]
            cover = np.zeros(len(numbers) + 1, np.int64)
            np.add.at(cover, start, 1)
            np.add.at(cover, start + self.size[window], -1)
            hit = np.flatnonzero(np.cumsum(cover[:-1]) > 0)
            for k, part in zip(*_split(owner[hit], hit)):
                hits[k] = part - words.first[k]
            pairs = np.unique(owner[start] * len(self.at) + window)
            for pair in pairs:
                found[pair // len(self.at)] |= self.items[pair % len(self.at)]
            at = np.unique(at)
            most = np.full(len(at), len(self.text))
            near = find(self.text, self.order, text, at, most, False)
            size = np.maximum(*(common(text, at, self.text, self.order[np.clip(near + d, 0, len(self.order) - 1)], self._left(text, at)) for d in (-1, 0)))
            best = np.lexsort((places[at], -size, owner[places[at]]))
            who, first = np.unique(owner[places[at]][best], return_index=True)
            longest[who], longest_at[who] = size[best][first], places[at][best][first] - words.first[who]
        return zip(counts.tolist(), hits, found, longest.tolist(), longest_at.tolist())

    @staticmethod
    def _left(text: Numbers, at: np.ndarray) -> np.ndarray:
        """Words from each position to the end of its stretch."""
        ends = np.flatnonzero(text.values == 0)
        return ends[np.searchsorted(ends, at)] - at


def _split(owner: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    who, first = np.unique(owner, return_index=True)
    return who, np.split(values, first[1:])


def item_blocks(benchmark: DataFrame, window: int, block_words: int) -> Iterator[ItemWindows]:
    """The items (item_id, text) in blocks of about ``block_words`` words."""
    held, size = [], 0
    for row in benchmark.select(F.col("item_id").cast("string"), F.col("text").cast("binary")).toLocalIterator():
        held.append((row[0], bytes(row[1]) if row[1] is not None else None))
        size += len(row[1] or b"") // 5 + 1
        if size >= block_words:
            yield ItemWindows(held, window)
            held, size = [], 0
    yield ItemWindows(held, window)


def contamination(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS, block_words: int = BLOCK_WORDS) -> DataFrame:
    """Per row of ``docs`` (doc_id, text), what it shares with the items of ``benchmark``.

    Returns doc_id; n_words; n_hit, the words inside occurrences of item windows; n_items and
    items_sha256, the number and the digest of the ids of items with occurring windows, sorted as
    strings; contaminated, whether any word is hit; longest and longest_at, the length in words
    and the word position of the longest verbatim match (0 and -1 if there is none).

    Null and wordless texts have no words and are clean. An item without words has no window; a
    null item_id marks words but is not listed. Repeated rows are judged each. With more than one
    block of items, rows are merged on doc_id and text. Other columns are ignored.
    """
    sc = docs.sparkSession.sparkContext
    docs = docs.select("doc_id", "text")
    blocks = [sc.broadcast(block) for block in item_blocks(benchmark, window, block_words)]

    def judge(block):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                texts = byte_texts(batch.column("text"))
                for start, end in slices(texts):
                    rows = list(block.value.matches(texts[start:end]))
                    columns = list(zip(*rows))
                    ids = [sorted(found) for found in columns[2]]
                    result = [batch.column("doc_id")[start:end].cast(pa.int64()), pa.array(columns[0], pa.int64())]
                    if len(blocks) == 1:
                        result += [pa.array([len(h) for h in columns[1]], pa.int64()), *_listed(ids)]
                        names = ["doc_id", "n_words", "n_hit", "n_items", "items_sha256"]
                    else:
                        keys = [hashlib.sha256(t or b"").hexdigest() for t in texts[start:end]]
                        result += [pa.array(keys), pa.array([h.tolist() for h in columns[1]], pa.list_(pa.int64())), pa.array(ids, pa.list_(pa.string()))]
                        names = ["doc_id", "n_words", "text_key", "hits", "items"]
                    yield pa.RecordBatch.from_arrays([*result, pa.array(columns[3], pa.int64()), pa.array(columns[4], pa.int64())], names=[*names, "longest", "longest_at"])

        return run

    if len(blocks) == 1:
        out = docs.mapInArrow(judge(blocks[0]), "doc_id long, n_words long, n_hit long, n_items long, items_sha256 string, longest long, longest_at long")
    else:
        schema = "doc_id long, n_words long, text_key string, hits array<long>, items array<string>, longest long, longest_at long"
        parts = reduce(DataFrame.union, [docs.mapInArrow(judge(block), schema).withColumn("part", F.lit(k)) for k, block in enumerate(blocks)])
        merged = parts.groupBy("doc_id", "text_key").agg(
            F.first("n_words").alias("n_words"),
            F.array_distinct(F.flatten(F.collect_list("hits"))).alias("hits"),
            F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items"),
            F.max(F.struct("longest", (-F.col("longest_at")).alias("at"))).alias("best"),
            F.count_if(F.col("part") == 0).alias("times"),
        )
        out = merged.select(
            "doc_id", "n_words", F.size("hits").cast("long").alias("n_hit"), F.size("items").cast("long").alias("n_items"),
            F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"), F.col("best.longest").alias("longest"), (-F.col("best.at")).alias("longest_at"),
            F.explode(F.sequence(F.lit(1), F.col("times"))).alias("time"),
        ).drop("time")
    return out.select("doc_id", "n_words", "n_hit", "n_items", "items_sha256", (F.col("n_hit") > 0).alias("contaminated"), "longest", "longest_at")


def _listed(ids: list[list[str]]) -> list[pa.Array]:
    return [pa.array([len(x) for x in ids], pa.int64()), pa.array([hashlib.sha256(",".join(x).encode()).hexdigest() for x in ids])]


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS, block_words: int = BLOCK_WORDS) -> DataFrame:
    """The rows of ``docs`` without any verbatim window of ``benchmark``, with all their columns.

    One pass over the text for each block of items; nothing is shuffled.
    """
    sc = docs.sparkSession.sparkContext

    def keep(block):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                texts = byte_texts(batch.column("text"))
                clean = [len(row[1]) == 0 for start, end in slices(texts) for row in block.value.matches(texts[start:end])]
                yield batch.filter(pa.array(clean, pa.bool_()))

        return run

    for block in item_blocks(benchmark, window, block_words):
        docs = docs.mapInArrow(keep(sc.broadcast(block)), docs.schema)
    return docs
