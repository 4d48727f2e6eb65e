"""Hard negatives for contrastive training: rows of another label that score almost like a positive.

Scores are shuffled by anchor and sorted by (anchor, descending score, id), so each anchor arrives as
a stream. A positive opens a window at its own score; the negatives that follow belong to every
window still open, until the score falls below the window's share of the positive's. The stream
holds a few open windows and never a whole anchor.

Anchors are compared with all rows in blocks of bounded size. A first comparison finds each
anchor's positives; with their scores known, the second one sends only those negatives of each
block that a window could take. What reaches the sort is a few rows for each anchor and block,
however many rows score alike.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mirrorfolio.llm.vectors import SCALE, exact_products, integer_vectors, matrix
from mirrorfolio.session import materialize

POSITIVES = 5
NEGATIVES = 5
LEAST_PERCENT = 80
BLOCK_ROWS = 8192
CHUNK_ANCHORS = 256

BLOCK = ["width", "row_block", "anchor_block"]
PAIR = "anchor_id long, vec_id long, score long"
FOUND = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"


def _highest(scores: np.ndarray, ids: np.ndarray, among: np.ndarray, count: int) -> np.ndarray:
    """Positions of the ``count`` highest scores ``among`` some rows, ties to the smaller id."""
    if len(among) > count:
        own = scores[among]
        among = among[own >= np.partition(own, -count)[-count]]
    return among[np.lexsort((ids[among], -scores[among]))[:count]]


def _in_blocks(choose: Callable) -> Callable:
    """Function for cogrouped applyInArrow: for each anchor the rows of a block that ``choose`` takes."""

    def run(anchors: pa.Table, rows: pa.Table) -> pa.Table:
        found = []
        if len(anchors) and len(rows):
            width = anchors.column("width")[0].as_py()
            ids, labels, points = rows.column("vec_id").to_numpy(), rows.column("label").to_numpy(), matrix(rows.column("x"), width)
            asked, own = anchors.column("vec_id").to_numpy(), anchors.column("label").to_numpy()
            for start in range(0, len(anchors), CHUNK_ANCHORS):
                part = anchors.slice(start, CHUNK_ANCHORS)
                tops = part.column("tops").to_pylist()
                for n, scores in enumerate(exact_products(matrix(part.column("x"), width), points.T)):
                    at = start + n
                    taken = choose(scores, ids, labels == own[at], asked[at], tops[n])
                    found.append((np.full(len(taken), asked[at]), ids[taken], scores[taken]))
        columns = [np.concatenate(x) for x in zip(*found)] or [np.zeros(0, np.int64)] * 3
        return pa.table(dict(zip(("anchor_id", "vec_id", "score"), columns)))

    return run


def _positives(count: int) -> Callable:
    def choose(scores, ids, same_label, anchor, tops):
        return _highest(scores, ids, np.flatnonzero(same_label & (ids != anchor)), count)

    return choose


def _negatives(count: int, least_percent: int) -> Callable:
    def choose(scores, ids, same_label, anchor, tops):
        near = np.flatnonzero(~same_label & (scores <= max(tops)) & (100 * scores >= least_percent * min(tops)))
        if not len(near):
            return near
        near = near[np.lexsort((ids[near], -scores[near]))]
        taken = set()
        for top in tops:
            first = np.searchsorted(-scores[near], -top)
            taken.update(at for at in near[first : first + count] if 100 * scores[at] >= least_percent * top)
        return np.array(sorted(taken), np.int64)

    return choose


def _windows(count: int, least_percent: int) -> Callable:
    """Function for mapInArrow: a sorted stream of scores to the negatives of each positive."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        anchor, windows = None, []
        for batch in batches:
            out = []
            for at, fallen, negative, row in zip(*(batch.column(c).to_pylist() for c in ("anchor_id", "fallen", "negative", "vec_id"))):
                if at != anchor:
                    anchor, windows = at, []
                if not negative:
                    windows.append([row, -fallen, 0])
                    continue
                windows = [w for w in windows if w[2] < count and -100 * fallen >= least_percent * w[1]]
                for window in windows:
                    window[2] += 1
                    out.append((anchor, window[0], window[2], row, window[1], -fallen))
            columns = list(zip(*out)) or [[]] * 6
            kinds = [pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)],
                                             names=[c.split()[0] for c in FOUND.split(", ")])

    return run


def hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = POSITIVES, negatives: int = NEGATIVES,
                   least_percent: int = LEAST_PERCENT, scale: int = SCALE, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Hard negatives among ``vectors`` (vec_id, embedding, label) for the rows where ``is_anchor`` holds.

    A score is the inner product of two vectors whose components are scaled by ``scale`` and rounded
    down to whole numbers. An anchor's positives are the ``positives`` other rows of its label with the
    highest scores. For each, the ``negatives`` highest rows of other labels are returned that score at
    most as high as the positive and at least ``least_percent`` % of it; ties go to the smaller
    vec_id. Returns anchor_id, positive_id, rank (from 1), negative_id and both scores.

    Rows without vec_id or label, and vectors that are null or hold null or non-finite components, take
    no part. Rows that repeat a vec_id count once, with the smallest label and vector. Only vectors
    of equal length are compared. Other columns are ignored.
    """
    sound = integer_vectors(vectors, F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("long").alias("label"),
                            is_anchor.alias("is_anchor"), scale=scale).where("vec_id is not null and label is not null")
    rows = materialize(
        sound.groupBy("vec_id").agg(F.min(F.struct("label", "x", "is_anchor")).alias("row")).select("vec_id", "row.*", F.size("row.x").alias("width"))
    )
    sizes = rows.agg(F.count("*"), F.count_if("is_anchor")).first()
    row_blocks, anchor_blocks = (max(1, ceil(n / block_rows)) for n in sizes)

    def part(blocks: int) -> Column:
        return F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int")

    def every(blocks: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))

    compared = rows.select("vec_id", "label", "x", "width", part(row_blocks).alias("row_block"), every(anchor_blocks).alias("anchor_block")).groupBy(BLOCK)
    anchors = rows.where("is_anchor")

    def compare(anchors: DataFrame, tops: Column, choose: Callable) -> DataFrame:
        asked = anchors.select("vec_id", "label", "x", "width", tops.alias("tops"), part(anchor_blocks).alias("anchor_block"), every(row_blocks).alias("row_block"))
        return asked.groupBy(BLOCK).cogroup(compared).applyInArrow(_in_blocks(choose), PAIR)

    highest = Window.partitionBy("anchor_id").orderBy(F.desc("score"), "vec_id")
    near = compare(anchors, F.lit(None).cast("array<long>"), _positives(positives))
    chosen = materialize(near.withColumn("place", F.row_number().over(highest)).where(F.col("place") <= positives).drop("place"))
    tops = chosen.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_list("score").alias("tops"))
    others = compare(materialize(anchors.join(tops, "vec_id")), F.col("tops"), _negatives(negatives, least_percent))
    # At equal scores positives come first, since their windows take negatives of the same score.
    key = ["anchor_id", "fallen", "negative", "vec_id"]
    scored = chosen.withColumn("negative", F.lit(False)).union(others.withColumn("negative", F.lit(True)))
    stream = scored.select("anchor_id", (-F.col("score")).alias("fallen"), "negative", "vec_id").repartition("anchor_id").sortWithinPartitions(*key)
    return stream.mapInArrow(_windows(negatives, least_percent), FOUND)
