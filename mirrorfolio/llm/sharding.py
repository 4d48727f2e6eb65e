"""A uniform shuffle of rows into shards of exactly equal row counts.

Rows lie in buckets by a hash. How many rows each bucket sends to each cell (a part of a shard) is
drawn beforehand from the multivariate hypergeometric distribution, which is how the counts of a
uniform shuffle are distributed when the cell sizes are fixed. Every bucket then orders its rows
at random and deals them out by its counts, and every cell orders what it received at random
again. The result is a uniform permutation of all rows, and no task needs more than one bucket or
one cell.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SHARDS = 40
FINE_BUCKETS = 1 << 14
BUCKET_ROWS = 100_000
MOST_BUCKETS = 1024


def hypergeometric(rng: np.random.Generator, good: int, bad: int, draws: int) -> int:
    """How many of ``draws`` rows taken from good + bad are good; exact for any sizes.

    Inverts the distribution function, built outward from the mode over twelve deviations.
    """
    low, high = max(0, draws - bad), min(good, draws)
    if low == high:
        return low
    total = good + bad
    mode = (draws + 1) * (good + 1) // (total + 2)
    spread = int(12 * np.sqrt(draws * (good / total) * (bad / total))) + 12
    k = np.arange(max(low, mode - spread), min(high, mode + spread) + 1, dtype=np.float64)
    steps = np.log((good - k[:-1]) * (draws - k[:-1])) - np.log((k[:-1] + 1) * (bad - draws + k[:-1] + 1))
    logs = np.r_[0, np.cumsum(steps)]
    mass = np.cumsum(np.exp(logs - logs.max()))
    return int(k[min(np.searchsorted(mass, rng.random() * mass[-1], side="right"), len(k) - 1)])


def communication_matrix(rows: np.ndarray, columns: np.ndarray, seed: int) -> np.ndarray:
    """Counts with the given row and column sums, as a uniform shuffle would give them."""
    rng, left = np.random.default_rng(seed), [int(c) for c in columns]
    out = np.zeros((len(rows), len(columns)), np.int64)
    for i, size in enumerate(rows):
        need, rest = int(size), sum(left)
        for j, room in enumerate(left):
            rest -= room
            out[i, j] = hypergeometric(rng, room, rest, need)
            need -= out[i, j]
        left = [room - int(sent) for room, sent in zip(left, out[i])]
    return out


def shuffle_into_shards(docs: DataFrame, shards: int = SHARDS, seed: int = 11, bucket_rows: int = BUCKET_ROWS) -> DataFrame:
    """The rows of ``docs`` with ``shard`` (from 0) and ``slot`` (gapless from 0 in each shard).

    The order is uniformly random, and the shards' row counts differ by one at most. Reruns agree.
    Columns named shard or slot in ``docs`` are replaced. Repeated rows and rows with nulls are
    rows like others; an empty table gives no rows.
    """
    spark = docs.sparkSession
    plain = docs.drop("shard", "slot")
    key = F.xxhash64(*plain.columns, F.lit(seed))
    fine = F.pmod(key, F.lit(FINE_BUCKETS)).cast("int")
    counts = np.zeros(FINE_BUCKETS, np.int64)
    for bucket, count in plain.groupBy(fine.alias("fine")).count().collect():  # at most FINE_BUCKETS rows
        counts[bucket] = count
    total = int(counts.sum())
    n_buckets = 1 << int(np.clip(np.ceil(np.log2(max(1, total / bucket_rows))), 5, np.log2(MOST_BUCKETS)))
    cells = max(1, n_buckets // shards)  # of each shard
    buckets = counts.reshape(n_buckets, -1).sum(axis=1)
    shard_sizes = total // shards + (np.arange(shards) < total % shards)
    cell_sizes = shard_sizes[:, None] // cells + (np.arange(cells) < (shard_sizes % cells)[:, None])
    starts = np.cumsum(cell_sizes, axis=1) - cell_sizes
    matrix = communication_matrix(buckets, cell_sizes.ravel(), seed)
    ends = spark.createDataFrame(pa.table({"bucket": np.arange(n_buckets, dtype=np.int32), "ends": list(np.cumsum(matrix, axis=1))}))
    places = spark.createDataFrame(pa.table({"cell": np.arange(shards * cells, dtype=np.int32), "start": starts.ravel()}))
    in_bucket = Window.partitionBy("bucket").orderBy(F.xxhash64("key", F.lit(1)))
    in_cell = Window.partitionBy("cell").orderBy(F.xxhash64("key", "turn", F.lit(2)))
    return (
        plain.select(F.struct("*").alias("row"), key.alias("key"))
        .withColumn("bucket", F.floor(F.pmod("key", F.lit(FINE_BUCKETS)) / (FINE_BUCKETS // n_buckets)).cast("int"))
        .withColumn("turn", F.row_number().over(in_bucket))
        .join(F.broadcast(ends), "bucket")  # at most MOST_BUCKETS squared numbers
        .select("row", "key", "turn", F.size(F.filter("ends", lambda end: end < F.col("turn"))).alias("cell"))
        .withColumn("nth", F.row_number().over(in_cell) - 1)
        .join(F.broadcast(places), "cell")
        .select("row.*", F.floor(F.col("cell") / cells).cast("int").alias("shard"), (F.col("start") + F.col("nth")).alias("slot"))
    )
