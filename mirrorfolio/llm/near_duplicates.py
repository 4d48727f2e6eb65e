"""Similarity join of documents on their word n-grams, with near-duplicate classes.

Two documents are linked when the Jaccard similarity of their sets of ``SHINGLE_WORDS``
successive words reaches ``MIN_SIMILARITY``. MinHash banding finds the candidates: the number of
bands and of rows a band follow from the recall asked for at exactly that similarity. Candidates
are then compared on their full n-gram sets.

Nothing grows with the square of a group's size but comparisons inside tasks: equal n-gram sets
are one *text* with a number of copies, a bucket hands back one row per text, and a bucket with
more n-grams than ``BLOCK_SHINGLES`` is compared block against block in several tasks.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mirrorfolio.llm.words import Words, byte_texts, mix, slices
from mirrorfolio.session import materialize

SHINGLE_WORDS = 5
MIN_SIMILARITY = 0.8
RECALL = 0.9999
MOST_HASHES = 128
BLOCK_SHINGLES = 2_000_000


def banding(similarity: float, recall: float, most_hashes: int = MOST_HASHES) -> tuple[int, int]:
    """Bands and rows a band: the most selective banding that finds a pair of just
    ``similarity`` with probability ``recall``, within ``most_hashes`` hash functions."""
    best = (most_hashes, 1)
    for rows in range(1, most_hashes + 1):
        bands = max(1, math.ceil(math.log(1 - recall) / math.log1p(-(similarity**rows)))) if similarity < 1 else 1
        if bands * rows > most_hashes:
            break
        best = (bands, rows)
    return best


def _set_key(text: bytes | None, shingles: np.ndarray) -> int:
    """Identity of an n-gram set; texts without words are told apart by their characters."""
    if not len(shingles):
        padded = np.frombuffer((text or b"") + b"\0" * (8 - len(text or b"") % 8), "<u8")
        shingles = mix(padded + np.arange(len(padded), dtype=np.uint64))
    total = mix(np.array([np.bitwise_xor.reduce(shingles)]) * np.uint64(31) + np.add.reduce(shingles) + np.uint64(len(shingles)))
    return int(total.view(np.int64)[0])


def _signatures(width: int, bands: int, rows: int):
    """Function for mapInArrow: doc_id, row_key and text to doc_id, row_key, text_key, n_shingles and band codes."""
    factors = mix(np.arange(1, bands * rows + 1, dtype=np.uint64)) | np.uint64(1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = byte_texts(batch.column("text"))
            for start, end in slices(texts):
                sets = Words(texts[start:end]).shingle_sets(width)
                keys = [_set_key(t, s) for t, s in zip(texts[start:end], sets)]
                sizes = np.array([len(s) for s in sets], np.int64)
                full = np.flatnonzero(sizes)
                codes = np.zeros((len(sets), bands), np.uint64)
                if len(full):
                    every = np.concatenate(sets)
                    at = np.r_[0, np.cumsum(sizes[full])[:-1]]
                    for band in range(bands):
                        code = np.full(len(full), band, np.uint64)
                        for factor in factors[band * rows : (band + 1) * rows]:
                            code = mix(code * np.uint64(31) + np.minimum.reduceat(every * factor, at))
                        codes[full, band] = code
                lists = pa.ListArray.from_arrays(np.r_[0, np.cumsum(np.where(sizes > 0, bands, 0))].astype(np.int32), codes[full].view(np.int64).ravel())
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id")[start:end], batch.column("row_key")[start:end], pa.array(keys, pa.int64()), pa.array(sizes), lists],
                    names=["doc_id", "row_key", "text_key", "n_shingles", "bands"],
                )

    return run


def _shingle_rows(width: int):
    """Function for mapInArrow: one row for each place in which a text is to be compared."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = byte_texts(batch.column("text"))
            for start, end in slices(texts):
                part = batch.slice(start, end - start)
                sets = Words(texts[start:end]).shingle_sets(width)
                keep = [i for i, key in enumerate(part.column("text_key").to_pylist()) if key == _set_key(texts[start + i], sets[i])]
                part = part.take(pa.array(keep, pa.int64()))
                yield part.drop_columns(["text"]).append_column("shingles", pa.array([sets[i].tobytes() for i in keep], pa.binary()))

    return run


def _compare(similarity: float):
    """Function for applyInArrow: links among the texts of one bucket (or of two of its blocks).

    Counts a pair only in the first band that it shares, and returns for each text the documents
    it is linked to and the smallest text key it is connected with here.
    """

    def run(table: pa.Table) -> pa.Table:
        rows = {name: table.column(name).to_numpy() for name in ("text_key", "n_docs", "block", "band", "left", "right")}
        once = np.unique(rows["text_key"], return_index=True)[1]
        size = np.array([len(x) // 8 for x in table.column("shingles").to_pylist()])
        once = once[np.argsort(size[once], kind="stable")]
        size, keys, docs, block = size[once], rows["text_key"][once], rows["n_docs"][once], rows["block"][once]
        band, across = int(rows["band"][0]), rows["left"][0] != rows["right"][0]
        shingles = table.column("shingles").take(pa.array(once)).to_pylist()
        earlier = np.stack(table.column("bands").take(pa.array(once)).to_pylist())[:, :band]
        places, inverse = np.unique(np.frombuffer(b"".join(shingles), np.uint64), return_inverse=True)
        at = np.r_[0, np.cumsum(size)]
        last = np.searchsorted(size, size / similarity + 1e-6, side="right")
        marked = np.zeros(len(places), np.int32)
        linked, parent = np.zeros(len(once), np.int64), np.arange(len(once))

        def root(i: int) -> int:
            while parent[i] != i:
                parent[i] = parent[parent[i]]
                i = parent[i]
            return i

        for i in range(len(once) - 1):
            end = last[i]
            if end <= i + 1:
                continue
            own = inverse[at[i] : at[i + 1]]
            marked[own] = 1
            shared = np.add.reduceat(marked[inverse[at[i + 1] : at[end]]], at[i + 1 : end] - at[i + 1])
            marked[own] = 0
            hit = shared * (1 + similarity) >= similarity * (size[i] + size[i + 1 : end]) - 1e-9
            hit = i + 1 + np.flatnonzero(hit)
            hit = hit[~(earlier[hit] == earlier[i]).any(axis=1)]
            if across:
                hit = hit[block[hit] != block[i]]
            linked[i] += docs[hit].sum()
            linked[hit] += docs[i]
            for j in hit:
                a, b = root(i), root(j)
                parent[max(a, b)] = min(a, b)
        roots = np.array([root(i) for i in range(len(once))])
        least = np.full(len(once), np.iinfo(np.int64).max)
        np.minimum.at(least, roots, keys)
        found = np.flatnonzero(linked)
        return pa.table({"text_key": keys[found], "n_links": linked[found], "near_key": least[roots[found]]})

    return run


def connected(edges: DataFrame) -> DataFrame:
    """Connected components of an edge list (a, b): each node with an edge, and its smallest node.

    Alternates the two star operations on the edge list until it no longer changes. Each turn
    is written to the shared folder, so a lost executor costs one turn at most.
    """

    def star(edges: DataFrame, every: bool) -> DataFrame:
        near = edges.union(edges.select("b", "a")) if every else edges
        least = near.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        moved = near.join(least, "a")
        out = moved.where("b > a" if every else "b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        return (out if every else out.union(least.select("a", "m"))).where("a <> b").distinct()

    def state(edges: DataFrame):
        return edges.agg(F.count("*"), F.expr("bit_xor(xxhash64(a, b))")).first()

    edges = edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    edges = materialize(edges)
    before = state(edges)
    while before[0]:
        edges = materialize(star(star(edges, True), False))
        after = state(edges)
        if after == before:
            break
        before = after
    roots = edges.select(F.col("b").alias("a"), "b").distinct()
    return edges.union(roots).select(F.col("a").alias("node"), F.col("b").alias("root"))


def near_duplicates(
    docs: DataFrame,
    similarity: float = MIN_SIMILARITY,
    width: int = SHINGLE_WORDS,
    recall: float = RECALL,
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): its near-duplicate class and its number of links.

    Returns doc_id; text_key, equal for equal n-gram sets; class_id, the smallest doc_id among
    the documents connected with it by links (its own if there are none); n_links, the other
    documents whose similarity reaches ``similarity``, copies included.

    A text of fewer than ``width`` words has one n-gram, all its words. Texts without words,
    null counted as empty, link only to equal texts. Repeated rows count as copies, and so do texts
    that share a doc_id or have none; class_id is null where no document of a class has one. Other
    columns are ignored.
    """
    return _classified(docs, similarity, width, recall, block_shingles).select("doc_id", "text_key", "class_id", "n_links")


def _row_key() -> Column:
    """Tells rows of different ids or texts apart, also where ids repeat or are missing."""
    return F.xxhash64(F.col("doc_id").cast("long"), "text")


def _classified(docs: DataFrame, similarity: float = MIN_SIMILARITY, width: int = SHINGLE_WORDS, recall: float = RECALL,
                block_shingles: int = BLOCK_SHINGLES) -> DataFrame:
    """``near_duplicates`` with row_key and root, the least text_key of the class."""
    bands, rows = banding(similarity, recall)
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), _row_key().alias("row_key"), "text")
    signed = materialize(docs.mapInArrow(_signatures(width, bands, rows), "doc_id long, row_key long, text_key long, n_shingles long, bands array<long>"))
    texts = materialize(
        signed.groupBy("text_key").agg(F.min("doc_id").alias("doc_id"), F.min("row_key").alias("row_key"), F.count("*").alias("n_docs"), F.max("n_shingles").alias("n_shingles"), F.min("bands").alias("bands"))
    )
    placed = texts.where("n_shingles > 0").select("text_key", "n_shingles", F.posexplode("bands").alias("band", "code"))
    buckets = (
        placed.groupBy("band", "code")
        .agg(F.count("*").alias("n"), F.sum("n_shingles").alias("volume"), F.expr("bit_xor(xxhash64(text_key))").alias("members"))
        .where("n > 1")
        .groupBy("members", "n", "volume")  # bands that gather the same texts say the same: the first is enough
        .agg(F.min(F.struct("band", "code")).alias("b"))
        .select("b.band", "b.code", F.ceil(F.col("volume") / block_shingles).cast("int").alias("n_blocks"))
    )
    places = (
        placed.join(buckets, ["band", "code"])
        .withColumn("block", F.pmod(F.xxhash64("text_key", "band"), F.col("n_blocks")).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("n_blocks") - 1)))
        .select("text_key", F.struct("band", "code", "block", F.least("block", "other").alias("left"), F.greatest("block", "other").alias("right")).alias("place"))
        .groupBy("text_key")
        .agg(F.collect_list("place").alias("places"))
    )
    wanted = places.join(texts.select("text_key", "row_key", "n_docs", "bands"), "text_key")
    compared = materialize(
        docs.join(wanted, "row_key")
        .select("text_key", "n_docs", "bands", "places", "text")
        .mapInArrow(_shingle_rows(width), "text_key long, n_docs long, bands array<long>, places array<struct<band:int,code:long,block:int,left:int,right:int>>, shingles binary")
        .select("text_key", "n_docs", "bands", "shingles", F.inline("places"))
        .groupBy("band", "code", "left", "right")
        .applyInArrow(_compare(similarity), "text_key long, n_links long, near_key long")
    )
    links = compared.groupBy("text_key").agg(F.sum("n_links").alias("n_links"))
    classes = connected(compared.select(F.col("text_key").alias("a"), F.col("near_key").alias("b")))
    grouped = (
        texts.select("text_key", "doc_id", "n_docs")
        .join(links, "text_key", "left")
        .join(classes.withColumnRenamed("node", "text_key"), "text_key", "left")
        .withColumn("root", F.coalesce("root", "text_key"))
    )
    least = grouped.groupBy("root").agg(F.min("doc_id").alias("class_id"))
    known = grouped.join(least, "root").select("text_key", "root", "class_id", (F.coalesce("n_links", F.lit(0)) + F.col("n_docs") - 1).alias("n_links"))
    return signed.select("doc_id", "row_key", "text_key").join(known, "text_key")


def keep_one_of_each(docs: DataFrame, **settings) -> DataFrame:
    """``docs`` with one row for each near-duplicate class: that of the smallest doc_id, or any if none has one.

    Keeps all columns. Texts of different classes stay, also where they share a doc_id or have none.
    """
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "row_key")
    kept = _classified(docs, **settings).groupBy("root").agg(F.min(order).alias("least")).select(F.col("least.row_key").alias("kept_row"))
    keyed = docs.select(_row_key().alias("kept_row"), F.struct("*").alias("row"))
    return keyed.join(kept, "kept_row", "left_semi").dropDuplicates(["kept_row"]).select("row.*")
