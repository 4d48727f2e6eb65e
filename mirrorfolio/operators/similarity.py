"""Similarity joins: issuer names with listing names, and managers with each other.

Writing down all pairs that share something would grow with the square of the tables: many names
share a piece, and nearly every manager holds the most common stocks. Both joins deal their records
into blocks of bounded size and compare one block with another in a task. The task looks up who
else has each part of a record (a three-character piece of a name, a stock of a report), adds up
what is shared with every record of the other block, and returns only the most similar ones. Every
pair is compared, so nothing is missed, and no pair is stored.
"""

from __future__ import annotations

from collections.abc import Callable

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mirrorfolio.functions.columns import clean_upper
from mirrorfolio.operators.securities import resolve_listing
from mirrorfolio.session import materialize

MIN_NAME_SIMILARITY = 0.6
MIN_OVERLAP = 0.3
MOST_SIMILAR = 10
BLOCK = 1 << 14  # records of a block; the names asked for come in smaller ones, since they are compared one by one
NAMES_ASKED = 1 << 11


def comparable_name(c: str) -> Column:
    """Upper-cased name with one space for each run of anything but letters and digits; null if none are left."""
    name = F.trim(F.regexp_replace(F.upper(F.col(c)), r"[^\p{L}\p{Nd}]+", " "))
    return F.when(name != "", name)


def _compared(own: DataFrame, others: DataFrame, keys: list[str], tasks: int, compare: Callable, schema: str) -> DataFrame:
    """What ``compare`` finds for each pair of blocks, named by ``keys`` on both sides."""
    sides = [side.repartition(tasks, *keys).groupBy(*keys) for side in (own, others)]
    return sides[0].cogroup(sides[1]).applyInPandas(compare, schema)


def _block(name: str, n_blocks: int | Column) -> Column:
    return F.pmod(F.xxhash64(name), n_blocks).cast("int")


def _each(n_blocks: int | Column) -> Column:
    """One row per block of the other side."""
    return F.explode(F.sequence(F.lit(0), (F.lit(n_blocks) - 1).cast("int")))


def unmapped_issuers(lines: DataFrame, listings: DataFrame) -> DataFrame:
    """Issuer names of the lines whose cusip gets no ticker: (issuer_name, n_lines)."""
    mapped = listings.select(F.col("cusip").alias("key"), resolve_listing()["ticker"].alias("ticker")).where(F.col("ticker").isNotNull())
    spelled = lines.groupBy("cusip", "nameofissuer").agg(F.count("*").alias("n"))  # far fewer than lines
    return (
        spelled.select(clean_upper("cusip").alias("key"), comparable_name("nameofissuer").alias("issuer_name"), "n")
        .where(F.when(F.col("issuer_name").isNotNull(), F.col("n")) > 0)  # with the count in it, the condition is not tried on every line
        .join(mapped, "key", "left_anti").groupBy("issuer_name").agg(F.sum("n").alias("n_lines"))
    )


def _nearest_names(min_similarity: float) -> Callable:
    """Cogroup step: each issuer name with the names of the other block that are most similar to it."""

    def pieces(name: str) -> set[str]:
        return {f" {name} "[at : at + 3] for at in range(len(name))}

    def compare(asked: pd.DataFrame, known: pd.DataFrame) -> pd.DataFrame:
        import numpy as np

        names, having = known["known"].to_numpy(), {}
        sizes = np.zeros(len(names), "int64")
        for place, name in enumerate(names):
            parts = pieces(name)
            sizes[place] = len(parts)
            for piece in parts:
                having.setdefault(piece, []).append(place)
        having = {piece: np.array(places) for piece, places in having.items()}
        found = []
        for issuer in asked["issuer_name"]:
            parts = pieces(issuer)
            places = [having[piece] for piece in parts if piece in having]
            if places:
                shared = np.bincount(np.concatenate(places), minlength=len(names))
                similarity = shared / (len(parts) + sizes - shared)
                most = similarity.max()
                if most >= min_similarity:
                    found += [(issuer, names[place], most) for place in np.flatnonzero(similarity == most)]
        return pd.DataFrame(found, columns=["issuer_name", "known", "similarity"])

    return compare


def issuer_name_matches(issuers: DataFrame, listings: DataFrame, min_similarity: float = MIN_NAME_SIMILARITY) -> DataFrame:
    """Each issuer name with the ticker of the listing whose name is most similar, if any reaches ``min_similarity``.

    Similarity is the share of three-character pieces that both names have among those that either has.
    Case and punctuation do not matter; ties go to the smallest ticker, then name.
    """
    listed = (
        listings.select(resolve_listing().alias("listing")).select("listing.ticker", F.col("listing.name").alias("listing_name"))
        .where(F.col("ticker").isNotNull()).distinct().withColumn("name", comparable_name("listing_name")).where(F.col("name").isNotNull())
    )
    listed, issuers = materialize(listed), materialize(issuers)
    known = listed.select(F.col("name").alias("known")).distinct()
    n_asked, n_known = issuers.count() // NAMES_ASKED + 1, known.count() // BLOCK + 1
    similar = _compared(
        issuers.select("issuer_name", _block("issuer_name", F.lit(n_asked)).alias("asked_block"), _each(n_known).alias("known_block")),
        known.select("known", _each(n_asked).alias("asked_block"), _block("known", F.lit(n_known)).alias("known_block")),
        ["asked_block", "known_block"], n_asked * n_known, _nearest_names(min_similarity), "issuer_name string, known string, similarity double")
    best = (
        similar.join(listed.withColumnRenamed("name", "known"), "known").groupBy("issuer_name")
        .agg(F.min(F.struct((-F.col("similarity")).alias("distance"), "ticker", "listing_name")).alias("best"))
    )
    return issuers.join(best, "issuer_name", "left").select("issuer_name", "n_lines", "best.ticker", "best.listing_name", (-F.col("best.distance")).alias("similarity"))


def _nearest_reports(min_overlap: float, most: int) -> Callable:
    """Cogroup step: each report of one block with the ``most`` reports of the other that overlap it most."""

    def compare(own: pd.DataFrame, others: pd.DataFrame) -> pd.DataFrame:
        import numpy as np

        columns = ["cik", "periodofreport", "other_cik", "overlap", "n_shared"]
        if own.empty or others.empty:
            return pd.DataFrame([], columns=columns)
        place, ciks = pd.factorize(others["cik"], sort=True)
        stock, stocks = pd.factorize(others["cusip"])
        by_stock = np.argsort(stock, kind="stable")
        ends = np.cumsum(np.bincount(stock, minlength=len(stocks)))[:-1]
        holders, weights = np.split(place[by_stock], ends), np.split(others["weight"].to_numpy()[by_stock], ends)
        held = [set() for _ in ciks]
        for at, code in zip(place.tolist(), stock.tolist()):
            held[at].add(code)
        own = own.assign(stock=pd.Index(stocks).get_indexer(own["cusip"])).query("stock >= 0")
        period, found = others["periodofreport"].iloc[0], []
        for cik, report in own.groupby("cik")[["stock", "weight"]]:
            codes, total = report["stock"].tolist(), np.zeros(len(ciks))
            for code, weight in zip(codes, report["weight"].tolist()):
                total[holders[code]] += np.minimum(weights[code], weight)
            near = np.flatnonzero(total >= min_overlap - 1e-9)
            overlap = np.floor(total[near] * 1e12 + 0.5) / 1e12
            kept = (overlap >= min_overlap) & (overlap > 0) & (ciks[near] != cik)
            near, overlap = near[kept], overlap[kept]
            for at in np.lexsort((near, -overlap))[:most]:
                found.append((cik, period, ciks[near[at]], overlap[at], len(held[near[at]].intersection(codes))))
        return pd.DataFrame(found, columns=columns)

    return compare


def manager_overlap(positions: DataFrame, min_overlap: float = MIN_OVERLAP, most: int = MOST_SIMILAR) -> DataFrame:
    """The ``most`` managers whose portfolios are most like each manager's, per report period.

    The overlap of two portfolios is the sum of the smaller weight of every stock that both hold;
    at least ``min_overlap`` counts. ``positions`` are those of ``ownership.reported_positions``; positions without
    value are left out. Ties go to the smaller manager id.
    """
    held = positions.where(F.col("now") & (F.col("value") > 0)).select("cik", "periodofreport", "cusip", "value")
    totals = held.groupBy("cik", "periodofreport").agg(F.sum("value").alias("total"))
    weights = materialize(held.join(totals, ["cik", "periodofreport"]).select("cik", "periodofreport", "cusip", (F.col("value") / F.col("total")).alias("weight")))
    blocks = materialize(totals.groupBy("periodofreport").agg((F.floor(F.count("*") / BLOCK) + 1).cast("int").alias("n_blocks")))
    dealt = weights.join(blocks, "periodofreport")
    tasks = blocks.agg(F.sum(F.col("n_blocks") * F.col("n_blocks"))).first()[0] or 1
    block = _block("cik", F.col("n_blocks"))
    both = _compared(
        dealt.select("cik", "periodofreport", "cusip", "weight", block.alias("own_block"), _each(F.col("n_blocks")).alias("other_block")),
        dealt.select(*[F.col(c).alias(c) for c in ("cik", "periodofreport", "cusip", "weight")], _each(F.col("n_blocks")).alias("own_block"), block.alias("other_block")),
        ["periodofreport", "own_block", "other_block"], tasks, _nearest_reports(min_overlap, most),
        "cik string, periodofreport date, other_cik string, overlap double, n_shared bigint")
    order = Window.partitionBy("cik", "periodofreport").orderBy(F.desc("overlap"), "other_cik")
    return (
        both.withColumn("rank", F.row_number().over(order).cast("bigint")).where(F.col("rank") <= most)
        .select("cik", "periodofreport", "other_cik", "rank", "overlap", "n_shared")
    )
