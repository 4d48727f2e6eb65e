"""Quote downloads: one wide file per request, read as long daily bars.

A download (Parquet) has one row per date and, for each requested ticker, columns named
``<ticker> <field>``. A download of one ticker may name its columns by the field alone. Requests
are a table of their own, so that tickers without any quote are known too.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mirrorfolio.functions.columns import finite_or_null
from mirrorfolio.operators.prices import BAR_VALUES, PRICE_COLUMNS
from mirrorfolio.sources.archives import resolve_uri

DOWNLOADS_PER_TASK = 16


def _whole(column, type_):
    """A table column as one array of the given type."""
    return column.cast(type_).combine_chunks()


def _melt(batches: Iterator) -> Iterator:
    """``mapInArrow`` step: requests in, the bars of their downloads out, one batch per download."""
    import pyarrow as pa
    from pyarrow import parquet

    for requests in batches:
        for path, tickers in zip(requests.column("path").to_pylist(), requests.column("tickers").to_pylist()):
            filesystem, inner = resolve_uri(path)
            with filesystem.open_input_file(inner) as source:
                wide = parquet.ParquetFile(source).read().combine_chunks()
            place = {name: i for i, name in enumerate(wide.column_names)}
            absent = pa.nulls(len(wide), pa.float64())

            def values(ticker: str, field: str) -> pa.Array:
                i = place.get(f"{ticker} {field}", place.get(field) if len(tickers) == 1 else None)
                return absent if i is None else _whole(wide.column(i), pa.float64())

            if len(wide) and tickers:
                columns = [
                    pa.concat_arrays([_whole(wide.column(place["date"]), pa.date32())] * len(tickers)),
                    pa.concat_arrays([pa.repeat(pa.scalar(ticker, pa.string()), len(wide)) for ticker in tickers]),
                    *[pa.concat_arrays([values(ticker, field) for ticker in tickers]) for field in BAR_VALUES],
                ]
                yield pa.RecordBatch.from_arrays(columns, names=["date", "ticker", *BAR_VALUES])


def scan_quote_downloads(requests: DataFrame) -> DataFrame:
    """Daily bars of all downloads named by ``requests`` (path, tickers), one per ticker and date.

    Fields that a download lacks are null, as are NaN and infinities, and a bar without any value is
    none. Where downloads overlap, the bar of the greatest adjusted close stays.
    """
    n_tasks = requests.count() // DOWNLOADS_PER_TASK + 1
    rows = requests.select("path", "tickers").coalesce(1).repartition(n_tasks)  # dealt out in turn
    schema = "date date, ticker string, " + ", ".join(f"{field} double" for field in BAR_VALUES)
    values = [c for c in PRICE_COLUMNS if c in BAR_VALUES]
    return (
        rows.mapInArrow(_melt, schema)
        .withColumns({field: finite_or_null(field) for field in BAR_VALUES})
        .where(F.coalesce(*BAR_VALUES).isNotNull())
        .groupBy("date", "ticker")
        .agg(F.max(F.struct(*values)).alias("bar"))
        .select("date", "ticker", *[f"bar.{c}" for c in values], F.year("date").alias("year"))
    )
