"""Continuous ingest of bar files into the processed-bars stage.

The stream keeps one state per symbol: its newest delivery and that delivery's bars.  Lines of an
older delivery are dropped whenever they arrive, and no batch reads earlier lines again.  Each batch
overwrites the stage partitions of the symbols that changed.  After a stop the unfinished batch is
replayed from the state before it, with the same result.
"""

from __future__ import annotations

import io
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from marketframe.functions.numbers import nan_to_null, round_half_away
from marketframe.operators.bar_lines import PRICE_COLUMNS, with_symbol_and_date
from marketframe.operators.directory import add_security_name, clean_directory
from marketframe.schemas import PROCESSED_BARS, PROCESSED_COLUMNS
from marketframe.session import cut_lineage, new_work_dir
from marketframe.sources.stages import clear_emptied, read_stage, write_stage
from marketframe.sources.tables import read_table
from marketframe.streaming.sources import table_stream, table_stream_path

BAR_COLUMNS = ["trade_date", "line_no", *PRICE_COLUMNS, "volume"]
STATE = "delivered long, file_path string, bars binary"
CHANGED = f"symbol string, trade_date date, {', '.join(f'{c} double' for c in PRICE_COLUMNS)}, " \
          "volume double"


def keep_newest(key: tuple[str], batches: Iterator[pd.DataFrame],
                state: GroupState) -> Iterator[pd.DataFrame]:
    """Update a symbol's newest delivery and return its bars if they changed.

    Of lines with the same date the last one counts.  A delivery without any valid line returns one
    row without a date, because it leaves the symbol without bars.
    """
    held, bars, changed = ("", ""), None, False
    if state.exists:
        delivered, path, stored = state.get
        held, bars = (delivered, path), pd.read_parquet(io.BytesIO(stored))
    for lines in batches:
        at = lines["delivered"].max()
        latest = (at, lines.loc[lines["delivered"] == at, "file_path"].max())
        if bars is None or latest > held:
            held, bars, changed = latest, None, True
        same = (lines["delivered"] == held[0]) & (lines["file_path"] == held[1])
        own = lines.loc[same, BAR_COLUMNS].dropna(subset="trade_date")
        if len(own) or bars is None:
            bars = pd.concat([bars, own]) if bars is not None else own
            bars = bars.sort_values("line_no").drop_duplicates("trade_date", keep="last")
            changed = True
    if changed:
        state.update((int(held[0]), held[1], bars.to_parquet(index=False)))
        found = bars if len(bars) else bars.reindex([0])
        yield found.drop(columns="line_no").assign(symbol=key[0])[
            ["symbol", "trade_date", *PRICE_COLUMNS, "volume"]]


def newest_bars(lines: DataFrame) -> DataFrame:
    """A stream of all bars of each symbol whose newest delivery changed."""
    typed = with_symbol_and_date(lines).select(
        "symbol", F.unix_micros("delivered_at").alias("delivered"), "file_path", "line_no",
        "trade_date", *(nan_to_null(F.col(c)).alias(c) for c in PRICE_COLUMNS),
        nan_to_null(F.col("volume")).alias("volume"))
    return typed.groupBy("symbol").applyInPandasWithState(
        keep_newest, CHANGED, STATE, "update", GroupStateTimeout.NoTimeout)


def start_bar_ingest(lines: DataFrame, directory: DataFrame, stage_dir: str, checkpoint: str,
                     available_now: bool = True) -> StreamingQuery:
    """Start the ingest stream; ``directory`` is one row per symbol."""
    def merge(batch: DataFrame, batch_id: int) -> None:
        changed = cut_lineage(batch)
        bars = add_security_name(
            changed.where("trade_date IS NOT NULL")
            .withColumn("volume", round_half_away(F.col("volume"))), directory)
        write_stage(bars.select(PROCESSED_COLUMNS), stage_dir)
        clear_emptied(stage_dir, PROCESSED_BARS, changed.where("trade_date IS NULL"),
                      bars.limit(0))

    writer = (newest_bars(lines).writeStream.outputMode("update").foreachBatch(merge)
              .option("checkpointLocation", checkpoint))
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def ingest_bars_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ingest the bar lines as a stream and return the processed-bars stage."""
    root = new_work_dir(spark, "bar_stream")
    directory = clean_directory(read_table(spark, base_dir, "symbol_meta"))
    lines = table_stream(spark, table_stream_path(base_dir, "bar_lines"), "bar_lines")
    start_bar_ingest(lines, directory, f"{root}/processed_bars",
                     f"{root}/checkpoint").awaitTermination()
    return read_stage(spark, f"{root}/processed_bars", PROCESSED_BARS)
