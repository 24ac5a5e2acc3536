"""Streams and incremental merges over several batches, restarts and reruns."""

import os
import tempfile

import pyarrow.parquet as pq
import pytest

from marketframe.operators.directory import clean_directory
from marketframe.operators.models import served_models
from marketframe.operators.requests import predict_volume
from marketframe.plans.bars import load_processed_bars
from marketframe.schemas import PROCESSED_BARS
from marketframe.sources.stages import read_stage
from marketframe.sources.tables import read_table, table_path
from marketframe.streaming import bars as bar_stream
from marketframe.streaming import requests as request_stream
from marketframe.streaming.sources import table_stream
from tests.conftest import assert_same_rows, duck_for, scale_dir

BASE = "sf0.01"


def same_rows(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def split_table(name, key, parts, reverse=False):
    """Write a table as several Parquet files, each a contiguous range of ``key``."""
    table = pq.read_table(table_path(scale_dir(BASE), name))
    frame = table.to_pandas()
    values = sorted(frame[key].dropna().unique())
    if reverse:
        values = values[::-1]
    folder = tempfile.mkdtemp(prefix=f"landing-{name}-")
    size = -(-len(values) // parts)
    chunks = [values[i * size:(i + 1) * size] for i in range(parts)]
    paths = []
    for i, chunk in enumerate(chunks):
        part = frame[frame[key].isin(chunk)]
        path = os.path.join(folder, f"part-{i:03d}.parquet")
        pq.write_table(pq.read_table(table_path(scale_dir(BASE), name)).schema.empty_table()
                       .from_pandas(part, preserve_index=False), path)
        os.utime(path, (1_000_000 + i, 1_000_000 + i))
        paths.append(path)
    return folder, paths


def test_bar_stream_over_batches_keeps_newest_delivery_and_survives_restart(spark):
    # Newest deliveries land first, so older re-deliveries arrive after them.
    folder, paths = split_table("bar_lines", "delivered_at", 4, reverse=True)
    hold = tempfile.mkdtemp(prefix="held-")
    for p in paths[2:]:
        os.rename(p, os.path.join(hold, os.path.basename(p)))
    root = tempfile.mkdtemp(prefix="bar-stream-")
    directory = clean_directory(read_table(spark, scale_dir(BASE), "symbol_meta"))

    def run():
        lines = table_stream(spark, folder, "bar_lines", max_files_per_trigger=1)
        bar_stream.start_bar_ingest(lines, directory, f"{root}/stage",
                                    f"{root}/checkpoint").awaitTermination()

    run()
    for name in os.listdir(hold):
        os.rename(os.path.join(hold, name), os.path.join(folder, name))
    run()
    run()
    result = read_stage(spark, f"{root}/stage", PROCESSED_BARS)
    assert same_rows(result, load_processed_bars(spark, scale_dir(BASE)))


def test_request_stream_scores_each_request_once_across_restarts(spark):
    folder, paths = split_table("predict_requests", "received_at", 3)
    hold = tempfile.mkdtemp(prefix="held-")
    os.rename(paths[2], os.path.join(hold, "late.parquet"))
    root = tempfile.mkdtemp(prefix="request-stream-")
    served = served_models(read_table(spark, scale_dir(BASE), "volume_models"))

    def run():
        stream = table_stream(spark, folder, "predict_requests", max_files_per_trigger=1)
        request_stream.start_scoring(stream, served, f"{root}/out",
                                     f"{root}/checkpoint").awaitTermination()

    run()
    os.rename(os.path.join(hold, "late.parquet"), paths[2])
    run()
    out = request_stream.read_results(spark, f"{root}/out")
    assert out.groupBy("request_id").count().filter("count > 1").count() == 0
    expected = predict_volume(read_table(spark, scale_dir(BASE), "predict_requests"), served)
    assert same_rows(out, expected)


def test_hourly_counts_over_batches_match_sql(spark):
    folder, _ = split_table("predict_requests", "received_at", 3)
    root = tempfile.mkdtemp(prefix="hourly-")
    stream = table_stream(spark, folder, "predict_requests", max_files_per_trigger=1)
    request_stream.start_hourly_counts(stream, f"{root}/hourly",
                                       f"{root}/checkpoint").awaitTermination()
    got = request_stream.read_hourly_counts(spark, f"{root}/hourly")
    want = duck_for(scale_dir(BASE)).execute(request_stream.HOURLY_COUNTS_SQL).fetchdf()
    assert_same_rows(got, want, ["window_start"])
    late = request_stream.read_late_requests(spark, f"{root}/hourly")
    assert late.filter(~request_stream.is_late()).count() == 0
    want_late = duck_for(scale_dir(BASE)).execute(
        "SELECT count(DISTINCT request_id) FROM predict_requests "
        "WHERE received_at > sent_at + INTERVAL 24 HOURS").fetchone()[0]
    assert late.count() == want_late > 0
    assert late.select("request_id").distinct().count() == want_late


def test_retry_in_a_later_batch_is_scored_once(spark):
    import datetime as dt

    import pandas as pd
    import pyarrow as pa

    from marketframe.schemas import PREDICT_REQUESTS

    served = served_models(read_table(spark, scale_dir(BASE), "volume_models"))
    symbol = served.orderBy("symbol").first()["symbol"]
    t = dt.datetime(2026, 7, 1, 10)
    # Requests made up for the test; request 2 is retried in the next file.
    first = [(1, t, t, symbol, "100", "90"), (2, t, t + dt.timedelta(minutes=1), symbol, "5", "7")]
    second = [(2, t, t + dt.timedelta(minutes=1), symbol, "5", "7"),
              (3, t, t + dt.timedelta(minutes=2), "NOPE", "1", "1")]
    folder = tempfile.mkdtemp(prefix="retries-")
    names = [f.name for f in PREDICT_REQUESTS.fields]
    arrow_schema = pq.read_schema(table_path(scale_dir(BASE), "predict_requests"))
    for i, rows in enumerate([first, second]):
        path = os.path.join(folder, f"part-{i}.parquet")
        frame = pd.DataFrame(rows, columns=names)
        pq.write_table(pa.Table.from_pandas(frame, schema=arrow_schema, preserve_index=False),
                       path)
        os.utime(path, (2_000_000 + i, 2_000_000 + i))
    root = tempfile.mkdtemp(prefix="retry-stream-")
    stream = table_stream(spark, folder, "predict_requests", max_files_per_trigger=1)
    request_stream.start_scoring(stream, served, f"{root}/out",
                                 f"{root}/checkpoint").awaitTermination()
    out = request_stream.read_results(spark, f"{root}/out")
    got = sorted((r["request_id"], r["error"]) for r in out.collect())
    assert got == [(1, None), (2, None), (3, "no_model")]


def write_requests(rows, per_file=1):
    """Requests made up for a test, as files that arrive one after the other."""
    import pandas as pd
    import pyarrow as pa

    folder = tempfile.mkdtemp(prefix="requests-")
    schema = pq.read_schema(table_path(scale_dir(BASE), "predict_requests"))
    for i in range(0, len(rows), per_file):
        path = os.path.join(folder, f"part-{i:03d}.parquet")
        frame = pd.DataFrame(rows[i:i + per_file], columns=schema.names)
        pq.write_table(pa.Table.from_pandas(frame, schema=schema, preserve_index=False), path)
        os.utime(path, (3_000_000 + i, 3_000_000 + i))
    return folder


def test_requests_far_behind_or_ahead_of_others_are_neither_lost_nor_late(spark):
    import datetime as dt

    t, day = dt.datetime(2026, 7, 10, 10, 5), dt.timedelta(days=1)
    rows = [(1, t, t, "A", "1", "1"), (2, t + 365 * day, t, "B", "1", "1"),
            (3, t - 3 * day, t - 3 * day, "A", "1", "1"), (4, t, t, "A", "1", "1"),
            (1, t, t, "A", "1", "1")]
    stream = table_stream(spark, write_requests(rows), "predict_requests", max_files_per_trigger=1)
    root = tempfile.mkdtemp(prefix="horizon-")
    served = served_models(read_table(spark, scale_dir(BASE), "volume_models"))
    request_stream.start_scoring(stream, served, f"{root}/out", f"{root}/a").awaitTermination()
    ids = [r["request_id"] for r in request_stream.read_results(spark, f"{root}/out").collect()]
    assert sorted(ids) == [1, 2, 3, 4]
    request_stream.start_hourly_counts(stream, f"{root}/counts", f"{root}/b").awaitTermination()
    got = request_stream.read_hourly_counts(spark, f"{root}/counts").orderBy("window_start")
    assert [tuple(r)[1:] for r in got.collect()] == [(1, 1), (2, 1), (1, 1)]


def test_replayed_batch_replaces_its_rows(spark):
    import datetime as dt

    t = dt.datetime(2026, 7, 10, 10)
    batch = spark.createDataFrame([(1, t), (2, t)], "request_id long, received_at timestamp")
    path = tempfile.mkdtemp(prefix="replay-") + "/out"
    schema = batch.schema
    for _ in range(2):
        fresh = request_stream.new_requests(batch, 5, path)
        assert fresh.count() == 2
        request_stream._store(fresh, path)
    stored = request_stream._stored(spark, path, schema)
    assert stored.count() == 2
    assert request_stream.new_requests(batch, 6, path).count() == 0


def test_strict_ingest_writes_nothing_when_it_fails(spark):
    from marketframe.operators.directory import UnknownSymbolsError
    from marketframe.plans.bars import ingest_strict

    stage = tempfile.mkdtemp(prefix="strict-") + "/bars"
    lines = read_table(spark, scale_dir(BASE), "bar_lines")
    listed = clean_directory(read_table(spark, scale_dir(BASE), "symbol_meta")).limit(1)
    with pytest.raises(UnknownSymbolsError):
        ingest_strict(lines, listed, stage)
    assert not os.path.exists(stage)
