"""The daily merge against features of all merged bars."""

import datetime as dt
import tempfile
from pathlib import Path

import pytest

from marketframe.operators.bars import processed_bars
from marketframe.operators.features import featured_bars
from marketframe.plans import daily_merge
from marketframe.schemas import BAR_LINES, PROCESSED_BARS
from marketframe.sources.stages import read_stage, write_stage

DAY = dt.date(2026, 1, 1)


def made_up_lines(spark, files):
    """Lines of files given as (date of the folder, symbol, days, volume of a day)."""
    rows = [(f"landing/{folder}/{symbol}.csv", i + 1, (DAY + dt.timedelta(days=day)).isoformat(),
             1.0, 2.0, 1.0, 1.5, 1.5, volume(day), dt.datetime.strptime(folder, "%Y%m%d"))
            for folder, symbol, days, volume in files for i, day in enumerate(days)]
    return spark.createDataFrame(rows, BAR_LINES)


@pytest.fixture(scope="module")
def directory(spark):
    return spark.createDataFrame([(s, f"{s} Inc") for s in "ABCD"],
                                 "symbol string, security_name string")


def stored(spark, directory):
    root = tempfile.mkdtemp(prefix="daily-")
    bars = processed_bars(made_up_lines(spark, [
        ("20260301", s, range(50), lambda d: float(d * d % 37)) for s in "ABC"]), directory)
    write_stage(bars, f"{root}/processed_bars")
    write_stage(featured_bars(bars), f"{root}/featured_bars")
    return root


def landed(spark):
    return made_up_lines(spark, [
        ("20260302", "A", [50, 51], lambda d: 7.0),                          # new days
        ("20260303", "A", [51, 52], lambda d: 8.0),                          # one of them again
        ("20260302", "B", [20, 21], lambda d: None if d == 20 else 99.0),    # old days, corrected
        ("20260302", "C", range(50), lambda d: float(d * d % 37)),           # nothing new
        ("20260302", "D", range(35), float)])                                # a new symbol


def check(spark, root, found):
    bars = read_stage(spark, f"{root}/processed_bars", PROCESSED_BARS)
    volumes = {(r["symbol"], (r["trade_date"] - DAY).days): r["volume"] for r in bars.collect()}
    assert [volumes["A", d] for d in (49, 50, 51, 52)] == [49 * 49 % 37, 7, 8, 8]
    assert volumes["B", 20] is None and volumes["B", 21] == 99 and volumes["B", 49] == 49 * 49 % 37
    assert len(volumes) == 53 + 50 + 50 + 35
    want = featured_bars(bars)
    assert found.exceptAll(want).isEmpty() and want.exceptAll(found).isEmpty()


def test_merge_equals_a_full_rebuild_and_a_rerun_changes_nothing(spark, directory):
    root = stored(spark, directory)
    check(spark, root, daily_merge.merge_landed_days(landed(spark), directory, root))
    files = {r["f"] for r in spark.read.parquet(f"{root}/featured_bars")
             .selectExpr("_metadata.file_path AS f").distinct().collect()}
    again = daily_merge.merge_landed_days(landed(spark), directory, root)
    check(spark, root, again)
    assert files == {r["f"] for r in spark.read.parquet(f"{root}/featured_bars")
                     .selectExpr("_metadata.file_path AS f").distinct().collect()}


@pytest.mark.parametrize("step", ["write_stage", "refresh_from_changes"])
def test_a_stopped_merge_is_made_good(spark, directory, monkeypatch, step):
    root, calls, real = stored(spark, directory), [], getattr(daily_merge, step)

    def stop(*args):
        calls.append(args)
        if len(calls) == 2:
            raise RuntimeError("stopped")
        return real(*args)
    with monkeypatch.context() as patch:
        patch.setattr(daily_merge, step, stop)
        with pytest.raises(RuntimeError):
            daily_merge.merge_landed_days(landed(spark), directory, root)
    check(spark, root, daily_merge.merge_landed_days(landed(spark), directory, root))


def test_frames_go_on_from_29_stored_rows(spark, directory):
    root = stored(spark, directory)
    bars = read_stage(spark, f"{root}/processed_bars", PROCESSED_BARS)
    changes = spark.createDataFrame([("A", DAY + dt.timedelta(days=49))], daily_merge.CHANGES)
    # Older bars are made useless: they must not be looked at.
    spoiled = bars.where("symbol = 'A' AND trade_date >= '2026-01-21'")
    none = featured_bars(bars).limit(0)
    last = daily_merge.continued_features(spoiled, none, changes).collect()
    assert last == featured_bars(bars).where("symbol = 'A' AND trade_date = '2026-02-19'").collect()


def test_symbols_that_did_not_land_are_not_read(spark, directory):
    root = stored(spark, directory)
    for file in Path(root).glob("*/symbol=[BC]/*.parquet"):
        file.with_name(f".{file.name}.crc").unlink(missing_ok=True)
        file.write_text("made up for this test: no Parquet file")
    lines = made_up_lines(spark, [("20260302", "A", [50, 51], lambda d: 7.0),
                                  ("20260302", "E", [1, 2], float)])  # no name, so no features
    found = daily_merge.merge_landed_days(lines, directory, root).where("symbol IN ('A', 'E')")
    bars = read_stage(spark, f"{root}/processed_bars", PROCESSED_BARS).where("symbol IN ('A', 'E')")
    want = featured_bars(bars)
    assert bars.count() == 52 + 2 and found.count() == 52 - 29
    assert found.exceptAll(want).isEmpty()


def test_a_file_without_a_symbol_adds_no_features(spark, directory):
    root = stored(spark, directory)
    lines = made_up_lines(spark, [("20260302", "", range(40), float)])
    for _ in range(2):
        found = daily_merge.merge_landed_days(lines, directory, root)
        bars = read_stage(spark, f"{root}/processed_bars", PROCESSED_BARS)
        assert bars.where("symbol IS NULL").count() == 40 and bars.count() == 3 * 50 + 40
        assert found.count() == 3 * (50 - 29)
