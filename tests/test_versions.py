"""Commits, published versions and the shared run table, with several writers."""

import tempfile
from concurrent.futures import ThreadPoolExecutor

import pytest
from marketframe.sources import run_table, versions
from marketframe.sources.commits import commit, read_commits
from tests.conftest import duck_for


def test_one_of_several_writers_gets_a_number(spark):
    folder = tempfile.mkdtemp(prefix="commits-")
    for number in (1, 2, 3):
        with ThreadPoolExecutor(8) as jobs:
            won = list(jobs.map(lambda i: commit(spark, folder, number, {"by": i}), range(8)))
        assert won.count(True) == 1
        assert [c["by"] for c in read_commits(spark, folder)][number - 1] == won.index(True)
    assert read_commits(spark, f"{folder}/none") == []


def stages(spark, symbols, value):
    """Made-up rows: two of stage ``a`` and one of stage ``b`` for each symbol."""
    rows = [(s, value) for s in symbols]
    return {"a": spark.createDataFrame(rows + rows, "symbol string, v int"),
            "b": spark.createDataFrame([r for r in rows if r[0] != "short"], "symbol string, v int")}


def held(spark, root, schema, version=None):
    return {name: sorted(map(tuple, versions.read_version(spark, root, name, schema, version)
                             .distinct().collect())) for name in "ab"}


def test_versions_replace_symbols_at_once_and_stay_readable(spark):
    root = tempfile.mkdtemp(prefix="versions-")
    first = stages(spark, ["007", "B", "short"], 1)
    assert versions.versions(spark, root) == ({}, None)
    assert versions.publish(root, first) == 1
    schema = first["a"].schema
    one = held(spark, root, schema)
    assert one == {"a": [("007", 1), ("B", 1), ("short", 1)], "b": [("007", 1), ("B", 1)]}
    named = spark.createDataFrame([("B",), ("C",), ("gone",)], "symbol string")
    assert versions.publish(root, stages(spark, ["C"], 2), named) == 2  # B has no rows any more
    two = {"a": [("007", 1), ("C", 2), ("short", 1)], "b": [("007", 1), ("C", 2)]}
    assert held(spark, root, schema) == two
    assert held(spark, root, schema, 1) == one
    versions.set_back(spark, root, 1)
    assert held(spark, root, schema) == one and held(spark, root, schema, 2) == two
    with pytest.raises(ValueError):
        versions.set_back(spark, root, 9)


def test_files_of_a_version_do_not_grow_with_its_symbols(spark):
    root = tempfile.mkdtemp(prefix="versions-")
    rows = stages(spark, [f"S{k}" for k in range(40)], 1)
    versions.publish(root, rows)
    found = versions.read_version(spark, root, "a", rows["a"].schema)
    assert found.count() == 80 and len(found.inputFiles()) < 40


def test_a_stopped_publication_leaves_the_current_version(spark, monkeypatch):
    root = tempfile.mkdtemp(prefix="versions-")
    first = stages(spark, ["A", "B"], 1)
    versions.publish(root, first)
    before = held(spark, root, first["a"].schema)

    def stop(*_):
        raise RuntimeError("stopped")
    monkeypatch.setattr(versions, "commit", stop)
    with pytest.raises(RuntimeError):
        versions.publish(root, stages(spark, ["A", "C"], 2))
    assert held(spark, root, first["a"].schema) == before


def test_parallel_publications_keep_both(spark):
    root = tempfile.mkdtemp(prefix="versions-")
    first = stages(spark, ["A"], 1)
    versions.publish(root, first)

    def add(symbol):
        own = spark.createDataFrame([(symbol,)], "symbol string")
        return versions.publish(root, stages(spark, [symbol], 2), own)
    with ThreadPoolExecutor(3) as jobs:
        assert sorted(jobs.map(add, "BCD")) == [2, 3, 4]
    assert [s for s, _ in held(spark, root, first["a"].schema)["a"]] == ["A", "B", "C", "D"]


def test_the_same_job_twice_adds_nothing(spark):
    root = tempfile.mkdtemp(prefix="runs-")
    runs = spark.createDataFrame([(i, None if i == 4 else 0.5) for i in range(9)],
                                 "run_seq long, score double")
    assert run_table.create_run_table(spark, root, runs.schema)
    assert not run_table.create_run_table(spark, root, runs.schema)
    assert run_table.read_run_table(spark, root).isEmpty()
    with ThreadPoolExecutor(3) as jobs:
        added = [n for n, _ in jobs.map(lambda _: run_table.publish_runs(root, runs), range(3))]
    assert sorted(added) == [0, 0, 8]
    table = run_table.read_run_table(spark, root)
    assert sorted(r["experiment_id"] for r in table.collect()) == list(range(1, 9))
    assert [r["run_seq"] for r in run_table.publish_runs(root, runs)[1].collect()] == [4]
