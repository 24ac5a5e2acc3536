"""Physical plans: exchanges, broadcasts, pruning and where Python runs."""

import contextlib
import io
import tempfile

import pytest

from marketframe.operators.features import featured_bars
from marketframe.operators.samples import one_step_samples
from marketframe.plans import bars, features, models, requests
from marketframe.schemas import FEATURED_BARS, PROCESSED_BARS
from marketframe.sources.stages import read_stage, write_stage
from tests.conftest import scale_dir

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas",
                "MapInPandas", "FlatMapCoGroupsInPandas")


def plan_of(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


def test_features_from_stored_bars_take_one_exchange(spark):
    path = tempfile.mkdtemp(prefix="plan-stage-")
    write_stage(bars.load_processed_bars(spark, scale_dir("sf0.01")), path)
    plan = plan_of(featured_bars(read_stage(spark, path, PROCESSED_BARS)))
    initial = plan.split("== Initial Plan ==")[-1]
    assert initial.count("Exchange hashpartitioning") == 1


def test_mean_and_median_share_one_window_aggregate(spark):
    plan = plan_of(featured_bars(spark.createDataFrame([], PROCESSED_BARS)))
    assert plan.count("specifiedwindowframe(RowFrame, -29") == 1


def test_sample_ranges_are_computed_once(spark):
    plan = plan_of(one_step_samples(spark.createDataFrame([], FEATURED_BARS)))
    assert plan.count("min(") == plan.count("max(") == 3


def test_directory_lookup_is_a_broadcast_join(spark):
    plan = plan_of(bars.load_processed_bars(spark, scale_dir("sf0.01")))
    assert "BroadcastHashJoin" in plan and "LeftOuter" in plan


def test_request_scan_reads_only_the_columns_it_needs(spark):
    plan = plan_of(requests.predict_volume(spark, scale_dir("sf0.01")))
    schema = [line for line in plan.splitlines() if "predict_requests" in line][0]
    assert "received_at" not in schema


@pytest.mark.parametrize("job", [bars.ingest_bars, features.build_features,
                                 features.multi_window_volume_features, models.lstm_predict,
                                 models.score_models, requests.predict_volume,
                                 requests.predict_volume_asof])
def test_no_python_outside_training(spark, job):
    plan = plan_of(job(spark, scale_dir("sf0.01")))
    assert not any(node in plan for node in PYTHON_NODES)
