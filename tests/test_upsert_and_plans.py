import contextlib
import io
from nearmiss.plans import queries as Q


def _plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_neighbour_plan_has_no_python_or_cartesian(spark, tiny):
    plan = _plan(Q.nearest_accident_features(spark, tiny))
    assert "BatchEvalPython" not in plan and "CartesianProduct" not in plan and "ArrowEvalPython" not in plan


def test_ranked_pairs_use_window_group_limit(spark, tiny):
    plan = _plan(Q.nearest_topk_ties(spark, tiny))
    assert "WindowGroupLimit" in plan


def test_scans_are_pruned(spark, tiny):
    plan = _plan(Q.daily_trip_volume(spark, tiny))
    assert "ReadSchema: struct<trip_id:bigint,pickup_datetime:timestamp_ntz>" in plan
