"""Plan checks: no cross products, nested-loop joins or Python evaluation in batch queries."""

import inspect

import pytest

from spokestat.plans import live, queries

FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython",
             "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")
# Model training runs Spark ML fits while the query is built; jobs write files.
NOT_PLANS = {"demand_model_training", "train_duration_model", "batch_scoring", "stream_scoring",
             "run_station_catalog_merge", "append_forecasts"}

QUERIES = sorted(
    (name, fn) for module in (queries, live)
    for name, fn in inspect.getmembers(module, inspect.isfunction)
    if fn.__module__ == module.__name__ and not name.startswith("_") and name not in NOT_PLANS)


@pytest.mark.parametrize("name,fn", QUERIES, ids=[n for n, _ in QUERIES])
def test_plan_has_no_forbidden_operators(spark, tiny_dir, name, fn):
    plan = fn(spark, tiny_dir)._jdf.queryExecution().executedPlan().toString()
    assert not [op for op in FORBIDDEN if op in plan]
