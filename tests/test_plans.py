"""Plan checks: stateless jobs stay in the JVM, and no window orders raw rows in a single task."""

import json

import pytest

from pulsekit.plans import jobs

STREAMING = {"hourly_stats_stream", "land_topic", "ingest_readings_stream", "device_monitor_stream"}
# Jobs with a recurrence that SQL cannot state: the per-device cooldown, and the timeline of a group of alerts.
PANDAS_STEPS = {"alert_cooldown", "device_monitor", "alert_notifications"}
PYTHON_NODES = ("PythonUDF", "MapInPandas", "FlatMapGroupsInPandas", "ArrowEvalPython", "BatchEvalPython")
REDUCERS = ("GlobalLimit", "LocalLimit", "Aggregate")


def batch_jobs():
    names = [n for n in dir(jobs) if not n.startswith("_") and callable(getattr(jobs, n))]
    out = []
    for n in names:
        f = getattr(jobs, n)
        code = getattr(f, "__code__", None)
        if f.__module__ == jobs.__name__ and code and code.co_varnames[:2] == ("spark", "data_dir"):
            required = code.co_argcount - len(f.__defaults__ or ())
            if n not in STREAMING and required == 2:
                out.append(n)
    return sorted(out)


def tree(nodes, i=0):
    """(node, children, next index) from the pre-order JSON list of a plan."""
    node = nodes[i]
    children, j = [], i + 1
    for _ in range(node.get("num-children", 0)):
        child, j = tree(nodes, j)
        children.append(child)
    return (node, children), j


def unpartitioned_windows_over_rows(root):
    """Windows without partition keys whose input is not reduced first by a limit or an aggregate."""
    bad = []

    def reduced(sub):
        node, children = sub
        name = node["class"].rsplit(".", 1)[-1]
        if name in REDUCERS:
            return True
        if name in ("LogicalRelation", "LogicalRDD") or len(children) != 1:
            return name == "LogicalRDD"
        return reduced(children[0])

    def walk(sub):
        node, children = sub
        if node["class"].endswith(".Window") and not node.get("partitionSpec") and not reduced(children[0]):
            bad.append(node["class"])
        for c in children:
            walk(c)

    walk(root)
    return bad


@pytest.mark.parametrize("name", batch_jobs())
def test_plan_shape(spark, sf001, name):
    df = getattr(jobs, name)(spark, sf001)
    text = df._jdf.queryExecution().optimizedPlan().toJSON()
    if name not in PANDAS_STEPS:
        assert not any(p in text for p in PYTHON_NODES), name
    root, _ = tree(json.loads(text))
    assert unpartitioned_windows_over_rows(root) == [], name


def test_checker_flags_a_single_task_window(spark, sf001):
    from pyspark.sql import Window
    from pyspark.sql import functions as F

    df = spark.read.parquet(f"{sf001}/stored_readings.parquet").withColumn(
        "n", F.row_number().over(Window.orderBy("timestamp")))
    root, _ = tree(json.loads(df._jdf.queryExecution().optimizedPlan().toJSON()))
    assert unpartitioned_windows_over_rows(root) != []
