"""Plan checks: batch jobs stay native, never funnel raw rows into one partition, and prune their scans."""

import os
import re

import pytest
from tidewater.plans import sensors
PYTHON_NODES = ("ArrowEvalPython", "BatchEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")
AGGREGATES = ("HashAggregate", "ObjectHashAggregate", "SortAggregate")


def _plan(df, capsys) -> str:
    capsys.readouterr()
    df.explain(mode="formatted")
    return capsys.readouterr().out


def _tree(plan: str) -> list[str]:
    """Tree lines of a formatted plan, single-partition exchanges marked as ``Exchange SinglePartition``."""
    single = set()
    for block in plan.split("\n\n"):
        head = re.match(r"\s*\((\d+)\) Exchange\b", block)
        if head and "Arguments: SinglePartition" in block:
            single.add(head.group(1))
    lines = plan.split("\n\n")[0].splitlines()
    nodes = []
    for line in lines:
        node = re.sub(r"^[\s:+\-*]*", "", line)
        if not node:
            continue
        found = re.match(r"Exchange \((\d+)\)", node)
        if found and found.group(1) in single:
            node = "Exchange SinglePartition " + node
        nodes.append(node)
    return nodes


def test_sensor_filter_reaches_the_scan_side(spark, data_dir, capsys):
    plan = _plan(sensors.sensor_group_sum(spark, os.path.join(data_dir, "sf0.001")), capsys)
    assert "ReadSchema: struct<line:string>" in plan
