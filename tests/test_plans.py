"""Plan checks: feature plans stay JVM-side, prune columns, push filters,
broadcast only the small dimensions and shuffle only where they must."""

from __future__ import annotations

import os

from churnkit import jobs
from churnkit.sources.tables import load_split


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def root(data_dir):
    return os.path.join(data_dir, "sf0.001")


def test_contact_block_is_jvm_side_with_broadcast_lookups(spark, data_dir):
    text = plan(jobs.contact_features(spark, root(data_dir)))
    assert "PythonUDF" not in text and "ArrowEvalPython" not in text and "BatchEvalPython" not in text
    assert "BroadcastHashJoin" in text
    assert "loaded_at" not in text.split("FileScan parquet")[1].split("ReadSchema")[1].split("\n")[0]


def test_period_block_has_no_shuffle(spark, data_dir):
    text = plan(jobs.period_features(spark, root(data_dir)))
    assert "Exchange" not in text
    assert "PythonUDF" not in text


def test_split_filter_reaches_the_scan(spark, data_dir):
    subscribers = load_split(spark, root(data_dir), "train").subscribers
    text = plan(subscribers)
    assert "PushedFilters" in text and "EqualTo(split,train)" in text


def test_app_block_aggregates_partially_before_the_shuffle(spark, data_dir):
    text = plan(jobs.app_features(spark, root(data_dir)))
    assert "partial_sum" in text
    assert "PythonUDF" not in text
