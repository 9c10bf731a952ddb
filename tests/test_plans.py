"""Physical plans: pruning, broadcast, partial top-1, single shuffles and no Python UDF."""

from __future__ import annotations

import re
import tempfile

from fleetlake.operators import rollups as R
from fleetlake.operators import views as V
from fleetlake.operators.messages import accepted_readings, classify
from fleetlake.operators.merge import merge_series
from fleetlake.plans import history_jobs, store
from fleetlake.plans.ingest import Store, add_rows, read_series
from fleetlake.schemas import READING_VALUES
from fleetlake.sources import read_table


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def exchanges(text: str) -> int:
    return len(re.findall(r"Exchange (hashpartitioning|rangepartitioning|RoundRobinPartitioning|SinglePartition)", text))


def test_judging_broadcasts_the_registry_and_has_no_python(spark, sf001):
    judged = classify(read_table(spark, sf001, "messages"), read_table(spark, sf001, "devices"))
    text = plan(judged)
    assert "BroadcastHashJoin" in text
    assert "Python" not in text and "ArrowEval" not in text


def test_latest_rows_limit_before_the_shuffle(spark, sf001):
    text = plan(V.device_health(read_table(spark, sf001, "device_heartbeats"), "2024-03-25T00:00:00Z"))
    before_exchange = text.split("Exchange")[-1]
    assert "WindowGroupLimit" in before_exchange


def test_rollup_shuffles_once(spark, sf001):
    text = plan(R.rollup_hourly(read_table(spark, sf001, "sensor_data")))
    assert exchanges(text) == 1


def test_time_range_reads_only_its_days(spark, sf001):
    st = Store(tempfile.mkdtemp(prefix="fleetlake-plan-"))
    add_rows(spark, st, "sensor_data", read_table(spark, sf001, "sensor_data"))
    ranged = store.time_range(read_series(spark, st, "sensor_data"), "2024-03-18T00:00:00Z", "2024-03-25T00:00:00Z")
    text = plan(ranged)
    assert re.search(r"PartitionFilters: \[[^\]]*day", text)


def test_merge_combines_before_its_one_shuffle(spark, sf001):
    judged = classify(read_table(spark, sf001, "messages"), read_table(spark, sf001, "devices")).cache()
    text = plan(merge_series(read_table(spark, sf001, "sensor_data"), accepted_readings(judged), READING_VALUES)).split("InMemoryRelation")[0]
    assert exchanges(text) == 1 and "partial_max" in text.split("Exchange")[1]
    judged.unpersist()


def test_sensor_bias_judges_each_message_once(spark, sf001):
    assert len(re.findall(r"ReadSchema: struct<topic:string,payload", plan(history_jobs.sensor_bias(spark, sf001)))) == 1
