import random

import pytest
from pyspark.sql import functions as F

from keyflow.operators import event_windows as ew
from keyflow.operators import ordered
from keyflow.plans import stream_jobs, visit_jobs
from keyflow.session import run_folder
from tests.conftest import assert_same, duck, rows_of_spark

NAMES = ["parse_visit_lines", "visit_line_quarantine", "sliding_visit_max", "sliding_visit_max_all",
         "tumbling_visit_max", "periodic_watermark_visit_max", "marker_watermark_visit_max",
         "late_visit_rows", "visit_watermark_trace", "visit_count_windows", "visit_sessions",
         "hourly_top_visitors"]


@pytest.mark.parametrize("name", NAMES)
def test_visit_job_matches_sql(spark, root, name):
    assert_same(getattr(visit_jobs, name)(spark, root), duck(root),
                getattr(visit_jobs, name.upper() + "_SQL"))


@pytest.mark.parametrize("name", NAMES)
def test_visit_job_on_odd_rows(spark, odd_root, name):
    assert_same(getattr(visit_jobs, name)(spark, odd_root), duck(odd_root),
                getattr(visit_jobs, name.upper() + "_SQL"))


@pytest.mark.parametrize("size, slide", [(15, 5), (15, 4), (15, 15), (3, 7)])
def test_windows_are_made_from_sorted_panes(spark, size, slide):
    rng = random.Random(size * slide)
    panes = [(rng.choice("ab"), rng.randrange(-20, 60) * slide, rng.randint(1, -(-size // slide)), rng.randrange(99)) for _ in range(120)]
    want = {}
    for key, pane, windows, value in panes:
        for start in range(pane, pane - windows * slide, -slide):
            want[key, start] = max(value, want.get((key, start), 0))
    rows = spark.createDataFrame(panes, "id string, pane bigint, windows int, max_count int")
    got = ew.merge_panes(rows, size, slide, span_us=40)
    found = got.selectExpr("id", "unix_micros(window_start)", "unix_micros(window_end)", "max_count").collect()
    assert sorted(map(tuple, found)) == sorted((key, start, start + size, value) for (key, start), value in want.items())
    assert "Aggregate" not in got._jdf.queryExecution().executedPlan().toString()


def test_windows_take_more_tasks_for_more_visits(spark, monkeypatch):
    monkeypatch.setattr(ordered, "tasks_for", lambda rows: -(-rows // 1000))
    folder, run = run_folder(spark, "visits"), run_folder(spark, "marked")
    line = F.format_string("%d %d %d", F.col("seq") % 7, F.col("seq") % 11, F.lit(1_772_409_600) + F.col("seq"))  # made up for this test
    spark.range(5000).select(F.col("id").alias("seq"), F.timestamp_seconds("id").alias("received_at")).withColumn(
        "line", line).write.parquet(f"{folder}/visit_lines.parquet")
    got = visit_jobs.marker_watermark_visit_max(spark, folder)
    assert got.rdd.getNumPartitions() == 5
    streamed = stream_jobs.streaming_marker_visit_max(spark, folder, run=run)
    assert len(spark.read.parquet(f"{run}/windows").inputFiles()) > 1
    assert rows_of_spark(streamed, got.columns) == rows_of_spark(got, got.columns)
