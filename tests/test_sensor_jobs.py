import pytest

from keyflow.operators import alerts, ordered
from keyflow.plans import sensor_jobs
from tests.conftest import assert_same, duck

CASES = [
    ("parse_sensor_lines", sensor_jobs.PARSE_SENSOR_LINES_SQL),
    ("sensor_line_quarantine", sensor_jobs.SENSOR_LINE_QUARANTINE_SQL),
    ("keyed_sequence", sensor_jobs.KEYED_SEQUENCE_SQL),
    ("sensor_last_state", sensor_jobs.SENSOR_LAST_STATE_SQL),
    ("sensor_jump_alert_zero", sensor_jobs.SENSOR_JUMP_ALERT_ZERO_SQL),
    ("sensor_jump_alert", sensor_jobs.SENSOR_JUMP_ALERT_SQL),
    ("sensor_rise_alert", sensor_jobs.SENSOR_RISE_ALERT_SQL),
    ("sensor_rise_alert_event_clock", sensor_jobs.SENSOR_RISE_ALERT_EVENT_CLOCK_SQL),
    ("sensor_silences", sensor_jobs.SENSOR_SILENCE_ALERT_SQL),
    ("sensor_daily_report", sensor_jobs.SENSOR_DAILY_REPORT_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_sensor_job_matches_sql(spark, root, name, sql):
    assert_same(getattr(sensor_jobs, name)(spark, root), duck(root), sql)


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_sensor_job_on_odd_rows(spark, odd_root, name, sql):
    assert_same(getattr(sensor_jobs, name)(spark, odd_root), duck(odd_root), sql)


def test_previous_readings_are_found_without_sorting_twice(spark, root):
    plan = sensor_jobs.sensor_jump_alert(spark, root)._jdf.queryExecution().executedPlan().toString()
    assert "HashAggregate" in plan and "SortAggregate" not in plan


def test_silences_are_found_in_one_scan(spark, root):
    plan = sensor_jobs.sensor_silences(spark, root)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Scan ExistingRDD") == 2, "rows and bucket totals"
    assert "SortAggregate" not in plan


def test_silences_of_odd_readings(spark):
    """Ids that are null or empty, a clock not known yet, the lowest seq, a silence told before and a reading that comes twice."""
    lowest = -(1 << 63)
    rows = [(None, 1, 0, False), (None, 5, 20, False), ("", 2, 0, False), ("", 3, 5, False), ("a", 4, None, False), ("a", 6, 95, False),
            ("b", lowest, 0, True), ("b", 7, 50, False), ("c", 8, 10, False), ("c", 8, 10, False)]
    readings = spark.createDataFrame(rows, "id string, seq bigint, clock bigint, told boolean")
    found = alerts.silences(readings, ordered.seq_bucket("seq", 2), 100, 10).collect()
    silent = {(r.id, r.seq) for r in found if r.silent}
    assert silent == {(None, 1), (None, 5), ("", 3), ("b", lowest), ("b", 7), ("c", 8)}
    assert {(r.id, r.seq) for r in found if r.last} == {(None, 5), ("", 3), ("a", 6), ("b", 7), ("c", 8)}
    assert len(found) == 7


def test_daily_report_shuffles_readings_by_sensor_once(spark, root, monkeypatch):
    """Jumps and rises both scan the rows that were dealt for them."""
    dealt = []
    for name in ("jump_alerts", "rise_alerts"):
        def found(readings, *args, find=getattr(alerts, name), **more):
            dealt.append(ordered.KEY in readings.columns and readings.storageLevel.useDisk)
            return find(readings, *args, **more)
        monkeypatch.setattr(alerts, name, found)
    sensor_jobs.sensor_daily_report(spark, root)
    assert dealt == [True, True]


def test_rise_alerts_shuffle_readings_by_sensor_once(spark, root, monkeypatch):
    scanned, scan = [], ordered.scan

    def seen(prepared, *args):
        scanned.append(prepared.storageLevel.useDisk)
        return scan(prepared, *args)

    monkeypatch.setattr(ordered, "scan", seen)
    sensor_jobs.sensor_rise_alert_event_clock(spark, root)
    assert scanned == [False, True], "the second scan reads what the first one left in place"


def test_rise_alerts_of_odd_readings(spark):
    """Ids that are null or empty, a reading that comes twice, and one that isn't a number."""
    rows = [(None, 1, 1.0, 0), (None, 4, 2.0, 1), ("", 2, 1.0, 0), ("", 2, 1.0, 0), ("", 5, 2.0, 3),
            ("n", 3, float("nan"), 0), ("n", 6, 1.0, 0), ("n", 7, 2.0, 10)]
    readings = spark.createDataFrame(rows, "id string, seq bigint, temperature double, clock bigint")
    found = alerts.rise_alerts(readings, ordered.seq_bucket("seq", 2), readings["clock"], 5).collect()
    assert {(r.id, r.fired) for r in found} == {(None, 6), ("", 8), ("n", 15)} and len(found) == 3
