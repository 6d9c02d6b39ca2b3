"""Jobs built from callers' functions, against brute-force or built-in equivalents."""

import math

from pyspark.sql import functions as F

from keyflow.operators import lines
from keyflow.plans import udf_jobs, visit_jobs
from keyflow.sources.tables import read_table
from tests.conftest import rows_of_spark


def _rows(df, cols=None):
    cols = cols or df.columns
    return rows_of_spark(df, cols)


def test_user_row_functions_match_python(spark, root):
    got = udf_jobs.user_row_functions(spark, root)
    text = read_table(spark, root, "text_lines").toPandas()
    want = [(r.path, r.line_no, pos, tok, len(tok)) for r in text.itertuples()
            if "hello" in r.line.lower() for pos, tok in enumerate(r.line.split())]
    assert sorted(tuple(x) for x in got.toPandas().itertuples(index=False)) == sorted(want)


def test_user_reduce_equals_window_maximum(spark, root):
    assert _rows(udf_jobs.user_reduce(spark, root)) == \
        _rows(visit_jobs.sliding_visit_max_all(spark, root))


def test_keyed_stateful_map_matches_python(spark, root):
    got = {r.seq: r for r in udf_jobs.keyed_stateful_map(spark, root).collect()}
    readings = lines.sensor_readings(read_table(spark, root, "sensor_lines")).collect()
    state = {}
    expected = {}
    for r in sorted(readings, key=lambda x: x.seq):
        n, last = state.get(r.id, (0, None))
        expected[r.seq] = (r.id, n + 1, last)
        state[r.id] = (n + 1, r.temperature)
    assert set(got) == set(expected)
    for seq, (sid, n, last) in expected.items():
        row = got[seq]
        assert (row.id, row.n) == (sid, n)
        if last is None:
            assert row.previous is None
        elif math.isnan(last):
            assert math.isnan(row.previous)
        else:
            assert row.previous == last


def test_user_source_reads_whole_table(spark, root):
    assert _rows(udf_jobs.user_source(spark, root)) == \
        _rows(read_table(spark, root, "sensor_lines"))


def test_user_sink_receives_every_row(spark, root):
    got = udf_jobs.user_sink(spark, root)
    want = read_table(spark, root, "student_changes")
    assert _rows(got) == _rows(want.select(*got.columns))
    assert got.filter(F.col("seq").isNull()).count() == 0
