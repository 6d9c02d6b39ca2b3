import pytest

from keyflow.plans import student_jobs
from tests.conftest import assert_same, duck

NAMES = ["student_change_dedup", "drop_null_records", "gender_route", "gender_running_age",
         "student_partial_upsert", "student_history", "student_kv_upsert", "student_index_upsert",
         "student_json_publish", "student_json_round_trip", "student_list_print"]


@pytest.mark.parametrize("name", NAMES)
def test_student_job_matches_sql(spark, root, name):
    assert_same(getattr(student_jobs, name)(spark, root), duck(root),
                getattr(student_jobs, name.upper() + "_SQL"))


@pytest.mark.parametrize("name", NAMES)
def test_student_job_on_odd_rows(spark, odd_root, name):
    assert_same(getattr(student_jobs, name)(spark, odd_root), duck(odd_root),
                getattr(student_jobs, name.upper() + "_SQL"))
