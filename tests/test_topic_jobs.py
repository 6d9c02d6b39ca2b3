import pytest

from keyflow.plans import topic_jobs
from tests.conftest import assert_same, duck

NAMES = ["topic_replay_dedup", "topic_token_pairs", "topic_prefix_relay",
         "topic_running_word_count", "ledger_value_extract", "roster_json_decode",
         "stamp_ingest_time"]


@pytest.mark.parametrize("name", NAMES)
def test_topic_job_matches_sql(spark, root, name):
    assert_same(getattr(topic_jobs, name)(spark, root), duck(root),
                getattr(topic_jobs, name.upper() + "_SQL"))


@pytest.mark.parametrize("name", NAMES)
def test_topic_job_on_odd_rows(spark, odd_root, name):
    assert_same(getattr(topic_jobs, name)(spark, odd_root), duck(odd_root),
                getattr(topic_jobs, name.upper() + "_SQL"))
