from keyflow.plans import text_jobs
from tests.conftest import assert_same, duck


def test_word_count_matches_sql(spark, root):
    assert_same(text_jobs.word_count(spark, root), duck(root), text_jobs.WORD_COUNT_SQL)


def test_batch_word_count_matches_sql(spark, root):
    assert_same(text_jobs.batch_word_count(spark, root), duck(root), text_jobs.BATCH_WORD_COUNT_SQL)


def test_stopword_filter_matches_sql(spark, root):
    assert_same(text_jobs.stopword_token_filter(spark, root), duck(root),
                text_jobs.STOPWORD_TOKEN_FILTER_SQL)


def test_running_word_count_matches_sql(spark, root):
    assert_same(text_jobs.running_word_count(spark, root), duck(root),
                text_jobs.RUNNING_WORD_COUNT_SQL)


def test_count_windows_match_sql(spark, root):
    assert_same(text_jobs.word_count_windows(spark, root), duck(root),
                text_jobs.WORD_COUNT_WINDOWS_SQL)
    assert_same(text_jobs.word_count_windows_four(spark, root), duck(root),
                text_jobs.WORD_COUNT_WINDOWS_FOUR_SQL)
