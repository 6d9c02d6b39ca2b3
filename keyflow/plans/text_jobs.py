"""Word-count jobs over ``text_lines`` (path, line_no, line).

Lines are ordered by ``(path, line_no)`` and tokens within a line by ``pos``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.operators import ordered, tokens
from keyflow.session import prepare
from keyflow.sources.streams import text_lines
from keyflow.sources.tables import read_table

LINE_KEYS = ("path", "line_no")
TOKEN_ORDER = ("path", "line_no", "pos")


def _lines(spark: SparkSession, root: str) -> DataFrame:
    prepare(spark)
    return read_table(spark, root, "text_lines")


def word_count(spark: SparkSession, root: str) -> DataFrame:
    """Occurrences of each non-empty token, lines split at ASCII whitespace: ``word, n``."""
    toks = tokens.tokens_whitespace(_lines(spark, root), "line")
    return tokens.count_words(toks)


def batch_word_count(spark: SparkSession, root: str) -> DataFrame:
    """Occurrences of each token, lines split at single spaces, empty tokens included."""
    toks = tokens.tokens_single_space(_lines(spark, root), "line")
    return tokens.count_words(toks)


def count_words_in_files(spark: SparkSession, folder: str) -> DataFrame:
    """The batch word count of all text files below ``folder``: ``word, n``."""
    return tokens.count_words(tokens.tokens_single_space(text_lines(spark, folder), "line"))


def stopword_token_filter(spark: SparkSession, root: str) -> DataFrame:
    """Single-space tokens except those equal to ``hello`` after trimming, ignoring case."""
    toks = tokens.tokens_single_space(_lines(spark, root), "line", keep=LINE_KEYS)
    return tokens.drop_stopwords(toks, ("hello",)).select("path", "line_no", "pos", "token")


def running_word_count(spark: SparkSession, root: str) -> DataFrame:
    """Batch replay of the streaming word count: each non-empty token with its word's count so far.

    Order is ``(path, line_no, pos)``; buckets are runs of lines of one file.
    """
    toks = tokens.tokens_whitespace(_lines(spark, root), "line", keep=LINE_KEYS)
    counted = tokens.running_word_count(toks, TOKEN_ORDER, ordered.line_bucket())
    return counted.select("path", "line_no", "pos", F.col("token").alias("word"), "n")


def word_count_windows(spark: SparkSession, root: str, size: int = 2) -> DataFrame:
    """Per single-space token, the sum of each full run of ``size`` occurrences: ``word, win, n``."""
    toks = tokens.tokens_single_space(_lines(spark, root), "line", keep=LINE_KEYS)
    wins = tokens.count_windows(toks, ["token"], TOKEN_ORDER, ordered.line_bucket(), size)
    return wins.select(F.col("token").alias("word"), "win", "n")


def word_count_windows_four(spark: SparkSession, root: str) -> DataFrame:
    """The count-window job with runs of four occurrences."""
    return word_count_windows(spark, root, 4)


# DuckDB statements over the same tables (views named after them) that state the results above.
_SPLIT_SPACE = ("CASE WHEN line = '' THEN [''] WHEN rtrim(line, ' ') = '' THEN []::VARCHAR[] "
                "ELSE string_split(rtrim(line, ' '), ' ') END")
_SPLIT_WS = "regexp_split_to_array(line, '[ \\t\\n\\v\\f\\r]')"

WORD_COUNT_SQL = f"""
SELECT word, count(*)::BIGINT AS n
FROM (SELECT unnest({_SPLIT_WS}) AS word FROM text_lines)
WHERE word <> '' GROUP BY word
"""

BATCH_WORD_COUNT_SQL = f"""
SELECT word, count(*)::BIGINT AS n
FROM (SELECT unnest({_SPLIT_SPACE}) AS word FROM text_lines)
GROUP BY word
"""

STOPWORD_TOKEN_FILTER_SQL = f"""
WITH s AS (SELECT path, line_no, {_SPLIT_SPACE} AS a FROM text_lines),
t AS (SELECT path, line_no, unnest(range(len(a)))::INTEGER AS pos, unnest(a) AS token FROM s)
SELECT path, line_no, pos, token FROM t
WHERE lower(regexp_replace(token, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g')) <> 'hello'
"""

RUNNING_WORD_COUNT_SQL = f"""
WITH s AS (SELECT path, line_no, {_SPLIT_WS} AS a FROM text_lines),
t AS (SELECT path, line_no, unnest(range(len(a)))::INTEGER AS pos, unnest(a) AS word FROM s)
SELECT path, line_no, pos, word,
       count(*) OVER (PARTITION BY word ORDER BY path, line_no, pos
                      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)::BIGINT AS n
FROM t WHERE word <> ''
"""


def _count_windows_sql(size: int) -> str:
    return f"""
WITH s AS (SELECT path, line_no, {_SPLIT_SPACE} AS a FROM text_lines),
t AS (SELECT path, line_no, unnest(range(len(a))) AS pos, unnest(a) AS word FROM s),
o AS (SELECT word, (row_number() OVER (PARTITION BY word ORDER BY path, line_no, pos) - 1)
                   // {size} AS win FROM t)
SELECT word, win::BIGINT AS win, count(*)::BIGINT AS n FROM o GROUP BY word, win
HAVING count(*) = {size}
"""


WORD_COUNT_WINDOWS_SQL = _count_windows_sql(2)
WORD_COUNT_WINDOWS_FOUR_SQL = _count_windows_sql(4)
