"""Tokenising text and counting words: final counts, running counts, count windows, filters.

Final counts are one ``groupBy`` whose partial aggregation combines hot words map-side before the
shuffle. Running counts and count windows use the bucketed two-pass scan of
:mod:`keyflow.operators.ordered`, so a word as common as ``the`` never lands in a single task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyflow.functions.text import split_ascii_whitespace, split_single_space, strip_controls
from keyflow.operators import ordered


def tokens_single_space(df: DataFrame, text: str, keep: Sequence[str] = (),
                        token: str = "token", pos: str = "pos") -> DataFrame:
    """One row per piece of ``text`` split at single spaces (trailing empty pieces removed).

    Empty pieces from leading or doubled spaces are kept; ``pos`` is the 0-based piece index.
    """
    return df.select(*keep, F.posexplode(split_single_space(F.col(text))).alias(pos, token))


def tokens_whitespace(df: DataFrame, text: str, keep: Sequence[str] = (),
                      token: str = "token", pos: str = "pos") -> DataFrame:
    """Non-empty pieces of ``text`` split at single ASCII whitespace characters.

    ``pos`` is the index in the split before empty pieces are dropped.
    """
    return (df.select(*keep, F.posexplode(split_ascii_whitespace(F.col(text))).alias(pos, token))
            .filter(F.col(token) != ""))


def drop_empty(df: DataFrame, token: str = "token") -> DataFrame:
    """Drop empty tokens."""
    return df.filter(F.col(token) != "")


def count_words(tokens: DataFrame, token: str = "token", word: str = "word",
                n: str = "n") -> DataFrame:
    """One row per distinct token with its number of occurrences (a grouped sum of ones)."""
    return tokens.groupBy(F.col(token).alias(word)).agg(F.count(F.lit(1)).alias(n))


def running_word_count(tokens: DataFrame, order: Sequence[str], bucket: Column,
                       token: str = "token", n: str = "n") -> DataFrame:
    """For every token, the number of occurrences of its word up to and including it."""
    return ordered.running(tokens, [token], order, bucket, how="count", out=n)


def first_value_pairs(tokens: DataFrame, token: str = "token", n: str = "n") -> DataFrame:
    """A keyed rolling reduce that keeps the first value: every token becomes ``(token, 1)``.

    Keeping the first of a run of ones is always one, so no shuffle or state is needed.
    """
    return tokens.withColumn(n, F.lit(1))


def drop_stopwords(tokens: DataFrame, words: Sequence[str] = ("hello",),
                   token: str = "token") -> DataFrame:
    """Drop tokens equal to one of ``words`` after trimming control characters, ignoring case."""
    folded = F.lower(strip_controls(F.col(token)))
    return tokens.filter(~folded.isin([w.lower() for w in words]))


def prefix_tokens(tokens: DataFrame, prefix: str = "new: ", token: str = "token",
                  out: str = "value") -> DataFrame:
    """Render each token as ``prefix + token``."""
    return tokens.withColumn(out, F.concat(F.lit(prefix), F.col(token)))


def count_windows(df: DataFrame, keys: Sequence[str], order: Sequence[str], bucket: Column,
                  size: int, value: str | None = None, *, win: str = "win",
                  out: str = "n") -> DataFrame:
    """Sum each consecutive run of ``size`` rows per key; an incomplete last run is not emitted.

    With ``value`` None each row counts as one. The window number is ``(ordinal - 1) div size``,
    so after the ordinal the grouping key spreads a hot key over many groups.
    """
    numbered = ordered.ordinal(df, keys, order, bucket, out="__ord")
    numbered = numbered.withColumn(win, F.floor((F.col("__ord") - 1) / size).cast("bigint"))
    summed = F.count(F.lit(1)) if value is None else F.sum(F.col(value).cast("bigint"))
    return (numbered.groupBy(*keys, win)
            .agg(summed.cast("bigint").alias(out), F.count(F.lit(1)).alias("__rows"))
            .filter(F.col("__rows") == size)
            .drop("__rows"))
