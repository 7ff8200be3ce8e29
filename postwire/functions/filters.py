"""The consumer's predicate and projection, as DataFrame transforms.

Days are judged on the wall-clock date of ``created_at`` (a TIMESTAMP_NTZ), so the
result never depends on the session time zone. A null in a tested field drops
the row. Each transform works on batch and streaming DataFrames alike.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postwire.schema import DEFAULT_DAYS, DEFAULT_LIKES_OVER, DEFAULT_RETWEETS_OVER, PROCESSED_COLUMNS

# Spark's dayofweek numbering: Sunday is 1, Saturday is 7.
DAY_NUMBERS = {"Sun": 1, "Mon": 2, "Tue": 3, "Wed": 4, "Thu": 5, "Fri": 6, "Sat": 7}


def _day_numbers(days: Iterable[str]) -> list[int]:
    numbers = []
    for day in days:
        key = day[:3].title()
        if key not in DAY_NUMBERS:
            raise ValueError(f"unknown day name: {day!r}")
        numbers.append(DAY_NUMBERS[key])
    return sorted(set(numbers))


def on_days(created_at: Column, days: Iterable[str] = DEFAULT_DAYS) -> Column:
    """True when the wall-clock date of ``created_at`` falls on one of ``days``; null stays null."""
    return F.dayofweek(created_at).isin(_day_numbers(days))


def above_engagement(likes: Column, retweets: Column,
                     likes_over: int = DEFAULT_LIKES_OVER, retweets_over: int = DEFAULT_RETWEETS_OVER) -> Column:
    """Strictly above both thresholds; null when either value is null."""
    return (likes > F.lit(likes_over)) & (retweets > F.lit(retweets_over))


def popular(created_at: Column, likes: Column, retweets: Column, days: Iterable[str] = DEFAULT_DAYS,
            likes_over: int = DEFAULT_LIKES_OVER, retweets_over: int = DEFAULT_RETWEETS_OVER) -> Column:
    """The consumer's full predicate as a non-null boolean (a null in any field is false)."""
    test = on_days(created_at, days) & above_engagement(likes, retweets, likes_over, retweets_over)
    return F.coalesce(test, F.lit(False))


def filter_weekday(posts: DataFrame, days: Iterable[str] = DEFAULT_DAYS) -> DataFrame:
    """Keep posts created on ``days`` (default Monday to Thursday)."""
    return posts.where(on_days(F.col("created_at"), days))


def filter_engagement(posts: DataFrame, likes_over: int = DEFAULT_LIKES_OVER,
                      retweets_over: int = DEFAULT_RETWEETS_OVER) -> DataFrame:
    """Keep posts strictly above both engagement thresholds."""
    return posts.where(above_engagement(F.col("likes"), F.col("retweets"), likes_over, retweets_over))


def filter_popular_weekday(posts: DataFrame, days: Iterable[str] = DEFAULT_DAYS,
                           likes_over: int = DEFAULT_LIKES_OVER,
                           retweets_over: int = DEFAULT_RETWEETS_OVER) -> DataFrame:
    """The consumer's whole predicate; Catalyst merges the two filters into one."""
    return filter_engagement(filter_weekday(posts, days), likes_over, retweets_over)


def project_processed(posts: DataFrame) -> DataFrame:
    """The five output columns in the consumer's order."""
    return posts.select(*PROCESSED_COLUMNS)


# Reference SQL (DuckDB) for the transforms above over the ``posts`` table,
# used to test them; ISO day numbers run 1 = Monday .. 7 = Sunday.
FILTER_WEEKDAY_SQL = "SELECT * FROM posts WHERE isodow(created_at) <= 4"
FILTER_ENGAGEMENT_SQL = "SELECT * FROM posts WHERE likes > 10000 AND retweets > 1000"
FILTER_POPULAR_WEEKDAY_SQL = (
    "SELECT * FROM posts WHERE isodow(created_at) <= 4 AND likes > 10000 AND retweets > 1000"
)
PROJECT_PROCESSED_SQL = "SELECT author_id, created_at, likes, retweets, text FROM posts"
