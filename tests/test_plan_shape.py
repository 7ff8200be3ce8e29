"""Physical plans: one JSON parse per message, no shuffle and no Python in the consumer."""

from __future__ import annotations

from postwire.plans.consumer import consume
from postwire.operators.authors import breakout_posts
from postwire.operators.engagement import author_engagement_summary, repeated_post_ids


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _shuffles_with(df, column: str) -> int:
    """How many different shuffles carry ``column``, as ``name:`` or ``:type``; one whose result is used twice counts once."""
    found = set()

    def walk(node):
        if node.nodeName() == "Exchange" and column in node.schema().catalogString():
            found.add(node.canonicalized().hashCode())
        for i in range(node.children().size()):
            walk(node.children().apply(i))

    walk(df._jdf.queryExecution().executedPlan().initialPlan())
    return len(found)


def test_consumer_parses_once_without_exchange(spark, sf001):
    raw = spark.read.parquet(f"{sf001}/raw_topic.parquet")
    plan = _plan(consume(raw))
    assert plan.count("from_json") == 1
    assert "Exchange" not in plan
    assert "Python" not in plan and "ArrowEval" not in plan


def test_aggregation_combines_before_the_shuffle(spark, sf001):
    raw = spark.read.parquet(f"{sf001}/raw_topic.parquet")
    plan = _plan(author_engagement_summary(raw))
    assert plan.count("from_json") == 1
    assert "partial_count" in plan


def test_scan_reads_only_needed_columns(spark, sf001):
    posts = spark.read.parquet(f"{sf001}/posts.parquet")
    from postwire.functions.filters import filter_engagement
    plan = _plan(filter_engagement(posts).select("likes"))
    assert "PushedFilters: [IsNotNull(likes), IsNotNull(retweets), GreaterThan(likes,10000)" in plan
    assert "ReadSchema: struct<retweets:int,likes:int>" in plan


def test_texts_stay_out_of_the_deduplication_shuffle(spark, sf001):
    from postwire.operators import engagement, sketches, text
    raw = spark.read.parquet(f"{sf001}/raw_topic.parquet")
    phrases = spark.read.parquet(f"{sf001}/phrases.parquet")
    for report in (text.hashtag_counts(raw), text.hashtag_trends_by_day(raw), text.mention_counts(raw),
                   engagement.text_length_profile(raw), engagement.phrase_usage(raw, phrases),
                   sketches.approx_distinct_texts(raw)):
        aggregated = [line for line in _plan(report).splitlines() if "HashAggregate(" in line or "SortAggregate(" in line]
        assert aggregated and not any("text#" in line for line in aggregated)


def test_author_histories_are_not_broadcast(spark, sf001):
    plan = _plan(breakout_posts(spark.read.parquet(f"{sf001}/raw_topic.parquet")))
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_messages_are_shuffled_once_for_breakouts(spark, sf001):
    assert _shuffles_with(breakout_posts(spark.read.parquet(f"{sf001}/raw_topic.parquet")), "offset:") == 1


def test_slots_are_made_behind_the_shuffles_of_breakouts(spark, sf001):
    breakouts = breakout_posts(spark.read.parquet(f"{sf001}/raw_topic.parquet"))
    assert _shuffles_with(breakouts, "slot:") == 0
    assert _shuffles_with(breakouts, "author_id:") == 3  # messages, hours, and busy hours: none is shuffled again by slot


def test_payload_digests_stay_out_of_the_totals_per_post_id(spark, sf001):
    """They are needed to find copies and to compare an author's payloads."""
    assert _shuffles_with(repeated_post_ids(spark.read.parquet(f"{sf001}/raw_topic.parquet")), ":binary") == 2


def test_one_sort_finds_copies_and_groups_messages_by_post_id(spark, sf001):
    """The other sort is behind the shuffle by id and author."""
    assert _plan(repeated_post_ids(spark.read.parquet(f"{sf001}/raw_topic.parquet"))).count("- Sort [") == 2
