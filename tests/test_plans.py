"""Test the physical plan properties that affect performance at scale."""

import re

import pytest

from quaymill.operators.clinic.audits import audit_hallucinations
from quaymill.operators.common.joins import shuffle_hash_join, skew_safe_join
from quaymill.operators.faq.chunking import build_index_rows
from quaymill.operators.retail.features import build_surge_features
from quaymill.operators.retail.sales import join_inventory
from quaymill.plans.clinic import queries as clinic
from quaymill.plans.content import queries as content
from quaymill.plans.retail import queries as retail
from quaymill.plans.retail.jobs import read_feeds
from quaymill.sources.readers import read_table, read_tables
from tests.support import get_physical_plan


@pytest.fixture
def no_broadcasts(spark):
    """Disable automatic broadcast joins so that queries are planned as if every table were large."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def count_shuffles(plan: str) -> int:
    return len(re.findall(r"\bExchange ", plan))


def test_rolling_windows_share_one_shuffle_after_deduplication(spark, tables):
    assert (
        count_shuffles(get_physical_plan(retail.sales_rolling_features(spark, tables)))
        == 2
    )


def test_features_are_not_reshuffled_when_broadcasts_are_disabled(
    spark, tables, no_broadcasts
):
    plan = get_physical_plan(build_surge_features(read_feeds(spark, tables)))
    assert count_shuffles(plan[: plan.index("FileScan")]) == 1
    assert not re.search("Python|Cartesian|Broadcast", plan)


@pytest.mark.parametrize(
    "query",
    [
        retail.issued_alerts,
        retail.store_alert_features,
        retail.event_exposure,
        clinic.double_bookings,
        clinic.route_intents,
    ],
    ids=lambda query: query.__name__,
)
def test_range_distance_and_phrase_joins_are_equi_joins(
    spark, tables, no_broadcasts, query
):
    assert not re.search(
        "Python|Cartesian|Broadcast", get_physical_plan(query(spark, tables))
    )


def test_rubric_scoring_uses_single_scan_without_shuffles_or_python_udfs(spark, tables):
    plan = get_physical_plan(content.post_rubric_scores(spark, tables))
    assert (count_shuffles(plan), plan.count("FileScan"), "Python" in plan) == (
        0,
        1,
        False,
    )


def test_booking_effort_prunes_turns_to_timestamps(spark, tables, capsys):
    clinic.booking_effort_approx(spark, tables).explain("formatted")
    plan = capsys.readouterr().out
    assert (
        "turns:array<struct<ts:timestamp_ntz>>" in plan and "IsNull(script_id)" in plan
    )


def test_skew_safe_join_splits_hot_key_when_joining_to_aggregate(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    skewed_df = session.range(100_000, numPartitions=8).selectExpr(
        "id", "if(id % 10 > 0, -1, id) AS key"
    )
    joined = skew_safe_join(skewed_df, skewed_df.groupBy("key").count(), ["key"])
    assert joined.toArrow().num_rows == 100_000
    assert "skew=true" in get_physical_plan(joined)


def test_chunk_explode_excludes_html_column(spark, tables):
    plan = get_physical_plan(build_index_rows(read_table(spark, tables, "faq_pages")))
    (generate_node,) = [line for line in plan.splitlines() if "Generate" in line]
    assert "html" not in generate_node


def test_audit_scans_conversations_twice_and_explodes_turns_once(spark, tables):
    inputs = read_tables(spark, tables, "chat_sessions", "clinic_calendar", "glossary")
    plan = get_physical_plan(audit_hallucinations(*inputs))
    assert (plan.count("FileScan parquet [conv_id"), plan.count("posexplode(")) == (
        2,
        1,
    )


def test_features_omit_stock_columns_without_inventory_feed(spark, tables):
    feeds = read_feeds(spark, tables)
    missing_columns = set(build_surge_features(feeds).columns) - set(
        build_surge_features(feeds.without_stock()).columns
    )
    assert missing_columns == {
        "on_hand_units",
        "incoming_units",
        "stockouts",
        "stock_cover_days",
    }


def test_inventory_join_shuffles_once_before_aggregation(spark, tables):
    plan = get_physical_plan(
        join_inventory(*read_tables(spark, tables, "daily_sales", "inventory"))
    )
    assert (
        count_shuffles(plan) == 1 and "Aggregate" not in plan.partition("Exchange ")[2]
    )


def test_shuffle_hash_join_avoids_sort(spark, no_broadcasts):
    joined = shuffle_hash_join(
        spark.range(3),
        spark.range(2).selectExpr("id", "id + 5 AS flag"),
        ["id"],
        "left",
    )
    assert (
        "Sort" not in get_physical_plan(joined)
        and count_shuffles(get_physical_plan(joined)) == 2
    )
    assert sorted(map(tuple, joined.collect())) == [(0, 5), (1, 6), (2, None)]


def test_daily_alert_lookup_avoids_interpreted_higher_order_functions(
    spark, tables, no_broadcasts
):
    plan = get_physical_plan(build_surge_features(read_feeds(spark, tables)))
    assert "lambdafunction" not in plan[: plan.index("FileScan")]
