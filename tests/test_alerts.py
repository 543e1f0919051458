import math
import random

import pytest
from pyspark.sql import functions as F

from quaymill.functions.geo import haversine_km
from quaymill.operators.retail.alerts import build_daily_alert_features
from quaymill.operators.retail.exposure import simulate_event_uplift
from quaymill.plans.retail import queries, sql
from tests.rows import make_event, make_sale, make_sales_series, make_sku, make_store
from tests.support import (
    assert_same_rows,
    create_input_df,
    run_sql,
    collect_sorted_rows,
    write_inputs,
)


def compute_alert_features(spark, stores, events):
    sales_df = create_input_df(
        spark, "daily_sales", [make_sale(0, 1), make_sale(20, 1)]
    )
    features_df = build_daily_alert_features(
        create_input_df(spark, "stores", stores),
        create_input_df(spark, "disasters", events),
        sales_df,
    )
    return [
        (row.min_disaster_dist, row.active_severity)
        for row in features_df.orderBy("store_id", "date").collect()
    ]


def test_haversine_handles_antipodes_and_null_coordinates(spark):
    points_df = spark.createDataFrame(
        [(12.3, 45.6, -12.3, -134.4), (1.0, None, 1.0, 1.0)], list("abcd")
    )
    assert collect_sorted_rows(points_df.select(haversine_km(*"abcd"))) == [
        (None,),
        (pytest.approx(math.pi * 6371),),
    ]


def test_severity_expires_but_distance_does_not(spark):
    features = compute_alert_features(
        spark,
        [make_store(1)],
        [
            make_event(1, 0.0, 5.0, alert=7, severity=5),
            make_event(2, 0.0, 4.0, alert=9),
        ],
    )
    far_km = pytest.approx(555.975, abs=1e-3)
    near_km = pytest.approx(444.780, abs=1e-3)
    assert [features[day_offset] for day_offset in (6, 7, 9, 16, 17)] == [
        (9999, 0),
        (far_km, 0),
        (near_km, 3),
        (near_km, 3),
        (near_km, 0),
    ]


def test_null_and_large_distances_are_not_replaced_by_sentinel(spark):
    features = compute_alert_features(
        spark,
        [make_store(1)],
        [make_event(1, None, None, alert=1), make_event(2, 0.0, 170.0, alert=2)],
    )
    assert features[:3] == [(9999, 0), (None, 0), (pytest.approx(18903.1, abs=0.1), 0)]


def test_spatial_grid_join_misses_no_alerts_worldwide(spark, tmp_path):
    rng = random.Random(1)

    def sample_location():
        lat, lon, spread = rng.choice(
            [(0, 180, 8), (88, 0, 8), (-30, 20, 4), (0, 0, 180)]
        )
        return lat + rng.uniform(-spread, spread), lon + rng.uniform(-spread, spread)

    input_dir = write_inputs(
        tmp_path,
        stores=[make_store(store_id, *sample_location()) for store_id in range(300)],
        disasters=[
            make_event(
                event_id,
                *sample_location(),
                alert=rng.randrange(30),
                severity=rng.randrange(1, 6)
            )
            for event_id in range(200)
        ],
        daily_sales=[make_sale(-1, 1), make_sale(35, 1)],
    )
    assert_same_rows(
        queries.store_alert_features(spark, input_dir),
        run_sql(sql.STORE_ALERT_FEATURES, input_dir),
    )


def test_salting_with_many_shuffle_partitions_preserves_issued_alerts(spark, tables):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "120")
    assert_same_rows(
        queries.issued_alerts(session, tables), run_sql(sql.ISSUED_ALERTS, tables)
    )


def test_uplifts_compound_sequentially_for_relief_goods_only(spark):
    out_of_range_event = make_event(3, 0.0, 4.0, start=0, end=9)
    events = [
        make_event(2, 0.0, 1.0, start=2, end=3),
        make_event(1, 0.0, 1.0, start=1, end=2),
        out_of_range_event,
    ]
    scenario_df = simulate_event_uplift(
        create_input_df(
            spark,
            "daily_sales",
            make_sales_series([5] * 5) + make_sales_series([5] * 5, sku_id=2),
        ),
        create_input_df(spark, "stores", [make_store(1)]),
        create_input_df(spark, "skus", [make_sku(1), make_sku(2, "toys")]),
        create_input_df(spark, "disasters", events).withColumn("factor", F.lit(2.5)),
    )
    assert [
        row.scenario_units for row in scenario_df.orderBy("sku_id", "date").collect()
    ] == [5, 12, 30, 12, 5] + [5] * 5
