import random

import pytest

from quaymill.plans.retail import jobs, sql
from quaymill.sources.tables import Table
from tests.rows import (
    timestamp_at,
    day,
    make_event,
    make_sale,
    make_sales_series,
    make_sku,
    make_stock,
    make_store,
)
from tests.support import (
    assert_same_rows,
    create_input_df,
    run_sql,
    stopping_before_commit_of,
    collect_sorted_rows,
    write_inputs,
)


def test_ingest_quarantines_invalid_rows_with_reasons_and_is_idempotent(
    spark, tmp_path
):
    valid_sale = make_sale(0, -2, late=1)
    input_dir = write_inputs(
        tmp_path / "in",
        stores=[make_store(1), make_store(2, 91.0)],
        skus=[make_sku(1)],
        disasters=[],
        inventory=[make_stock(0, -1)],
        daily_sales=[
            make_sale(0, None),
            valid_sale,
            valid_sale,
            make_sale(1, None),
            make_sale(2, 1, price=-1.0),
            make_sale(3, 1, 7),
            make_sale(4, 1, 1, 7),
        ],
    )
    with stopping_before_commit_of("report"):
        jobs.ingest_feeds(spark, input_dir, str(tmp_path))
    report = jobs.ingest_feeds(spark, input_dir, str(tmp_path))
    assert collect_sorted_rows(report)[:2] == [
        ("daily_sales", 7, 2, 4, 1),
        ("disasters", 0, 0, 0, 0),
    ]
    assert_same_rows(
        jobs.read_clean_rows(spark, str(tmp_path), "daily_sales"),
        create_input_df(spark, "daily_sales", [valid_sale]),
    )
    quarantined = jobs.read_quarantined_rows(spark, str(tmp_path), "daily_sales")
    reasons = [row.reason for row in quarantined.orderBy("date").collect()]
    assert reasons == [
        "missing units",
        "negative price",
        "unknown store",
        "unknown SKU",
    ]


def test_merge_keeps_latest_load_regardless_of_arrival_order(spark, tmp_path):
    def merge(*rows):
        return collect_sorted_rows(
            jobs.merge_sales(
                create_input_df(spark, "daily_sales", rows), f"{tmp_path}/sales"
            ),
            "date",
            "units_sold",
        )

    assert merge(make_sale(0, None, late=50), make_sale(40, 4), make_sale(40, 4)) == [
        (day(0), None),
        (day(40), 4),
    ]
    with stopping_before_commit_of("sales"):
        merge(make_sale(40, 99, late=1))
    assert merge(make_sale(0, 1), make_sale(1, 2)) == [
        (day(0), None),
        (day(1), 2),
        (day(40), 4),
    ]


def test_incremental_load_rewrites_only_affected_date_partitions(spark, tmp_path):
    initial_files = jobs.merge_sales(
        create_input_df(spark, "daily_sales", make_sales_series([1, 2, 3])),
        str(tmp_path),
    ).inputFiles()
    merged = jobs.merge_sales(
        create_input_df(
            spark, "daily_sales", [make_sale(2, 9, late=1), make_sale(3, 4)]
        ),
        str(tmp_path),
    )
    assert collect_sorted_rows(merged, "units_sold") == [(1,), (2,), (4,), (9,)]
    assert len(set(initial_files) & set(merged.inputFiles())) == 2


def test_late_alerts_merge_without_sales_input_and_preserve_earlier_partitions(
    spark, tmp_path
):
    stores = [make_store(1), make_store(2, None)]
    initial_events = [make_event(1, 0.0, 9.0, alert=16)]
    sales = make_sales_series([3] * 60) + make_sales_series([3] * 60, store_id=2)
    write_inputs(tmp_path / "in", inventory=[], daily_sales=sales)
    input_dir = write_inputs(
        tmp_path / "in", stores=stores, skus=[make_sku(1)], disasters=initial_events
    )
    jobs.build_feature_table(spark, input_dir, str(tmp_path), refreshable=True)
    table = Table(spark, f"{tmp_path}/features", "date")
    early_dates = [day(offset) for offset in range(30)]
    early_files = table.read(early_dates).inputFiles()

    late_events = [make_event(2, 0.0, 1.0, alert=30, severity=5)] * 2 + [
        make_event(3, 0.0, 0.0)
    ]
    alerts_dir = write_inputs(
        tmp_path / "alerts", stores=stores, disasters=initial_events + late_events
    )
    with stopping_before_commit_of("features"):
        jobs.refresh_alert_features(spark, alerts_dir, str(tmp_path))
    for _ in range(2):
        merged = jobs.refresh_alert_features(spark, alerts_dir, str(tmp_path))
    assert_same_rows(
        merged,
        run_sql(
            sql.SURGE_FEATURES, write_inputs(tmp_path / "in", disasters=late_events)
        ),
    )
    geolocated_rows = merged.filter("store_id = 1").collect()
    features_by_date = {
        row.date: (round(row.min_disaster_dist), row.active_severity)
        for row in geolocated_rows
    }
    assert [features_by_date[day(n)] for n in (15, 29, 30, 37, 38)] == [
        (9999, 0),
        (1001, 0),
        (111, 5),
        (111, 5),
        (111, 0),
    ]
    assert table.version() == 2 and table.read(early_dates).inputFiles() == early_files


def test_feature_build_fails_on_duplicate_store_id(spark, tmp_path):
    stores = [make_store(1), make_store(1, region="North")]
    sales = make_sales_series([1] * 30)
    input_dir = write_inputs(
        tmp_path,
        stores=stores,
        skus=[make_sku(1)],
        disasters=[],
        inventory=[],
        daily_sales=sales,
    )
    with pytest.raises(Exception, match="listed more than once"):
        jobs.build_feature_table(spark, input_dir, f"{tmp_path}/out")


def test_incremental_refresh_matches_full_build_and_preserves_unaffected_partitions(
    spark, tmp_path
):
    rng = random.Random(3)
    long_series = [
        make_sale(offset, rng.randrange(9), sku_id=sku_id)
        for sku_id in (1, 2)
        for offset in range(110)
        if offset % 6
    ]
    short_series = [
        make_sale(offset, 3, sku_id=sku_id)
        for sku_id in (3, 4)
        for offset in range(85, 105)
    ]
    input_dir = write_inputs(
        tmp_path / "in",
        stores=[make_store(1)],
        skus=[make_sku(sku_id) for sku_id in range(1, 6)],
        disasters=[make_event(1, 0.0, 1.0, alert=90)],
        inventory=[make_stock(offset, 20) for offset in range(110)],
        daily_sales=long_series + short_series,
    )
    jobs.build_feature_table(spark, input_dir, str(tmp_path), refreshable=True)
    table = Table(spark, f"{tmp_path}/features", "date")
    unaffected_dates = [day(55), day(61), day(75)]
    unaffected_files = table.read(unaffected_dates).inputFiles()

    null_correction = make_sale(20, None, late=200)
    gap_backfill = make_sale(96, 90, sku_id=2, late=200)
    series_extensions = [
        make_sale(125, 1, sku_id=3, late=200),
        make_sale(83, 1, sku_id=4, late=200),
    ]
    new_series = [make_sale(offset, 2, sku_id=5, late=200) for offset in (90, 115)]
    late_sales = [null_correction, gap_backfill, *series_extensions, *new_series]
    write_inputs(
        tmp_path / "in", daily_sales=late_sales, inventory=[make_stock(60, 1, late=200)]
    )
    for _ in range(2):
        refreshed = jobs.refresh_feature_table(
            spark, input_dir, str(tmp_path), timestamp_at(days=200)
        )
        assert_same_rows(refreshed, run_sql(sql.SURGE_FEATURES, input_dir))
    assert (
        unaffected_files
        and table.read(unaffected_dates).inputFiles() == unaffected_files
    )
