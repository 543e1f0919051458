import statistics

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from quaymill.operators.retail.features import (
    compare_labels,
    build_surge_labels,
    with_surge_label,
    with_sales_history,
)
from quaymill.operators.retail.sales import (
    build_daily_series,
    simulate_demand_scenario,
    join_inventory,
    join_metadata,
)
from tests.rows import (
    day,
    make_sale,
    make_sales_series,
    make_sku,
    make_stock,
    make_store,
)
from tests.support import create_input_df, collect_sorted_rows


def compute_history_features(spark, rows):
    history_df = with_sales_history(
        build_daily_series(create_input_df(spark, "daily_sales", rows))
    )
    labeled_df = with_surge_label(
        with_surge_label(history_df, "as_coded").withColumnRenamed(
            "surge_flag", "as_coded_flag"
        )
    )
    return labeled_df.orderBy("store_id", "date").collect()


def test_window_features_on_linearly_increasing_sales(spark):
    rows = compute_history_features(spark, make_sales_series(range(1, 31)))
    columns = "units_lag1 units_lag7 baseline roll7_mean demand_next_7 demand_as_coded surge_flag as_coded_flag".split()
    expected = {
        5: (5, None, None, None, 70, None, None, 0),
        6: (6, None, None, None, 77, 35, None, 0),
        13: (13, 7, None, 10, 126, 84, None, 0),
        14: (14, 8, 7.5, 11, 133, 91, 1, 1),
        22: (22, 16, 11.5, 19, 189, 147, 1, 1),
        23: (23, 17, 12, 20, None, 154, None, 1),
        29: (29, 23, 15.5, 26, None, None, None, 0),
    }
    assert {
        offset: tuple(rows[offset][name] for name in columns) for offset in expected
    } == expected
    assert rows[7].roll7_std == pytest.approx(2.160247)
    assert rows[0].dow == 2


def test_forward_label_precedes_spike_and_as_coded_label_mostly_follows_it(spark):
    def make_spike_series(peak_units, store_id):
        return make_sales_series(
            [peak_units if offset == 25 else 10 for offset in range(40)],
            store_id=store_id,
        )

    sales_df = create_input_df(
        spark, "daily_sales", make_spike_series(100, 1) + make_spike_series(45, 2)
    )
    for labels_df, surge_days in (
        (build_surge_labels(sales_df), range(18, 25)),
        (compare_labels(sales_df), range(24, 31)),
    ):
        assert collect_sorted_rows(
            labels_df.filter("surge_flag = 1"), "store_id", "date"
        ) == [(1, day(offset)) for offset in surge_days]


@settings(max_examples=6, deadline=None, derandomize=True, database=None)
@given(st.lists(st.sampled_from([None, *range(-3, 40)]), min_size=45, max_size=60))
def test_trailing_and_forward_windows_match_reference(spark, units):
    def is_complete_week(values):
        return len(values) == 7 and None not in values

    for offset, row in enumerate(
        compute_history_features(spark, make_sales_series(units)[::-1])
    ):
        prior_month = [
            amount
            for amount in units[max(offset - 28, 0) : offset]
            if amount is not None
        ]
        prior_week = units[max(offset - 7, 0) : offset]
        next_week = units[offset + 1 : offset + 8]
        assert row.baseline == (
            statistics.median(prior_month) if len(prior_month) >= 14 else None
        )
        assert row.roll7_mean == (
            pytest.approx(statistics.mean(prior_week))
            if is_complete_week(prior_week)
            else None
        )
        assert row.roll7_std == (
            pytest.approx(statistics.stdev(prior_week))
            if is_complete_week(prior_week)
            else None
        )
        assert row.demand_next_7 == (
            sum(next_week) if is_complete_week(next_week) else None
        )


def test_missing_dates_are_zero_filled_and_keep_inventory(spark):
    sales_df = create_input_df(
        spark,
        "daily_sales",
        [make_sale(1, 5), make_sale(1, None, late=1), make_sale(4, 2), make_sale(4, 2)],
    )
    inventory_df = create_input_df(
        spark,
        "inventory",
        [
            make_stock(0, 9),
            make_stock(2, 1),
            make_stock(2, 8, late=1),
            make_stock(4, 6),
            make_stock(5, 7),
        ],
    )
    daily_rows = collect_sorted_rows(
        build_daily_series(sales_df, inventory_df),
        "date",
        "units_sold",
        "filled",
        "on_hand_units",
    )
    assert daily_rows == [
        (day(1), None, False, None),
        (day(2), 0, True, 8),
        (day(3), 0, True, None),
        (day(4), 2, False, 6),
    ]
    assert collect_sorted_rows(
        join_inventory(sales_df, inventory_df), "date", "has_inventory"
    ) == [(day(1), False), (day(4), True)]


def test_join_type_determines_whether_unmatched_stores_are_kept(spark):
    sales_df = create_input_df(
        spark, "daily_sales", [make_sale(0, 1), make_sale(0, 1, store_id=2)]
    )
    stores_df = create_input_df(spark, "stores", [make_store(1, region="North")])
    skus_df = create_input_df(spark, "skus", [make_sku(1)])
    assert collect_sorted_rows(
        join_metadata(sales_df, stores_df, skus_df), "store_id", "region"
    ) == [(1, "North")]
    assert collect_sorted_rows(
        join_metadata(sales_df, stores_df, skus_df, "left"), "store_id", "region"
    ) == [(1, "North"), (2, None)]


def test_scenario_truncates_units_after_each_step(spark):
    rows = [
        make_sale(0, 45, promo_flag=True),
        make_sale(1, 10, promo_flag=True),
        make_sale(2, -5),
        make_sale(3, None),
    ]
    scenario_df = simulate_demand_scenario(
        create_input_df(spark, "daily_sales", rows), day(0)
    )
    assert collect_sorted_rows(scenario_df, "seasonal_units", "scenario_units") == [
        (None, None),
        (0, 0),
        (11, 15),
        (45, 62),
    ]
