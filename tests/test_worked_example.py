"""Test queries against hand-calculated results for eleven events and one index."""

import pytest

from marketflow.queries import capitalisation, indexes, trades
from tests.support.compare import assert_tables_equal
from tests.support.markets import timestamp_at

# The index holds 50 ASH, 10 BAY and 25 .CED.B. Its base market value is 6000, so its divisor is 6.
LEADERS_INDEX_FILTER = "index_name = 'leaders-12'"


@pytest.fixture
def folder(market_of):
    return market_of(
        trades=[
            (1, timestamp_at(0), "ASH", 10, 96.0),
            (3, timestamp_at(2), "BAY", 5, 60.0),
            (4, timestamp_at(4), "ASH", 20, 108.0),
            (6, timestamp_at(11), "DOG", 2, 470.0),
            (7, timestamp_at(12), ".CED.B", 0, 24.0),
            (9, timestamp_at(3), "ASH", 1, 90.0),
            (10, timestamp_at(22), "BAY", 3, 66.0),
        ],
        share_updates=[
            (2, timestamp_at(1), "ASH", 1000),
            (5, timestamp_at(5), "BAY", 900),
            (8, timestamp_at(13), "ASH", 1100),
            (11, timestamp_at(23), "BAY", None),
        ],
    ).folder


def test_last_price_uses_arrival_order_including_late_trades(spark, folder):
    assert_tables_equal(
        trades.symbol_stats(spark, folder),
        [
            ("ASH", 3, 3210.0, 108.0, 90.0, 90.0, 9),
            ("BAY", 2, 498.0, 66.0, 60.0, 66.0, 10),
            ("DOG", 1, 940.0, 470.0, 470.0, 470.0, 6),
            (".CED.B", 1, 0.0, 24.0, 24.0, 24.0, 7),
        ],
    )


def test_compounded_total_sums_per_symbol_running_totals(spark, folder):
    running_totals = [960, 1260, 3420, 4360, 4360, 4450, 4648]
    compounded_totals = [960, 1260, 4380, 5320, 5320, 8530, 9028]
    seqs = [1, 3, 4, 6, 7, 9, 10]
    assert_tables_equal(
        trades.running_total(spark, folder),
        list(zip(seqs, running_totals, compounded_totals)),
    )
    assert_tables_equal(trades.total_worth(spark, folder), [("TOTAL", 4648, 9028)])


def test_market_cap_updates_from_either_feed_and_is_removed_on_delete(spark, folder):
    assert_tables_equal(
        capitalisation.market_cap_changelog(spark, folder),
        [
            ("shares", 2, "ASH", timestamp_at(1), 96_000),
            ("trade", 4, "ASH", timestamp_at(4), 108_000),
            ("trade", 9, "ASH", timestamp_at(4), 90_000),
            ("shares", 8, "ASH", timestamp_at(13), 99_000),
            ("shares", 5, "BAY", timestamp_at(5), 54_000),
            ("trade", 10, "BAY", timestamp_at(22), 59_400),
            ("shares", 11, "BAY", timestamp_at(23), None),
        ],
    )
    assert_tables_equal(
        capitalisation.market_cap(spark, folder), [("ASH", 90.0, 1100, 99_000)]
    )


def test_index_level_is_understated_until_all_members_are_priced(spark, folder):
    series_df = indexes.index_level_series(spark, folder).filter(LEADERS_INDEX_FILTER)
    assert_tables_equal(
        series_df.select("seq", "index_level", "members_priced"),
        [
            (1, 800, 1),
            (3, 900, 2),
            (4, 1000, 2),
            (7, 1100, 3),
            (9, 950, 3),
            (10, 960, 3),
        ],
    )
    assert_tables_equal(
        indexes.index_levels(spark, folder).filter(LEADERS_INDEX_FILTER),
        [("leaders-12", 960, 3, 3)],
    )


def test_unknown_index_has_no_trades(spark, folder):
    assert indexes.index_member_trades(spark, folder).count() == 6
    assert indexes.index_member_trades(spark, folder, "Leaders-12").count() == 0
