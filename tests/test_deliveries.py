from datetime import UTC, date, datetime

import pytest
from ebbline.plans import intake
from ebbline.sources.tables import read_table
from tests.support import run_sql, write_table

JANUARY, MARCH, JUNE, OCTOBER = (date(2019, month, 1) for month in (1, 3, 6, 10))


def rows(*records):
    return [
        {"row_id": row_id, "customer_key": key, "transaction_date": day}
        for row_id, key, day in records
    ]


def make_messages(day, *records):
    delivered_at = datetime(2019, 10, day, tzinfo=UTC)
    return [
        row | {"message_id": 100 * day + row["row_id"], "delivered_at": delivered_at}
        for row in rows(*records)
    ]


def raise_interrupted(*_):
    raise InterruptedError


def test_churn_status_updates_after_each_delivery(spark, tmp_path):
    def refresh():
        return sorted(
            intake.refresh_churn_status(spark, tmp_path, tmp_path / "stored").collect()
        )

    write_table(
        tmp_path,
        "activity",
        rows((1, 10, JANUARY), (2, 20, JUNE), (3, 30, JUNE), (4, 40, JUNE)),
    )
    # Customer 10 reactivates, advancing the latest date so that 20 churns; 30's only row is reassigned to 50.
    write_table(
        tmp_path,
        "activity_feed",
        make_messages(1, (5, 10, OCTOBER), (3, 50, OCTOBER), (4, 40, MARCH)),
    )
    expected_first_status = [
        (10, 2, OCTOBER, False, True),
        (20, 1, JUNE, True, False),
        (40, 1, MARCH, True, False),
        (50, 1, OCTOBER, False, None),
    ]
    assert refresh() == expected_first_status
    assert refresh() == expected_first_status

    # Both October rows are corrected, so the overall latest transaction date moves back.
    write_table(
        tmp_path,
        "activity_feed",
        make_messages(2, (5, 10, None), (3, 30, JUNE)),
        "later",
    )
    assert refresh() == [
        (10, 1, JANUARY, True, False),
        (20, 1, JUNE, False, True),
        (30, 1, JUNE, False, None),
        (40, 1, MARCH, True, True),
    ]


def test_empty_feed_leaves_churn_status_unchanged(spark, tmp_path):
    write_table(tmp_path, "activity", rows((1, 10, JANUARY), (2, 20, JUNE)))
    write_table(tmp_path, "activity_feed", [])
    status_df = intake.refresh_churn_status(spark, tmp_path, tmp_path / "stored")
    assert sorted(status_df.collect()) == [
        (10, 1, JANUARY, True, True),
        (20, 1, JUNE, False, False),
    ]
