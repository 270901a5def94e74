from datetime import date, datetime

import pyarrow.parquet as pq

from feedgauge.functions.calendar import DateRange
from feedgauge.operators import retention
from feedgauge.plans import retention_sql
from feedgauge.plans.retention import (
    cohort_table_upsert,
    retention_by_source,
    weekly_audience,
)
from feedgauge.sources.cohorts import CohortTable
from feedgauge.sources.inputs import read_feed
from tests.support import (
    make_action,
    assert_same_rows,
    collect_sorted_rows,
    run_sql,
    write_tables,
)


def make_daily_actions(**days_by_user):
    return [
        make_action(int(user[1:]), f"2024-{day}")
        for user, days in days_by_user.items()
        for day in days.split()
    ]


def test_zero_retention_days_count_only_in_dense_matrix(spark, tmp_path):
    feed = make_daily_actions(u1="01-01 01-02 01-03", u2="01-01 01-02", u3="01-02")
    location = write_tables(tmp_path, feed_actions=feed)
    date_kwargs = {
        "run_date": date(2024, 1, 4),
        "cohort_week": DateRange(date(2024, 1, 1), date(2024, 1, 7)),
    }
    assert collect_sorted_rows(retention_by_source(spark, location, **date_kwargs)) == [
        ("ads", 3, 4, 75)
    ]
    # As of the run date, the first cohort (2 users) has had 3 days to return and the second (1 user) has had 2.
    assert collect_sorted_rows(
        retention_by_source(spark, location, dense=True, **date_kwargs)
    ) == [("ads", 3, 8, 38)]

    matrix_df = retention.build_retention_matrix(
        retention.assign_cohorts(read_feed(spark, location))
    )
    dense_df = retention.fill_missing_cells(matrix_df, [], through=2).filter(
        "days >= 1"
    )
    assert collect_sorted_rows(retention.weighted_retention(dense_df, [])) == [
        (3, 6, 50)
    ]


def test_users_first_seen_before_lookback_count_as_new_unless_full_history_is_used(
    spark, tmp_path
):
    location = write_tables(
        tmp_path, feed_actions=make_daily_actions(u1="06-01 07-30 07-31")
    )
    assert collect_sorted_rows(retention_by_source(spark, location)) == [
        ("ads", 1, 1, 100)
    ]
    assert (
        collect_sorted_rows(retention_by_source(spark, location, lookback_days=None))
        == []
    )


def test_reactivated_users_count_as_new_unless_split_returning_is_set(spark, tmp_path):
    location = write_tables(
        tmp_path, feed_actions=make_daily_actions(u1="01-01 01-08", u2="01-07 01-15")
    )
    expected = [
        (date(2024, 1, 1), "new", 2),
        (date(2024, 1, 8), "gone", -1),
        (date(2024, 1, 8), "retained", 1),
        (date(2024, 1, 15), "gone", -1),
    ]
    for split_returning, status in [(False, "new"), (True, "returning")]:
        audience_df = weekly_audience(
            spark, location, run_date=date(2024, 1, 17), split_returning=split_returning
        )
        assert collect_sorted_rows(audience_df) == [
            *expected,
            (date(2024, 1, 15), status, 1),
        ]


def test_cohort_upsert_is_idempotent_and_independent_of_batch_boundaries(
    spark, awkward, tmp_path
):
    expected = run_sql(awkward, retention_sql.COHORT_TABLE)
    for since in [datetime(2024, 6, 10), datetime(2024, 6, 10), datetime(2024, 1, 1)]:
        assert_same_rows(
            cohort_table_upsert(
                spark, awkward, loaded_since=since, target=str(tmp_path)
            ),
            expected,
        )


def test_late_arriving_event_moves_user_to_earlier_cohort(spark, tmp_path):
    location = write_tables(
        tmp_path,
        feed_actions=[
            make_action(user_id, "2024-07-30", source=None) for user_id in (1, 2)
        ],
    )
    cohort_table_upsert(spark, location, target=location)
    write_tables(
        tmp_path,
        feed_actions=[
            make_action(2, "2024-07-28", source=None, loaded_at="2024-08-02")
        ],
    )
    assert collect_sorted_rows(
        cohort_table_upsert(spark, location, target=location)
    ) == [
        (1, None, date(2024, 7, 30), date(2024, 7, 30), 1),
        (2, None, date(2024, 7, 28), date(2024, 7, 30), 1),
    ]


def test_cohort_merge_writes_only_changed_rows_until_compaction(spark, tmp_path):
    table = CohortTable(spark, f"{tmp_path}/cohorts", ["source"])

    def merge_and_count_stored_rows(day, user_ids):
        table.merge(
            read_feed(
                spark,
                write_tables(
                    tmp_path / day,
                    feed_actions=[make_action(user_id, day) for user_id in user_ids],
                ),
            )
        )
        return sum(
            pq.read_metadata(file).num_rows
            for file in tmp_path.glob("cohorts/*/*.parquet")
        )

    assert merge_and_count_stored_rows("2024-07-01", range(100)) == 100
    assert merge_and_count_stored_rows("2024-07-03", [7]) == 101
    assert merge_and_count_stored_rows("2024-07-02", [7]) == 101
    assert merge_and_count_stored_rows("2024-06-30", range(60)) == 101 + 60 + 100
    assert collect_sorted_rows(table.read().filter("user_id = 7")) == [
        (7, "ads", date(2024, 6, 30), date(2024, 7, 3), 60)
    ]
