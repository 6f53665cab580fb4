from datetime import datetime, timedelta
from itertools import permutations
from pathlib import Path

import pytest
from pyspark.sql.functions import lit

from tests.made_up import as_cleaned, make_df, trip
from tests.support import assert_same_rows, get_file_mtimes
from tipsmith.errors import SchemaError
from tipsmith.jobs import issue_history
from tipsmith.jobs.issue_history import Issue, publish_issues, read_as_of, stored_issues
from tipsmith.layout import CLEANED_SCHEMA, LANDED_SCHEMA, REISSUED_SCHEMA
from tipsmith.sources.lake import Lake

# MARCH falls in a DST gap in the session time zone.
MARCH = datetime(2022, 3, 13, 2, 30, 0, 120)
APRIL = datetime(2022, 4, 1)
ONE_MICROSECOND = timedelta(microseconds=1)
FIRST_DELIVERY = [trip(1), trip(1), trip(2, "a/b *", airport_fee=None)]
SECOND_DELIVERY = [trip(3, issued_at=MARCH), trip(4, "2021-08", issued_at=MARCH)]
THIRD_DELIVERY = [trip(5, issued_at=APRIL)]


def assert_snapshot_matches(lake, as_of, expected_trips):
    actual = read_as_of(lake, as_of)
    assert actual.columns == CLEANED_SCHEMA.names
    assert_same_rows(
        actual.collect(), [as_cleaned(row).values() for row in expected_trips]
    )


@pytest.mark.parametrize("order", list(permutations(range(3)))[::5])
def test_read_as_of_returns_point_in_time_snapshot_regardless_of_publish_order(
    spark, lake, order
):
    deliveries = [
        (FIRST_DELIVERY, LANDED_SCHEMA),
        (SECOND_DELIVERY, REISSUED_SCHEMA),
        (THIRD_DELIVERY, REISSUED_SCHEMA),
    ]
    assert_snapshot_matches(lake, APRIL, [])
    mtimes = {}
    for index in order:
        publish_issues(lake, make_df(spark, *deliveries[index]))
        assert mtimes.items() <= get_file_mtimes(lake.root, "*").items()
        mtimes = get_file_mtimes(lake.root, "*")
    assert all(
        publish_issues(lake, make_df(spark, *delivery)) == [] for delivery in deliveries
    )

    assert_snapshot_matches(lake, None, FIRST_DELIVERY)
    assert_snapshot_matches(lake, MARCH - ONE_MICROSECOND, FIRST_DELIVERY)
    assert_snapshot_matches(lake, MARCH, [FIRST_DELIVERY[2], *SECOND_DELIVERY])
    assert_snapshot_matches(
        lake, datetime.max, [FIRST_DELIVERY[2], SECOND_DELIVERY[1], *THIRD_DELIVERY]
    )
    assert get_file_mtimes(lake.root, "*") == mtimes


def test_uncommitted_issue_is_invisible_and_retry_publishes_it_once(
    spark, lake, monkeypatch
):
    publish_issues(lake, make_df(spark, FIRST_DELIVERY, LANDED_SCHEMA))
    reissued_df = make_df(spark, SECOND_DELIVERY + THIRD_DELIVERY, REISSUED_SCHEMA)
    original_write = issue_history._write

    def fail_before_success_marker(lake, trips, issues):
        original_write(lake, trips, issues)
        if issues[0].issued_at == APRIL:
            [path] = [issue.path for issue in stored_issues(lake) if issue == issues[0]]
            (Path(path).parents[1] / "_SUCCESS").unlink()
            raise KeyboardInterrupt

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(issue_history, "ISSUES_PER_WRITE", 1)
        patch.setattr(issue_history, "_write", fail_before_success_marker)
        publish_issues(lake, reissued_df)
    assert_snapshot_matches(lake, APRIL, [FIRST_DELIVERY[2], SECOND_DELIVERY[0]])
    published_on_retry = publish_issues(Lake(spark, lake.root), reissued_df)
    assert published_on_retry == [Issue("2021-05", APRIL), Issue("2021-08", MARCH)]
    assert_snapshot_matches(
        lake, APRIL, [FIRST_DELIVERY[2], SECOND_DELIVERY[1], *THIRD_DELIVERY]
    )


def test_concurrent_publishes_of_same_issue_do_not_duplicate_rows(
    spark, lake, monkeypatch
):
    with monkeypatch.context() as patch:
        patch.setattr(issue_history, "stored_issues", lambda lake: [])
        for _ in range(2):
            publish_issues(lake, make_df(spark, FIRST_DELIVERY, LANDED_SCHEMA))
    assert_snapshot_matches(lake, None, FIRST_DELIVERY)


def test_read_as_of_preserves_extra_columns_and_scans_only_requested_issue(spark, lake):
    publish_issues(lake, make_df(spark, FIRST_DELIVERY, LANDED_SCHEMA))
    publish_issues(
        lake,
        make_df(spark, THIRD_DELIVERY, REISSUED_SCHEMA).withColumn(
            "new.1", lit("kept")
        ),
    )
    actual = read_as_of(lake).select("trip_id", "`new.1`").collect()
    assert_same_rows(actual, [(2, None), (5, "kept")])
    [input_file] = read_as_of(lake, months=["2021-05"]).inputFiles()
    assert "/month=2021-05/issue=2022-04-01T00-00-00/" in input_file


def test_publish_rejects_null_file_month(spark, lake):
    with pytest.raises(SchemaError, match="null file_month"):
        publish_issues(lake, make_df(spark, [trip(1, None)], LANDED_SCHEMA))
