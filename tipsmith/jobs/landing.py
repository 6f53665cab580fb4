"""Ingest delivered trips into the landing zone and profile them."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct

from tipsmith.errors import OutputExistsError, ReconciliationError, SchemaError
from tipsmith.functions.draws import row_hash
from tipsmith.layout import LANDED_SCHEMA, MONTH, TRIP_ID
from tipsmith.operators.cleaning import REQUIRED_COLUMNS
from tipsmith.operators.lookups import MAX_MONTHS, collect_at_most
from tipsmith.operators.profiling import content_digests, summary_stats
from tipsmith.sources.conform import check_schema, require_columns
from tipsmith.sources.lake import Lake

log = logging.getLogger(__name__)


def land_trips(
    lake: Lake, delivery_df: DataFrame, append: bool = False
) -> dict[str, int]:
    """Write each month unmodified to ``landing/trips``, and return the rows added per month.

    Months are committed only after all of them read back with the expected schema and row counts.
    Redelivering a whole month, or one earlier delivery of it, is a no-op. Different rows for a
    landed month are rejected, unless ``append`` is set and the month is not cleaned yet; use
    ``jobs.reissues`` for a republished month. A delivery that cannot be cleaned is also rejected.
    """
    require_columns(delivery_df, [MONTH, *REQUIRED_COLUMNS], "The delivery")
    check_schema(delivery_df, LANDED_SCHEMA, "The delivery")
    expected_counts = count_rows_by_month(delivery_df)
    if None in expected_counts:
        raise SchemaError(f"Some rows of the delivery have a null {MONTH}.")
    table = lake.landed
    appends = _find_months_to_append(
        lake,
        delivery_df,
        [month for month in expected_counts if month in table],
        append,
    )
    expected_counts = {
        m: n for m, n in expected_counts.items() if m not in table or m in appends
    }
    if not expected_counts:
        return {}

    new_df = delivery_df.filter(col(MONTH).isin(*expected_counts))
    if len(expected_counts) == 1 and not appends:
        staged = {month: table.stage(new_df, month) for month in expected_counts}
    else:
        staged = table.append_by(new_df, col(MONTH), expected_counts)
    stored_df = table.read_from_footers(staged.values())
    check_schema(stored_df, LANDED_SCHEMA, "The landing zone")
    total_counts = count_rows_by_month(stored_df)
    previous_counts = {month: table.datasets[month].notes["rows"] for month in appends}
    added_counts = {
        month: n_rows - previous_counts.get(month, 0)
        for month, n_rows in total_counts.items()
    }
    if (stored_df.dtypes, added_counts) != (delivery_df.dtypes, expected_counts):
        table.withdraw(staged)
        raise ReconciliationError(
            f"Delivered {expected_counts} of {delivery_df.dtypes}, but read back {added_counts} of {stored_df.dtypes}."
        )

    for month, dataset in staged.items():
        staged[month] = dataset.noting(
            rows=total_counts[month], parts=appends.get(month, [])
        )
    table.commit(staged)
    log.info("Landed the rows %s under %s.", added_counts, table.zone)
    return added_counts


def _find_months_to_append(
    lake: Lake, delivery_df: DataFrame, months: list[str], append: bool
) -> dict[str, list[str]]:
    """Map each landed month that has new rows to the digests of all its deliveries."""
    if not months:
        return {}
    stored_digests = content_digests(lake.landed.read(months), MONTH)
    appends = {}
    for month, digest in content_digests(
        delivery_df.filter(col(MONTH).isin(*months)), MONTH
    ).items():
        part_digests = lake.landed.datasets[month].notes.get("parts") or [
            stored_digests[month]
        ]
        if digest in (stored_digests[month], *part_digests):
            continue
        if not append or month in lake.cleaned:
            hint = (
                "Reissue the month."
                if append
                else "Append these, or reissue the month."
            )
            raise OutputExistsError(f"{month} has landed with other rows. {hint}")
        appends[month] = [*part_digests, digest]
    return appends


def count_rows_by_month(trips: DataFrame) -> dict[str, int]:
    counts = collect_at_most(trips.groupBy(MONTH).count(), MAX_MONTHS, "months")
    return dict(sorted(counts, key=lambda row: row[MONTH] or ""))


def describe_landing(lake: Lake) -> DataFrame:
    """Return each landed month's row count, distinct trip ID count, and first and last pickup."""
    return (
        lake.landed.read()
        .groupBy(MONTH)
        .agg(
            count("*").alias("n_rows"),
            count_distinct(TRIP_ID).alias("n_trip_ids"),
            F.min("pickup_datetime").alias("first_pickup"),
            F.max("pickup_datetime").alias("last_pickup"),
        )
    )


def explore(trips: DataFrame) -> DataFrame:
    """Log the schema and the total and distinct row counts, and profile the source columns."""
    log.info("Schema as read:\n%s", trips.schema.treeString())
    # Group by two hashes instead of every column: negligible collision risk, much smaller shuffle.
    row_hashes = row_hash(trips.columns), row_hash(
        [*trips.columns[::-1], *trips.columns[:1]]
    )
    duplicate_counts = trips.groupBy(*row_hashes).agg(count("*").alias("_copies"))
    n_rows, n_distinct = duplicate_counts.agg(F.sum("_copies"), count("*")).first()
    log.info("%d rows, %d without copies.", n_rows or 0, n_distinct)
    return summary_stats(trips.drop(TRIP_ID, MONTH))
