"""Change detection for republished months, and deduplication of trip records.

An *issue* is a full snapshot of a month: all rows with the same month and publication timestamp.
"""

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count_if,
    desc,
    expr,
    first,
    lit,
    row_number,
    when,
)

from tipsmith.functions.numbers import finite_or_null
from tipsmith.functions.sql_text import quoted
from tipsmith.layout import ISSUED_AT, MONTH, TIPS, TRIP_ID
from tipsmith.operators.lookups import (
    HOT_KEYS,
    MAX_MONTHS,
    collect_at_most,
    assign_partitions_by_group,
)
from tipsmith.operators.ranking import top_per_group
from tipsmith.session import checkpoint
from tipsmith.sources.inputs import create_local_df

HOT_KEY_THRESHOLD = 100


def get_latest_issue_times(reissued_df: DataFrame) -> dict[str, datetime]:
    """Return the latest issue timestamp for each month."""
    latest_df = reissued_df.groupBy(MONTH).agg(F.max(ISSUED_AT)).dropna()
    return dict(collect_at_most(latest_df, MAX_MONTHS, "reissued months"))


def filter_by_issues(
    reissued_df: DataFrame, issues: Mapping[str, datetime]
) -> DataFrame:
    """Filter to the given issues. With one per month, the lookup is small enough to broadcast."""
    schema = f"{MONTH} string, {ISSUED_AT} timestamp_ntz"
    issues_df = create_local_df(reissued_df.sparkSession, issues.items(), schema)
    matched_df = reissued_df.join(broadcast(issues_df), [MONTH, ISSUED_AT], "left_semi")
    return matched_df.select(*map(quoted, reissued_df.columns))


def diff_reissued_trips(trips: DataFrame, reissued_df: DataFrame) -> DataFrame:
    """Return the trips added, withdrawn or amended by each month's latest issue.

    A trip is amended if its old and new rows differ as multisets over the columns common to both
    tables. Counting both sides in one aggregation avoids a join, even for heavily duplicated IDs.
    """
    issues = get_latest_issue_times(reissued_df)
    common_cols = [name for name in trips.columns if name in reissued_df.columns]
    old_df = trips.filter(col(MONTH).isin(list(issues))).selectExpr(
        *common_cols, "true AS is_old"
    )
    new_df = filter_by_issues(reissued_df, issues).selectExpr(
        *common_cols, "false AS is_old"
    )
    version_counts_df = (
        old_df.unionByName(new_df)
        .groupBy(*common_cols)
        .agg(count_if("is_old").alias("old"), count_if(~col("is_old")).alias("new"))
    )
    diff_df = version_counts_df.groupBy(MONTH, TRIP_ID).agg(
        expr("bool_or(old <> new)").alias("differs"),
        F.sum("old").alias("n_old"),
        F.sum("new").alias("n_new"),
        F.max(when(col("old") > 0, finite_or_null(TIPS))).alias("old_tips"),
        F.max(when(col("new") > 0, finite_or_null(TIPS))).alias("new_tips"),
    )
    change_type_sql = (
        "CASE 0 WHEN n_old THEN 'added' WHEN n_new THEN 'withdrawn' ELSE 'amended' END"
    )
    return diff_df.filter("differs").selectExpr(
        MONTH,
        TRIP_ID,
        f"{change_type_sql} AS change",
        "n_old",
        "n_new",
        "old_tips",
        "new_tips",
    )


def get_latest_records(df: DataFrame) -> DataFrame:
    """Deduplicate by trip ID, preferring the latest issue, then latest month, then highest tip.

    Full rows are shuffled once, into month-specific partitions, so the result can be written by
    month without repartitioning. Tombstones suppress rows superseded by a record in another month.
    """
    flagged_keys_df = checkpoint(_find_superseded_or_hot_keys(df))
    columns = list(map(quoted, df.columns))
    order_by = [desc(ISSUED_AT), desc(MONTH), finite_or_null(TIPS).desc()]

    # Hot keys would skew a partition, so rank them separately to drop duplicates before the shuffle.
    # If there are too many hot keys to collect, deduplicate all records this way.
    candidates_df, trip_id = df, col(TRIP_ID)
    if hot_keys := [
        key
        for (key,) in flagged_keys_df.filter("_hot")
        .select(trip_id)
        .distinct()
        .take(HOT_KEYS + 1)
    ]:
        is_hot = (
            coalesce(trip_id.isin(hot_keys), trip_id.isNull())
            if len(hot_keys) <= HOT_KEYS
            else lit(True)
        )
        deduplicated_df = top_per_group(
            df.filter(is_hot), [TRIP_ID], order_by, 1
        ).select(columns)
        candidates_df = df.filter(~is_hot).union(checkpoint(deduplicated_df))

    n_partitions, partition_id = assign_partitions_by_group(
        candidates_df, MONTH, [TRIP_ID]
    )
    tombstones_df = flagged_keys_df.filter("_beaten").drop("_hot")
    combined_df = candidates_df.unionByName(tombstones_df, allowMissingColumns=True)
    partitioned_df = combined_df.withColumn("_task", partition_id).repartitionById(
        n_partitions, "_task"
    )
    ranked_df = top_per_group(
        partitioned_df, [TRIP_ID, MONTH, "_task"], [desc("_beaten"), *order_by], 1
    )
    return ranked_df.filter("_beaten IS NULL").select(columns)


def _find_superseded_or_hot_keys(df: DataFrame) -> DataFrame:
    """Return the trip ID and month of records that another month supersedes or that have a hot key.

    A trip ID is hot if it has at least ``HOT_KEY_THRESHOLD`` records. Only three columns are
    shuffled, and each task emits at most ``HOT_KEY_THRESHOLD`` rows per ID.
    """
    latest_first = Window.partitionBy(TRIP_ID).orderBy(desc(ISSUED_AT), desc(MONTH))
    running_window = latest_first.rowsBetween(Window.unboundedPreceding, 0)
    row_num = col("place")
    is_superseded = ~first(MONTH).over(running_window).eqNullSafe(col(MONTH))
    ranked_df = df.select(
        TRIP_ID,
        MONTH,
        is_superseded.alias("_beaten"),
        row_number().over(running_window).alias("place"),
    )
    flagged_df = ranked_df.filter(row_num <= HOT_KEY_THRESHOLD).withColumn(
        "_hot", row_num == HOT_KEY_THRESHOLD
    )
    return flagged_df.filter("_beaten OR _hot").drop("place")
