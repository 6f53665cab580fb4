"""Streams that store arriving trips: cleaned, scored, without copies, or at their latest issue.

None has a watermark, because a trip counts however late it is.
"""

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from tipsmith.jobs.reissues import stage_issues
from tipsmith.jobs.scoring import tagged_scores
from tipsmith.layout import LANDED_SCHEMA, MONTH, REISSUED_SCHEMA, TRIP_ID
from tipsmith.models.saved import SavedModels
from tipsmith.operators.cleaning import clean_trips, drop_duplicates
from tipsmith.operators.lookups import (
    MAX_MONTHS,
    collect_at_most,
    distinct_keys,
    prune_files_by_keys,
    join_null_safe,
    bloom_prefilter,
)
from tipsmith.sources.lake import Lake
from tipsmith.sources.table import Table
from tipsmith.streaming.sink import Arrivals, Changes, start_stream


def start_cleaning(lake: Lake, arrivals: Arrivals) -> StreamingQuery:
    """Clean incoming trips and append them to ``raw/cleaned_trips``."""

    def stage_batch(batch_df: DataFrame) -> Changes:
        return lake.cleaned.append_by(
            batch_df, col(MONTH), distinct_keys(batch_df, MONTH)
        )

    cleaned_df = clean_trips(arrivals.read(lake, LANDED_SCHEMA))
    return start_stream(
        "cleaning", lake, arrivals, cleaned_df, lake.cleaned, stage_batch
    )


def start_scoring(
    lake: Lake, arrivals: Arrivals, saved_models: SavedModels
) -> StreamingQuery:
    """Clean and score incoming trips and append them to ``trusted/scored_trips``.

    The latest model is loaded once, when the stream starts.
    """
    tag, model = saved_models.load_latest()

    def stage_batch(batch_df: DataFrame) -> Changes:
        scored_df = tagged_scores(model, tag, batch_df)
        return lake.scores.append_by(
            scored_df, col(MONTH), distinct_keys(batch_df, MONTH)
        )

    cleaned_df = clean_trips(arrivals.read(lake, LANDED_SCHEMA))
    return start_stream("scoring", lake, arrivals, cleaned_df, lake.scores, stage_batch)


def start_dropping_duplicates(lake: Lake, arrivals: Arrivals) -> StreamingQuery:
    """Deduplicate incoming rows and append those not already in ``raw/distinct_trips``.

    Duplicates can arrive arbitrarily late, so Spark's ``dropDuplicates`` would need unbounded
    state and would shuffle all duplicates of a row to one task. Instead, each micro-batch is
    deduplicated before the shuffle and anti-joined against the target table.
    """
    table = lake.distinct

    def stage_batch(batch_df: DataFrame) -> Changes:
        deduped_df = drop_duplicates(batch_df)
        if table.datasets:
            deduped_df = join_null_safe(
                deduped_df,
                _find_duplicate_candidates(table, batch_df),
                batch_df.columns,
                "left_anti",
            )
        return table.append_by(deduped_df, col(MONTH), distinct_keys(batch_df, MONTH))

    return start_stream(
        "distinct",
        lake,
        arrivals,
        arrivals.read(lake, LANDED_SCHEMA),
        table,
        stage_batch,
    )


def start_applying_reissues(lake: Lake, arrivals: Arrivals) -> StreamingQuery:
    """Update ``raw/cleaned_trips`` to each month's latest issue as its files arrive.

    The first rows of a newer issue overwrite the month's entire partition. Late-arriving rows
    from an older issue are ignored.
    """

    def stage_batch(batch_df: DataFrame) -> Changes:
        return stage_issues(lake.cleaned, batch_df, in_pieces=True)

    reissued_df = arrivals.read(lake, REISSUED_SCHEMA)
    return start_stream(
        "reissues", lake, arrivals, reissued_df, lake.cleaned, stage_batch
    )


def _find_duplicate_candidates(table: Table, batch_df: DataFrame) -> DataFrame:
    """Return the existing rows that may match a row in the batch, so only those are shuffled.

    Parquet statistics skip data outside the batch's ID ranges. Late duplicates and hashed IDs
    widen those ranges, so the ID column is scanned first and full rows are read only from files
    that share an ID with the batch. A Bloom filter drops nearly all remaining non-matches.
    """
    id_ranges = batch_df.groupBy(MONTH).agg(F.min(TRIP_ID), F.max(TRIP_ID))
    id_ranges = [
        row
        for row in collect_at_most(id_ranges, MAX_MONTHS, "months")
        if row[0] in table
    ]
    predicates = (
        col(TRIP_ID).between(min_id, max_id) for _, min_id, max_id in id_ranges
    )
    existing_df = table.read(month for month, _, _ in id_ranges)
    in_range_df = existing_df.filter(reduce(or_, predicates, col(TRIP_ID).isNull()))
    return bloom_prefilter(
        prune_files_by_keys(in_range_df, batch_df.select(TRIP_ID)), batch_df
    )
