"""Point-in-time features over trailing windows, with no leakage of future data.

A range join would match each trip to weeks of rides, and a range window would sort an entire zone
in one task. Instead, time is bucketed into tiles that evenly divide the lookback window. Each
window consists of a partial current tile, several full tiles and a partial oldest tile, all
computed with window functions over single tiles or over tile totals. Partial sums are only added,
never subtracted, so extreme values outside the window cannot introduce floating-point error.
"""

import math
from collections.abc import Mapping, Sequence
from datetime import timedelta
from functools import reduce
from itertools import product
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    desc,
    expr,
    isnotnull,
    lit,
    try_divide,
    when,
    zeroifnull,
)

from tipsmith.functions.calendar import wall_clock_micros
from tipsmith.functions.numbers import is_finite
from tipsmith.functions.sql_text import quoted
from tipsmith.layout import MONTH, TIPS, ZONES
from tipsmith.operators.lookups import join_lookup
from tipsmith.session import checkpoint

LOOKBACK_WINDOW = timedelta(days=28)
N_TILES = 112
POINTS_PER_TASK = 400_000
TIME_COLUMN = "_micros"
# Grouping keys for the zone and route history features.
HISTORIES = {"zone": ZONES[:1], "route": ZONES}
# Point roles within a tile (expiry, query, event), in the order used to break timestamp ties.
EXPIRING, ASKED, HAPPENED = range(3)


def trailing_window_sums(
    queries_df: DataFrame,
    events_df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    tile_size: int,
    n_tiles: int,
    groupings: Mapping[str, Sequence[str]] | None = None,
) -> DataFrame:
    """Sum the event value columns over a trailing window for each distinct query key and time.

    Timestamps are longs. An event is included if its keys match and it strictly precedes the query
    by at most ``tile_size * n_tiles``. An empty window sums to 0. Rows with a null key or time are
    dropped. Rows with the same keys and time are pre-aggregated before the shuffle, producing at
    most three points. The number of partitions is derived from ``POINTS_PER_TASK``.

    ``groupings`` computes several sets of sums in one shuffle. It maps each output column prefix
    to the subset of keys that must match; the events need no other keys. A row is then dropped
    only if the null key is common to all groupings. A null in any other key matches no events.
    """
    groupings = groupings or {"": keys}
    common_keys = [
        key
        for key in keys
        if all(key in group_keys for group_keys in groupings.values())
    ]
    value_cols = [name for name in events_df.columns if name not in (*keys, time_col)]
    role = col("_role")
    tile_id = expr(f"({time_col} - pmod({time_col}, {tile_size})) div {tile_size}")
    query_points_df = (
        queries_df.select(*keys, time_col)
        .dropna(subset=[*common_keys, time_col])
        .distinct()
    )
    event_points_df = (
        events_df.dropna(subset=[*common_keys, time_col])
        .groupBy(*(name for name in events_df.columns if name not in value_cols))
        .agg(
            *(F.sum(name).alias(name) for name in value_cols),
            lit(HAPPENED).alias("_role"),
        )
    )
    merged_df = checkpoint(
        _union_by_name(query_points_df.withColumn("_role", lit(ASKED)), event_points_df)
    )

    # Copy each event one window length later, at the last timestamp whose window includes it.
    expiry_points_df = merged_df.filter(role == HAPPENED).withColumns(
        {time_col: col(time_col) + tile_size * n_tiles, "_role": lit(EXPIRING)}
    )

    # Spark would size partitions by compressed bytes, but sorting needs about 20 times as much.
    parallelism = merged_df.sparkSession.sparkContext.defaultParallelism
    base_partitions = 2 * merged_df.count() / POINTS_PER_TASK

    # Each tile gets the sum of the preceding full tiles as an extra point, whose role identifies
    # its grouping. These are about a quarter of all points for sparse tiles, and fewer otherwise.
    full_tile_roles = {prefix: -n for n, prefix in enumerate(groupings, 1)}

    def sum_full_tiles(prefix: str) -> DataFrame:
        group_keys = groupings[prefix]
        preceding_tiles = (
            Window.partitionBy(*group_keys)
            .orderBy("_tile")
            .rangeBetween(1 - n_tiles, -1)
        )
        grouped_by_tile = merged_df.withColumn("_tile", tile_id).groupBy(
            *group_keys, "_tile"
        )
        return (
            grouped_by_tile.agg(*(F.sum(name).alias(name) for name in value_cols))
            .repartition(max(math.ceil(base_partitions / 4), parallelism), *group_keys)
            .select(
                *group_keys,
                "_tile",
                *(F.sum(name).over(preceding_tiles).alias(name) for name in value_cols),
            )
            .dropna("all", subset=value_cols)
            .withColumns(
                {
                    time_col: col("_tile") * tile_size,
                    "_role": lit(full_tile_roles[prefix]),
                }
            )
            .drop("_tile")
        )

    # Each extra grouping adds sorts and widens the rows in every sort, so it needs more partitions.
    n_partitions = max(
        math.ceil(base_partitions * (4 * len(groupings) - 3)), parallelism
    )
    points_df = _union_by_name(
        merged_df, expiry_points_df, *map(sum_full_tiles, groupings)
    )
    points_df = points_df.repartition(n_partitions, *common_keys, tile_id).withColumn(
        "_tile", tile_id
    )

    def running_sum(prefix: str, name: str, sort_order: Column, *roles: int) -> Column:
        group_keys = groupings[prefix]
        tile_window = Window.partitionBy(*group_keys, "_tile").rowsBetween(
            Window.unboundedPreceding, 0
        )
        ordered_window = tile_window.orderBy(
            sort_order, role, *(key for key in keys if key not in group_keys)
        )
        is_included = reduce(and_, map(isnotnull, group_keys), role.isin(*roles))
        return zeroifnull(F.sum(when(is_included, col(name))).over(ordered_window))

    remainder_exprs, total_exprs = {}, []
    for prefix, name in product(groupings, value_cols):
        oldest_tile_sum = running_sum(prefix, name, desc(time_col), EXPIRING)
        remainder_col = f"_rest_{prefix}{name}"
        remainder_exprs[remainder_col] = running_sum(
            prefix, name, asc(time_col), full_tile_roles[prefix], HAPPENED
        )
        total_exprs.append((oldest_tile_sum + col(remainder_col)).alias(prefix + name))
    points_df = points_df.withColumns(remainder_exprs).filter(
        role.isin(EXPIRING, ASKED)
    )
    return (
        points_df.select(*keys, time_col, role, *total_exprs)
        .filter(role == ASKED)
        .drop("_role")
    )


def with_tip_history(
    trips: DataFrame,
    lookback: timedelta = LOOKBACK_WINDOW,
    n_tiles: int = N_TILES,
    by_month: bool = False,
) -> DataFrame:
    """Add the ``HISTORY_FEATURES``, which summarize tips on recent rides, to ingested trips.

    Features are computed per pickup zone and per route, over rides that ended strictly before the
    trip's pickup and at most ``lookback`` earlier. A ride needs a finite tip and a dropoff no
    earlier than its pickup, so a trip is never in its own history. Duplicates are counted, and
    timestamps are treated as wall-clock times. With no history, or a null zone or time, the count
    is 0 and the other features are null.
    With ``by_month``, the result can be written partitioned by month without another shuffle.
    """
    tile_size, remainder = divmod(lookback // timedelta(microseconds=1), n_tiles)
    if remainder or tile_size <= 0 or n_tiles < 2:
        raise ValueError(
            f"{lookback} is not {n_tiles} tiles, two at least, of whole microseconds."
        )
    pickups_df = trips.withColumn(TIME_COLUMN, wall_clock_micros("pickup_datetime"))
    is_valid_ride = is_finite(TIPS) & (
        col("pickup_datetime") <= col("dropoff_datetime")
    )
    rides_df = trips.filter(is_valid_ride).select(
        *ZONES,
        wall_clock_micros("dropoff_datetime").alias(TIME_COLUMN),
        lit(1).alias("rides"),
        TIPS,
        (col(TIPS) > 0).cast("int").alias("tipped"),
    )
    groupings = {f"_{scope}_": zone_cols for scope, zone_cols in HISTORIES.items()}
    keys = [*ZONES, MONTH] if by_month else ZONES
    sums_df = trailing_window_sums(
        pickups_df, rides_df, keys, TIME_COLUMN, tile_size, n_tiles, groupings
    )
    if by_month:
        joined_df = join_lookup(
            pickups_df, sums_df, [*keys, TIME_COLUMN], grouped_by=MONTH
        )
    else:
        joined_df = join_lookup(pickups_df, checkpoint(sums_df), [*keys, TIME_COLUMN])

    features = {}
    for scope in HISTORIES:
        n_rides = zeroifnull(f"_{scope}_rides")
        features[f"n_{scope}"] = n_rides
        features[f"{scope}_mean_tips"] = try_divide(f"_{scope}_{TIPS}", n_rides)
        features[f"{scope}_tipped_share"] = try_divide(f"_{scope}_tipped", n_rides)
    return joined_df.withColumns(features).select(
        *map(quoted, trips.columns), *features
    )


def _union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
