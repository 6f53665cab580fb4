"""Compute the five reports on a model's predictions in two shared scans instead of seven.

The first scan aggregates by day of week, which covers the three per-day reports and also yields
summary statistics of the residuals. The second bins the residuals for the histogram and density.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from tipsmith.functions.numbers import finite_mean
from tipsmith.layout import DROPOFF_DAY, PREDICTION, TIPS
from tipsmith.operators.columns import COLUMN_NAME
from tipsmith.operators.distributions import Spread, histogram_with_density
from tipsmith.operators.evaluation import RESIDUAL
from tipsmith.operators.grouping import ratio_of_means
from tipsmith.operators.lines import fit_line_band
from tipsmith.operators.reports import (
    AMOUNTS,
    DAY_NAME,
    TIP_RATIOS,
    TOTAL,
    report_rows,
    fill_missing_weekdays,
)
from tipsmith.session import memoize
from tipsmith.sources.inputs import create_local_df

_MEAN_TIP_COLUMNS = f"mean_{TIPS}", f"mean_{PREDICTION}"


class ReportSet:
    """Reports that share scans. Each method matches the function of the same name in ``reports``.

    Scans run lazily and are memoized. Reports can be requested from multiple threads concurrently.
    """

    def __init__(self, scored_df: DataFrame, first_day: str = "Monday") -> None:
        trips = report_rows(scored_df, first_day)
        get_summary = memoize(lambda: _summarize(trips))
        self._days = lambda: get_summary()[0]
        self._residuals = memoize(
            lambda: histogram_with_density(trips, RESIDUAL, get_summary()[1])
        )

    def tips_by_day(self) -> DataFrame:
        return fill_missing_weekdays(
            self._days().select(DAY_NAME, "n_trips", *_MEAN_TIP_COLUMNS)
        )

    def tip_ratio_by_day(self) -> DataFrame:
        return fill_missing_weekdays(
            ratio_of_means(self._days().drop(DROPOFF_DAY), TIP_RATIOS, TOTAL)
        )

    def actual_vs_predicted(self) -> DataFrame:
        return fit_line_band(self._days(), *_MEAN_TIP_COLUMNS, key=DROPOFF_DAY)

    def residual_histogram(self) -> DataFrame:
        return self._residuals()[0].drop(COLUMN_NAME).orderBy("bin")

    def residual_density(self) -> DataFrame:
        return self._residuals()[1].orderBy("point")


def _summarize(trips: DataFrame) -> tuple[DataFrame, Spread]:
    """Return day-of-week means and the spread of all residuals, including trips with a null day."""
    daily_df = trips.groupBy(DAY_NAME).agg(
        F.min(DROPOFF_DAY).alias(DROPOFF_DAY),
        count("*").alias("n_trips"),
        *(
            finite_mean(name).alias(f"mean_{name}")
            for name in AMOUNTS
            if name in trips.columns
        ),
        Spread.of(RESIDUAL).alias("spread"),
    )
    rows = daily_df.collect()
    day_rows = sorted(
        (row for row in rows if row[DAY_NAME]), key=lambda row: row[DROPOFF_DAY]
    )
    means_df = create_local_df(
        trips.sparkSession,
        (row[:-1] for row in day_rows),
        daily_df.drop("spread").schema,
    )
    return means_df, Spread.pooled(Spread(*row.spread) for row in rows)
