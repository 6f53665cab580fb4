"""Predict a tip for every trip by imputing the missing values that would otherwise quarantine it.

Fitting and imputation are separate jobs that share only ``models/fill_values_<tag>``, so the trips
being scored can never leak into the fill values.
"""

import logging

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, nullif

from tipsmith.jobs.scoring import tagged_scores
from tipsmith.layout import MEASURES, MONTH, TIPS, ZONES
from tipsmith.models.saved import SavedModels
from tipsmith.models.tip_model import TipModel
from tipsmith.operators.imputation import impute_missing, imputed_counts, fit_medians
from tipsmith.operators.lookups import MAX_MONTHS, collect_at_most
from tipsmith.sources.conform import require_columns
from tipsmith.sources.lake import Lake

log = logging.getLogger(__name__)

IMPUTABLE_COLUMNS = tuple(name for name in MEASURES if name != TIPS)
BY_ROUTE = "route"
# No calendar field takes this value, so no model has a weight for it.
UNKNOWN_CATEGORY_SENTINEL = -(2**31)


def fit_fill_values(lake: Lake, train_df: DataFrame, tag: str = BY_ROUTE) -> str:
    """Save the per-route and global medians of cleaned trips, and return their path."""
    require_columns(train_df, [*ZONES, *IMPUTABLE_COLUMNS], "The training trips")
    return lake.fill_values.create(fit_medians(train_df, ZONES, IMPUTABLE_COLUMNS), tag)


def score_imputed(
    lake: Lake, trips: DataFrame, saved_models: SavedModels, tag: str = BY_ROUTE
) -> dict[tuple[str, str], int]:
    """Impute cleaned trips from the saved fill values, and score them all with the latest model.

    Writes them to ``trusted/imputed_trips`` with ``filled_columns``; a rerun overwrites its months.
    Returns the number of imputed values per month and column.
    """
    require_columns(trips, [MONTH, *ZONES, *IMPUTABLE_COLUMNS], "The trips to fill")
    table = lake.imputed
    imputed_df = impute_missing(trips, lake.fill_values.read([tag]), ZONES)
    staged = table.stage_by(
        _score_with_null_categories(*saved_models.load_latest(), imputed_df), col(MONTH)
    )
    table.commit(staged)

    counts_df = imputed_counts(table.read(staged), MONTH)
    count_rows = collect_at_most(
        counts_df, MAX_MONTHS * len(IMPUTABLE_COLUMNS), "months and columns"
    )
    counts = {(month, name): n_imputed for month, name, n_imputed in sorted(count_rows)}
    log.info("Filled values per month and column: %s", counts)
    return counts


def _score_with_null_categories(
    tag: str | None, model: TipModel | None, trips: DataFrame
) -> DataFrame:
    """Score trips, treating null categories as unseen: they contribute nothing and stay null."""
    categorical_cols = model.features.categorical if model else ()
    filled_df = trips.withColumns(
        {
            name: coalesce(name, lit(UNKNOWN_CATEGORY_SENTINEL))
            for name in categorical_cols
        }
    )
    scored_df = tagged_scores(model, tag, filled_df)
    return scored_df.withColumns(
        {
            name: nullif(name, lit(UNKNOWN_CATEGORY_SENTINEL))
            for name in categorical_cols
        }
    )
