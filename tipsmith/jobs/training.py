"""Train models on cleaned trips, and save them with their test results.

A run has three stages, each committed separately: quarantine the unusable rows, fit and save the
model, and score the test rows. A restarted run resumes from the first incomplete stage.
"""

import logging
from collections import ChainMap
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import batched

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, get, lit, when

from tipsmith.errors import MissingDatasetError, TipsmithError
from tipsmith.functions.calendar import model_tag
from tipsmith.functions.draws import assign_fold, is_sampled
from tipsmith.functions.sql_text import array_literal
from tipsmith.jobs.scoring import (
    get_month_index,
    save_models,
    get_saved_models,
    stage_test_results,
)
from tipsmith.layout import LICENSE, MODEL_TAG, MONTH, TIPS, TRIP_ID
from tipsmith.models.training import (
    CrossValidationResult,
    FitResult,
    cross_validate_groups,
    fit_per_group,
)
from tipsmith.operators.lookups import distinct_keys
from tipsmith.operators.sampling import SPLIT_SEED, TRAINING_SHARE, train_test_split
from tipsmith.operators.validation import (
    Features,
    filter_unusable_rows,
    filter_usable_rows,
)
from tipsmith.session import run_concurrently
from tipsmith.sources.conform import require_columns
from tipsmith.sources.lake import Lake
from tipsmith.sources.table import Dataset, Table

log = logging.getLogger(__name__)

MONTHS_PER_STEP = 12

_SPLIT_METADATA_KEY = "share_and_seed"


@dataclass(frozen=True)
class TrainingSettings:
    """Training configuration. If ``features`` is None, features are selected by column type.

    Folds are assigned by hashing the trip ID, or by ID modulo ``folds`` if ``hashed_folds`` is off.
    """

    features: Features | None = None
    training_share: float = TRAINING_SHARE
    seed: int = SPLIT_SEED
    folds: int = 3
    penalties: Sequence[float] = (0.0,)
    hashed_folds: bool = True


@dataclass(frozen=True)
class TrainingReport:
    """Training results for one model tag. A metric is None if there were no rows to evaluate.

    ``grid`` lists each candidate penalty with its cross-validated RMSE and its test RMSE.
    """

    tag: str
    n_unusable: int
    n_train: int = 0
    train_rmse: float | None = None
    penalty: float | None = None
    cross_validated_rmse: float | None = None
    n_test: int = 0
    test_rmse: float | None = None
    test_r2: float | None = None
    grid: Sequence[Sequence[float | None]] = ()


def train_from_raw(
    lake: Lake,
    months: Sequence[str] | None = None,
    settings: TrainingSettings = TrainingSettings(),
    tag: str | None = None,
    resume: bool = False,
) -> TrainingReport:
    """Run ``train_model`` on the raw zone's cleaned months (all by default).

    The default tag is derived from the latest of those months.
    """
    months = lake.cleaned.keys() if months is None else months
    if not months:
        raise MissingDatasetError(f"{lake.cleaned.zone} holds no cleaned month.")
    trips = lake.cleaned.read(months)
    return train_model(lake, trips, tag or model_tag(max(months)), settings, resume)


def train_model(
    lake: Lake,
    trips: DataFrame,
    tag: str,
    settings: TrainingSettings = TrainingSettings(),
    resume: bool = False,
) -> TrainingReport:
    """Split cleaned trips, cross-validate on the training set, and refit and save the best model.

    Test rows are written to ``trusted/test_results_<tag>`` with their predictions and MLlib feature
    vectors. Fails if the tag already has outputs, unless ``resume`` is set.
    """
    if not resume:
        for table in (lake.models, lake.test_results, lake.set_aside):
            table.require_absent([tag])

    run = _TrainingRun(lake, trips, [tag], None, settings)
    run.set_aside_unusable()
    if run.lacks_models():
        run.select_and_save()
    run.score_test_rows()
    return load_training_report(lake, tag)


def train_monthly_models(
    lake: Lake, trips: DataFrame, settings: TrainingSettings = TrainingSettings()
) -> dict[str, TrainingReport]:
    """Train, save and test a separate model on each month's data; return the reports by month.

    Multiple penalties are compared by cross-validation within each month. Months are batched by
    ``MONTHS_PER_STEP`` to share scans, which does not affect results. Completed months are skipped.
    """
    tags = {month: model_tag(month) for month in distinct_keys(trips, MONTH)}
    if len(set(tags.values())) < len(tags):
        raise TipsmithError(f"Two of the months {list(tags)} would share a model tag.")

    pending_months = [
        month for month, tag in tags.items() if tag not in lake.test_results
    ]
    for months in batched(pending_months, MONTHS_PER_STEP):
        batch_df = trips.filter(col(MONTH).isin(*months))
        run = _TrainingRun(
            lake, batch_df, [tags[month] for month in months], months, settings
        )
        run.set_aside_unusable()
        if run.lacks_models() and len(settings.penalties) > 1:
            run.select_and_save()
        elif run.lacks_models():
            run.fit_and_save()
        run.score_test_rows()
    return {month: load_training_report(lake, tag) for month, tag in tags.items()}


def load_training_report(lake: Lake, tag: str) -> TrainingReport:
    """Build a report from the metadata recorded by each stage of a completed run."""
    tables = (lake.set_aside, lake.models, lake.test_results)
    metadata = ChainMap(
        *(table.datasets[tag].notes for table in tables if tag in table)
    )
    return TrainingReport(
        tag,
        **{
            name: value
            for name, value in metadata.items()
            if name != _SPLIT_METADATA_KEY
        },
    )


class _TrainingRun:
    """Runs the training stages for one tag per month in ``months``, or one tag over all rows."""

    def __init__(
        self,
        lake: Lake,
        trips: DataFrame,
        tags: Sequence[str],
        months: Sequence[str] | None,
        settings: TrainingSettings,
    ) -> None:
        self.lake = lake
        self.tags = tags
        self.months = months
        self.settings = settings
        self.place = get_month_index(months) if months else lit(0)
        self.features = settings.features or Features.by_type(trips)
        require_columns(
            trips, [TRIP_ID, LICENSE, TIPS, *self.features.names], "The cleaned trips"
        )
        self.split = [settings.training_share, settings.seed]
        for tag in tags:
            if (
                tag in lake.set_aside
                and lake.set_aside.datasets[tag].notes[_SPLIT_METADATA_KEY]
                != self.split
            ):
                raise TipsmithError(
                    f"{tag} was begun with another split. Its test would leak."
                )

        tagged_df = trips.withColumn(
            MODEL_TAG, get(expr(array_literal(tags)), self.place)
        )
        self.unusable = filter_unusable_rows(tagged_df, self.features)
        self.usable = filter_usable_rows(trips, self.features)
        self.training, self.test = train_test_split(self.usable, *self.split)
        saved_tags = [tag for tag in tags if tag in lake.models]
        self.models = get_saved_models(lake, saved_tags).load() if saved_tags else {}

    def set_aside_unusable(self) -> None:
        table = self.lake.set_aside
        if all(tag in table for tag in self.tags):
            return
        staged = self._stage(table, self.unusable)
        counts = dict(
            table.read_datasets(staged.values()).groupBy(MODEL_TAG).count().collect()
        )
        for tag, dataset in staged.items():
            staged[tag] = dataset.noting(
                n_unusable=counts.get(tag, 0), **{_SPLIT_METADATA_KEY: self.split}
            )
        table.commit(staged)

    def lacks_models(self) -> bool:
        return len(self.models) < len(self.tags)

    def fit_and_save(self) -> None:
        (penalty,) = self.settings.penalties
        fits = fit_per_group(
            self.training, self.features, self.place, len(self.tags), penalty
        )
        self._save([(fit, {"penalty": penalty}) for fit in fits])

    def select_and_save(self) -> None:
        """Cross-validate the penalties on each tag's training rows, and save the best refit."""
        n_folds = self.settings.folds
        seed = self.settings.seed
        fold = assign_fold(
            TRIP_ID, n_folds, seed if self.settings.hashed_folds else None
        )
        split_index = when(is_sampled(TRIP_ID, *self.split), fold).otherwise(n_folds)
        penalties = self.settings.penalties
        cv_results = cross_validate_groups(
            self.usable,
            self.features,
            self.place,
            len(self.tags),
            split_index,
            n_folds,
            penalties,
        )
        self._save(
            [
                (cv_result.best, _build_search_metadata(cv_result))
                for cv_result in cv_results
            ]
        )

    def score_test_rows(self) -> None:
        table = self.lake.test_results

        def stage_results(tag: str) -> Dataset:
            test_df = self.test
            if self.months:
                # Unlike a filter on the month index, this predicate is pushed down to the scan.
                test_df = test_df.filter(
                    col(MONTH) == self.months[self.tags.index(tag)]
                )
            return stage_test_results(self.lake, self.models.get(tag), tag, test_df)

        missing_tags = [tag for tag in self.tags if tag not in table]
        for tag, dataset in run_concurrently(
            self.lake.spark, stage_results, missing_tags
        ):
            table.commit({tag: dataset})
            log.info("%s", load_training_report(self.lake, tag))

    def _save(self, fits: Sequence[tuple[FitResult, dict]]) -> None:
        """Save each tag's model and metadata, skipping tags already saved or with no rows."""
        models, metadata = {}, {}
        for tag, (fit, extra_metadata) in zip(self.tags, fits):
            if fit.model and tag not in self.models:
                models[tag] = fit.model
                metadata[tag] = {
                    "n_train": fit.n_train,
                    "train_rmse": fit.train_rmse,
                    **extra_metadata,
                }
        save_models(self.lake, models, metadata)
        self.models |= models

    def _stage(self, table: Table, rows: DataFrame) -> dict[str, Dataset]:
        """Stage a dataset per tag, even if empty. A single tag is written without a sort by tag."""
        if len(self.tags) == 1:
            return {self.tags[0]: table.stage(rows, self.tags[0])}
        empty_datasets = dict.fromkeys(self.tags, Dataset.empty(rows))
        return empty_datasets | table.stage_by(rows, col(MODEL_TAG))


def _build_search_metadata(cv_result: CrossValidationResult) -> dict:
    grid = [
        [p, rmse, cv_result.refits[p].valid_rmse]
        for p, rmse in cv_result.errors.items()
    ]
    return {
        "penalty": cv_result.best_penalty,
        "cross_validated_rmse": cv_result.mean_rmse,
        "grid": grid,
    }
