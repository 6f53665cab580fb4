"""Retrain the tip model monthly, promoting each candidate only if it beats the incumbent.

    models/initial_model_<tag>             the model in use before the first month
    models/candidate_model_<month>         every candidate, with its encodings
    models/promotions/month=<month>        each promotion decision, with both RMSEs
    trusted/candidate_results_<month>      the month's test rows, scored by its candidate

Each output is committed separately, with the decision last, so an interrupted run can be resumed.
The champion model is derived from the decisions, so no separate pointer to it is stored.
"""

import logging
from bisect import bisect_left
from collections.abc import Sequence
from dataclasses import asdict, astuple, dataclass
from itertools import batched

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr
from pyspark.sql.types import StructType

from tipsmith.functions.calendar import model_tag
from tipsmith.functions.sql_text import build_lookup_expr
from tipsmith.jobs.cleaning import clean_months
from tipsmith.layout import MONTH, SAVED_MODEL_SCHEMA
from tipsmith.models.saved import SavedModels, to_table
from tipsmith.models.tip_model import TipModel, score
from tipsmith.models.training import fit_expanding_window
from tipsmith.operators.evaluation import regression_metrics
from tipsmith.operators.sampling import TEST, TRAIN, split_label, train_test_split
from tipsmith.operators.validation import (
    STANDARD_FEATURES,
    filter_unusable_rows,
    filter_usable_rows,
)
from tipsmith.session import run_concurrently
from tipsmith.sources.inputs import create_local_df
from tipsmith.sources.lake import MODELS, RAW, TRUSTED, Lake
from tipsmith.sources.table import Dataset, Table

log = logging.getLogger(__name__)

PENALTY = 0.01
MONTHS_PER_STEP = 12
DECISION_SCHEMA = (
    f"{MONTH} string, n_train bigint, n_test bigint, incumbent_tag string, "
    "incumbent_rmse double, candidate_rmse double, promoted boolean"
)


@dataclass(frozen=True)
class PromotionDecision:
    """The result of comparing a month's candidate with the incumbent on that month's test set."""

    month: str
    n_train: int
    n_test: int
    incumbent_tag: str | None
    incumbent_rmse: float | None
    candidate_rmse: float | None
    promoted: bool


class Registry:
    """The initial model, candidate models and promotion decisions under a storage root."""

    def __init__(self, lake: Lake) -> None:
        self.initial = lake.table(MODELS, "initial_model", SAVED_MODEL_SCHEMA)
        self.candidates = lake.table(MODELS, "candidate_model", SAVED_MODEL_SCHEMA)
        self.decisions = lake.monthly(
            MODELS, "promotions", StructType.fromDDL(DECISION_SCHEMA)
        )
        self.results = lake.table(TRUSTED, "candidate_results")
        self.unusable = lake.monthly(RAW, "unusable_trips")
        self._loaded: dict[str, tuple[str, TipModel]] = {}

    def in_use(
        self, before: str | None = None
    ) -> tuple[str, TipModel] | tuple[None, None]:
        """Return the champion's tag and model, either now or ``before`` a month's decision."""
        decisions = self.decisions.datasets
        promoted_months = [
            month for month in decisions if decisions[month].notes.get("promoted")
        ]
        if promoted_months := [
            month for month in promoted_months if before is None or month < before
        ]:
            return self.load(self.candidates, max(promoted_months))
        tags = self.initial.keys()
        return self.load(self.initial, tags[0]) if tags else (None, None)

    def load(self, table: Table, key: str) -> tuple[str, TipModel]:
        if table.path(key) not in self._loaded:
            (tagged_model,) = SavedModels.from_table(table.read([key])).load().items()
            self._loaded[table.path(key)] = tagged_model
        return self._loaded[table.path(key)]


def load_champion_model(lake: Lake) -> tuple[str, TipModel] | tuple[None, None]:
    """Return the tag and model to score with, resolved from the storage root alone."""
    return Registry(lake).in_use()


def retrain_and_promote(
    lake: Lake, initial: SavedModels | None = None, penalty: float = PENALTY
) -> list[PromotionDecision]:
    """Clean the landed months, evaluate those without a decision, and return the new decisions.

    A month's candidate is a ridge regression fit on the training rows of that and all earlier
    months. It is promoted if its RMSE on that month's test rows is strictly below the incumbent's,
    or if there is no incumbent. The latest ``initial`` model is the first incumbent, and is read
    only on the first run. A month without its own training or test rows has no candidate.
    """
    clean_months(lake, resume=True)
    registry = Registry(lake)
    if initial and not registry.initial.keys() and not registry.decisions.keys():
        tag, model = initial.load_latest()
        if model:
            registry.initial.create(to_table(lake.spark, {tag: model}), tag)

    decisions = []
    pending_months = [
        month for month in lake.cleaned.keys() if month not in registry.decisions
    ]
    for months in batched(pending_months, MONTHS_PER_STEP):
        _quarantine_invalid_rows(lake, registry.unusable, months)
        eligible_months = _get_months_with_both_splits(lake, months)
        _fit_and_score(
            lake,
            registry,
            [m for m in eligible_months if m not in registry.results],
            penalty,
        )
        for month in months:
            month_decisions = (
                [_decide(registry, month)] if month in eligible_months else []
            )
            decision_df = create_local_df(
                lake.spark, map(astuple, month_decisions), DECISION_SCHEMA
            ).coalesce(1)
            staged = registry.decisions.stage(decision_df, month)
            registry.decisions.commit(
                {
                    month: (
                        staged.noting(**asdict(*month_decisions))
                        if month_decisions
                        else staged
                    )
                }
            )
            decisions += month_decisions
    return decisions


def _read_valid_trips(lake: Lake, months: Sequence[str]) -> DataFrame:
    return filter_usable_rows(lake.cleaned.read(months), STANDARD_FEATURES)


def _quarantine_invalid_rows(lake: Lake, table: Table, months: Sequence[str]) -> None:
    months = [month for month in months if month not in table]
    if not months:
        return
    invalid_df = filter_unusable_rows(lake.cleaned.read(months), STANDARD_FEATURES)
    staged = dict.fromkeys(months, Dataset.empty(invalid_df))
    staged |= table.append_by(invalid_df, col(MONTH), months)
    counts = dict(table.read_datasets(staged.values()).groupBy(MONTH).count().collect())
    table.commit(
        {
            month: dataset.noting(rows=counts.get(month, 0))
            for month, dataset in staged.items()
        }
    )
    log.info("Unusable rows that were set aside, by month: %s", counts)


def _get_months_with_both_splits(lake: Lake, months: Sequence[str]) -> list[str]:
    month_splits = set(
        map(
            tuple,
            _read_valid_trips(lake, months)
            .select(MONTH, split_label())
            .distinct()
            .collect(),
        )
    )
    return [
        month for month in months if {(month, TRAIN), (month, TEST)} <= month_splits
    ]


def _fit_and_score(
    lake: Lake, registry: Registry, months: Sequence[str], penalty: float
) -> None:
    """Fit the months' candidates in shared scans, then save each and score its month's test set."""
    if not months:
        return
    training_months = [month for month in lake.cleaned.keys() if month <= months[-1]]
    first_window_expr = build_lookup_expr(
        MONTH, {month: bisect_left(months, month) for month in training_months}
    )
    train_df, _ = train_test_split(_read_valid_trips(lake, training_months))
    fits = fit_expanding_window(
        train_df, STANDARD_FEATURES, expr(first_window_expr), len(months), penalty
    )

    def stage_month(month: str) -> tuple[Dataset, Dataset]:
        fit = fits[months.index(month)]
        weights_df = to_table(lake.spark, {model_tag(month): fit.model})
        staged_model = registry.candidates.stage(weights_df, month)
        _, test_df = train_test_split(_read_valid_trips(lake, [month]))
        staged_scores = registry.results.stage(score(fit.model, test_df), month)
        n_test, rmse, *_ = regression_metrics(
            registry.results.read_datasets([staged_scores])
        ).first()
        return staged_model.noting(n_train=fit.n_train), staged_scores.noting(
            n_test=n_test, rmse=rmse
        )

    for month, (staged_model, staged_scores) in run_concurrently(
        lake.spark, stage_month, months
    ):
        registry.candidates.commit({month: staged_model})
        registry.results.commit({month: staged_scores})


def _decide(registry: Registry, month: str) -> PromotionDecision:
    tag, incumbent = registry.in_use(before=month)
    incumbent_rmse = regression_metrics(
        score(incumbent, registry.results.read([month]))
    ).first()["rmse"]
    n_train = registry.candidates.datasets[month].notes["n_train"]
    candidate_metrics = registry.results.datasets[month].notes
    promoted = candidate_metrics["rmse"] is not None and (
        incumbent_rmse is None or candidate_metrics["rmse"] < incumbent_rmse
    )
    decision = PromotionDecision(
        month,
        n_train,
        candidate_metrics["n_test"],
        tag,
        incumbent_rmse,
        candidate_metrics["rmse"],
        promoted,
    )
    log.info("%s", decision)
    return decision
