from dataclasses import astuple

import pytest

from tests import brute_force, made_up
from tests.brute_force import rmse, compute_train_mask
from tests.support import assert_same_rows, connect_duckdb, get_file_mtimes
from tipsmith.jobs import promotion
from tipsmith.jobs.landing import land_trips
from tipsmith.jobs.promotion import Registry, load_champion_model, retrain_and_promote
from tipsmith.layout import LANDED_SCHEMA
from tipsmith.models.tip_model import score
from tipsmith.operators.evaluation import regression_metrics
from tipsmith.plans import modeling, shared_sql
from tipsmith.plans.inputs import read_models
from tipsmith.sources.lake import Lake

MONTHS = ["2021-05", "2021-06", "2021-07"]


def compute_expected_decisions(data_dir):
    """Yield the expected promotion decisions, using a dense ridge fit for each month."""
    scored_sql = shared_sql.predicted(
        shared_sql.cleaned("trips"), shared_sql.LATEST_TAG
    )
    pdf = brute_force.usable(
        connect_duckdb(data_dir).sql(scored_sql).to_arrow_table().to_pandas()
    )
    tag, incumbent = pdf.model_tag.iloc[0], lambda test: test.prediction
    all_train = pdf[compute_train_mask(pdf)]
    all_test = pdf[~compute_train_mask(pdf)]
    for month in sorted(set(all_train.file_month) & set(all_test.file_month)):
        train, test = (
            all_train[all_train.file_month <= month],
            all_test[all_test.file_month == month],
        )
        candidate = brute_force.fit_ridge(train, 0.01)
        incumbent_rmse, candidate_rmse = (
            rmse(test.tips, model(test)) for model in (incumbent, candidate)
        )
        yield month, len(train), len(
            test
        ), tag, incumbent_rmse, candidate_rmse, candidate_rmse < incumbent_rmse
        if candidate_rmse < incumbent_rmse:
            tag, incumbent = month[-5:], candidate


@pytest.mark.parametrize("tables", ["larger_dir", "odd_dir"])
def test_promotion_decisions_match_monthly_reference_fit(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    actual = modeling.retrain_and_promote(spark, data_dir).collect()
    assert_same_rows(actual, compute_expected_decisions(data_dir), tolerance=1e-5)
    assert actual == sorted(actual)


def test_restart_and_new_month_preserve_past_decisions(
    spark, tmp_path, odd_dir, monkeypatch
):
    rows = [
        *made_up.generate_landed_trips(900, MONTHS),
        made_up.trip(7, MONTHS[1], tolls=None),
    ]
    trips_df = made_up.make_df(spark, rows, LANDED_SCHEMA)
    initial_models = read_models(spark, odd_dir)
    full_lake, incremental_lake = (
        Lake(spark, str(tmp_path / name)) for name in ("at_once", "stepwise")
    )
    land_trips(full_lake, trips_df)
    expected = retrain_and_promote(full_lake, initial_models)

    land_trips(incremental_lake, trips_df.where("file_month < '2021-07'"))
    original_decide = promotion._decide

    def interrupt_in_june(registry, month):
        if month == MONTHS[1]:
            raise KeyboardInterrupt
        return original_decide(registry, month)

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(promotion, "_decide", interrupt_in_june)
        retrain_and_promote(incremental_lake, initial_models)
    mtimes_before = get_file_mtimes(incremental_lake.root, "part-*")
    restarted_lake = Lake(spark, incremental_lake.root)
    land_trips(restarted_lake, trips_df)
    assert [
        decision.month for decision in retrain_and_promote(restarted_lake)
    ] == MONTHS[1:]
    assert retrain_and_promote(Lake(spark, incremental_lake.root)) == []
    assert (
        mtimes_before.items()
        <= get_file_mtimes(incremental_lake.root, "part-*").items()
    )

    registry = Registry(Lake(spark, incremental_lake.root))
    assert_same_rows(registry.decisions.read().collect(), map(astuple, expected))
    assert registry.candidates.keys() == MONTHS
    assert [
        dataset.notes["rows"] for dataset in registry.unusable.datasets.values()
    ] == [0, 1, 0]
    assert registry.unusable.read().first().bad_columns == "tolls"


def test_first_candidate_is_promoted_without_incumbent_and_loads_from_lake_root(
    spark, lake
):
    # April has a single row, which is not enough to both train and test a candidate.
    rows = [made_up.trip(1, "2021-04"), *made_up.generate_landed_trips(200, MONTHS[:1])]
    land_trips(lake, made_up.make_df(spark, rows, LANDED_SCHEMA))
    assert load_champion_model(lake) == (None, None)
    [decision] = retrain_and_promote(lake)
    assert (decision.incumbent_tag, decision.incumbent_rmse, decision.promoted) == (
        None,
        None,
        True,
    )

    tag, model = load_champion_model(Lake(spark, lake.root))
    champion_rmse = regression_metrics(
        score(model, Registry(lake).results.read())
    ).first()["rmse"]
    assert (tag, champion_rmse) == ("21-05", pytest.approx(decision.candidate_rmse))
