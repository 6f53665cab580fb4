"""Clean for-hire trips, model their tips and report on the model."""

import argparse
import logging
import re
from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from tipsmith.errors import MissingDatasetError, TipsmithError
from tipsmith.jobs import (
    challengers,
    cleaning,
    compaction,
    decoding,
    history_features,
    imputation,
    issue_history,
    landing,
    promotion,
    refresh,
    reissues,
    reporting,
    scoring,
    training,
)
from tipsmith.models.saved import SavedModels, to_table
from tipsmith.operators.cleaning import CORRECTED_RULES, STANDARD_RULES, CleaningRules
from tipsmith.plans.catalog import named_queries
from tipsmith.session import build_session
from tipsmith.sources.inputs import read_source_trips
from tipsmith.sources.lake import Lake
from tipsmith.streaming import ingest, monitors
from tipsmith.streaming.sink import Arrivals

log = logging.getLogger("tipsmith")

MAX_DISPLAY_ROWS = 200

STREAMS = {
    "clean": ingest.start_cleaning,
    "distinct": ingest.start_dropping_duplicates,
    "score": lambda lake, source: ingest.start_scoring(
        lake, source, _get_scoring_models(lake)
    ),
    "reissues": ingest.start_applying_reissues,
    "tips-by-day": monitors.start_tips_by_day,
    "hourly-tips": monitors.start_hourly_tips,
    "model-error": monitors.start_model_error,
    "refit": monitors.start_refitting,
}
CHALLENGERS = {
    "tip-chance": challengers.train_tip_chance,
    "boosted": challengers.train_boosted_trees,
}


def month(text: str) -> str:
    if not re.fullmatch(r"[0-9]{4}-(0[1-9]|1[0-2])", text):
        raise argparse.ArgumentTypeError(f"{text} is not a month as yyyy-MM")
    return text


def time(text: str) -> datetime:
    return datetime.fromisoformat(text)


def share(text: str) -> float:
    if not 0 < float(text) <= 1:
        raise argparse.ArgumentTypeError(f"{text} is not above 0 and at most 1")
    return float(text)


OPTIONS = {
    "root": {"help": "the storage root that holds the four zones"},
    "path": {"help": "a Parquet file or a folder of them"},
    "tag": {"help": "a model's tag, such as 22-06"},
    "stream": {"choices": STREAMS},
    "model": {"choices": CHALLENGERS},
    "name": {"help": "one of the names that the queries command lists"},
    "data_dir": {"help": "a folder with trips.parquet and the other tables"},
    "--month": {
        "type": month,
        "help": "the yyyy-MM of the rows, if they have no file_month",
    },
    "--issued-at": {
        "type": time,
        "help": "when the file came out, if its rows have no issued_at",
    },
    "--as-of": {
        "type": time,
        "default": datetime.max,
        "help": "the time; by default the latest",
    },
    "--months": {"nargs": "+", "help": "the yyyy-MM months to work on; all by default"},
    "--append": {
        "action": "store_true",
        "help": "add new rows to months that have landed",
    },
    "--file-mib": {
        "type": int,
        "default": 128,
        "help": "the size of file to aim for, in MiB",
    },
    "--corrected": {
        "action": "store_true",
        "help": "drop copies and flag the true weekend",
    },
    "--resume": {"action": "store_true", "help": "keep what an earlier run finished"},
    "--files": {
        "type": int,
        "help": "files per month; by default every task writes its own",
    },
    "--tag": {"help": "the model's tag; by default the yy-MM of the latest month"},
    "--fills": {"default": imputation.BY_ROUTE, "help": "the tag of the saved medians"},
    "--penalties": {
        "type": float,
        "nargs": "+",
        "default": [0.0],
        "help": "ridge penalties",
    },
    "--sample": {
        "type": share,
        "help": "the share of trips that the diagnostics look at",
    },
    "--files-per-batch": {"type": int, "help": "the most files to take in one batch"},
    "--interval": {
        "help": "keep running, with a batch this often, such as '5 minutes'"
    },
    "--output": {
        "help": "write the whole result here as Parquet instead of showing its top"
    },
}

Command = Callable[[SparkSession, argparse.Namespace], None]


def land(spark: SparkSession, args: argparse.Namespace) -> None:
    """Ingest source trips into the landing zone."""
    source_df = read_source_trips(spark, args.path, args.month)
    landing.land_trips(Lake(spark, args.root), source_df, args.append)


def explore(spark: SparkSession, args: argparse.Namespace) -> None:
    """Profile landed trips."""
    _show(landing.explore(Lake(spark, args.root).landed.read(args.months)))


def clean(spark: SparkSession, args: argparse.Namespace) -> None:
    """Clean landed months and write them to the raw zone."""
    lake = Lake(spark, args.root)
    cleaning.clean_months(
        lake, args.months, _get_cleaning_rules(args), args.resume, args.files
    )


def reconcile(spark: SparkSession, args: argparse.Namespace) -> None:
    """Reconcile the raw zone against the landing zone by month."""
    _show(cleaning.reconcile_zones(Lake(spark, args.root)).orderBy("file_month"))


def reissue(spark: SparkSession, args: argparse.Namespace) -> None:
    """Overwrite cleaned months with their reissued files."""
    reissued_df = read_source_trips(spark, args.path, args.month, args.issued_at)
    reissues.apply_reissues(Lake(spark, args.root), reissued_df)


def publish(spark: SparkSession, args: argparse.Namespace) -> None:
    """Clean the source file versions and add them to the append-only history."""
    source_df = read_source_trips(spark, args.path, args.month, args.issued_at)
    issue_history.publish_issues(Lake(spark, args.root), source_df)


def snapshot(spark: SparkSession, args: argparse.Namespace) -> None:
    """Show or write a point-in-time snapshot of the published trips."""
    _write_or_show(
        issue_history.read_as_of(Lake(spark, args.root), args.as_of, args.months),
        args.output,
    )


def rescore(spark: SparkSession, args: argparse.Namespace) -> None:
    """Score newly cleaned or reissued months and refresh the tips-by-day aggregates."""
    lake = Lake(spark, args.root)
    refresh.refresh_scores(lake, _get_scoring_models(lake))


def compact(spark: SparkSession, args: argparse.Namespace) -> None:
    """Compact the small files in cleaned months."""
    compaction.compact_months(
        Lake(spark, args.root), args.months, args.file_mib * 2**20
    )


def upsert(spark: SparkSession, args: argparse.Namespace) -> None:
    """Upsert records into the current-state table, which has one row per trip."""
    source_df = read_source_trips(
        spark, args.path, args.month, args.issued_at, number_rows=False
    )
    reissues.upsert_current(Lake(spark, args.root), source_df)


def validate(spark: SparkSession, args: argparse.Namespace) -> None:
    """Quarantine cleaned trips that are invalid for training."""
    lake = Lake(spark, args.root)
    cleaning.quarantine_invalid_trips(lake, lake.cleaned.read(args.months))


def train(spark: SparkSession, args: argparse.Namespace) -> None:
    """Cross-validate, fit, save and evaluate one model."""
    settings = training.TrainingSettings(penalties=args.penalties)
    training.train_from_raw(
        Lake(spark, args.root), args.months, settings, args.tag, args.resume
    )


def train_monthly(spark: SparkSession, args: argparse.Namespace) -> None:
    """Fit, save and evaluate a model for each month without one, tuning the ridge penalty."""
    lake = Lake(spark, args.root)
    settings = training.TrainingSettings(penalties=args.penalties)
    training.train_monthly_models(lake, lake.cleaned.read(args.months), settings)


def retrain(spark: SparkSession, args: argparse.Namespace) -> None:
    """Clean new months, fit a candidate for each, and promote it if it beats the champion model."""
    lake = Lake(spark, args.root)
    promotion.retrain_and_promote(lake, scoring.get_saved_models(lake))
    _show(promotion.Registry(lake).decisions.read().orderBy("file_month"))


def learn_fills(spark: SparkSession, args: argparse.Namespace) -> None:
    """Compute and save per-route medians from cleaned months for imputation."""
    lake = Lake(spark, args.root)
    imputation.fit_fill_values(lake, lake.cleaned.read(args.months), args.fills)


def impute(spark: SparkSession, args: argparse.Namespace) -> None:
    """Impute missing values in cleaned months with the saved medians and score every trip."""
    lake = Lake(spark, args.root)
    imputation.score_imputed(
        lake, lake.cleaned.read(args.months), _get_scoring_models(lake), args.fills
    )


def history(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write cleaned trips with features for recent tips by zone and route."""
    lake = Lake(spark, args.root)
    history_features.write_history_features(lake, lake.landed.read(), args.months)


def challenge(spark: SparkSession, args: argparse.Namespace) -> None:
    """Fit, save and evaluate a challenger: a logistic tip/no-tip model or boosted trees."""
    lake = Lake(spark, args.root)
    CHALLENGERS[args.model](
        lake, lake.cleaned.read(args.months), args.tag or args.model
    )


def decode(spark: SparkSession, args: argparse.Namespace) -> None:
    """Validate a model's stored test vectors and show the feature at each vector index."""
    lake = Lake(spark, args.root)
    decoding.check_stored_predictions(lake, [args.tag])
    _show(decoding.decode_features(lake, [args.tag]).orderBy("file_month", "slot"))


def score(spark: SparkSession, args: argparse.Namespace) -> None:
    """Score cleaned months with the champion model, falling back to the latest model."""
    lake = Lake(spark, args.root)
    scoring.score_with_latest(
        lake, lake.cleaned.read(args.months), _get_scoring_models(lake)
    )


def report(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write and show the reports for a model's test set."""
    lake = Lake(spark, args.root)
    reporting.write_reports(lake, args.tag, args.sample)
    for name in reporting.REPORTS:
        print(name)
        _show(reporting.read_report(lake, name, args.tag))


def run(spark: SparkSession, args: argparse.Namespace) -> None:
    """Clean, train, score and report, skipping stages completed by a previous run."""
    lake = Lake(spark, args.root)
    reporting.run_landing_to_reports(
        lake, args.months, _get_cleaning_rules(args), tag=args.tag
    )


def stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a streaming job that processes files as they arrive."""
    source = Arrivals(args.path, args.files_per_batch, args.interval)
    STREAMS[args.stream](Lake(spark, args.root), source).awaitTermination()


def unused(spark: SparkSession, args: argparse.Namespace) -> None:
    """List orphaned folders that are no longer referenced by any table."""
    for table in Lake(spark, args.root).tables():
        for folder in table.unused_folders():
            print(folder)


def query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a named query on a folder of tables."""
    queries = named_queries()
    if args.name not in queries:
        raise TipsmithError(
            f"There is no query {args.name}. The queries command lists them."
        )
    _write_or_show(queries[args.name](spark, args.data_dir), args.output)


COMMANDS: dict[Command, Sequence[str]] = {
    land: ["root", "path", "--month", "--append"],
    explore: ["root", "--months"],
    clean: ["root", "--months", "--corrected", "--resume", "--files"],
    reconcile: ["root"],
    reissue: ["root", "path", "--month", "--issued-at"],
    publish: ["root", "path", "--month", "--issued-at"],
    snapshot: ["root", "--as-of", "--months", "--output"],
    rescore: ["root"],
    compact: ["root", "--months", "--file-mib"],
    upsert: ["root", "path", "--month", "--issued-at"],
    validate: ["root", "--months"],
    train: ["root", "--months", "--tag", "--penalties", "--resume"],
    train_monthly: ["root", "--months", "--penalties"],
    retrain: ["root"],
    learn_fills: ["root", "--months", "--fills"],
    impute: ["root", "--months", "--fills"],
    history: ["root", "--months"],
    challenge: ["root", "model", "--months", "--tag"],
    decode: ["root", "tag"],
    score: ["root", "--months"],
    report: ["root", "tag", "--sample"],
    run: ["root", "--months", "--corrected", "--tag"],
    stream: ["root", "stream", "path", "--files-per-batch", "--interval"],
    unused: ["root"],
    query: ["name", "data_dir", "--output"],
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run a CLI command. On a user-fixable error, log a message and return exit code 1."""
    parser = argparse.ArgumentParser(prog="tipsmith", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for command, options in COMMANDS.items():
        subparser = subparsers.add_parser(
            command.__name__.replace("_", "-"), help=command.__doc__
        )
        subparser.set_defaults(command=command)
        for option in options:
            subparser.add_argument(option, **OPTIONS[option])
    subparsers.add_parser("queries", help="List the named queries.").set_defaults(
        command=None
    )
    args = parser.parse_args(argv)

    if args.command is None:
        for name, query_fn in named_queries().items():
            print(f"{name:30}{query_fn.__doc__}")
        return 0
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    try:
        args.command(build_session(), args)
    except (TipsmithError, AnalysisException) as error:
        log.error("%s", str(error).splitlines()[0])
        return 1
    return 0


def _get_cleaning_rules(args: argparse.Namespace) -> CleaningRules:
    return CORRECTED_RULES if args.corrected else STANDARD_RULES


def _get_scoring_models(lake: Lake) -> SavedModels:
    """Return the champion model if there is one, else all saved models (scoring uses the latest)."""
    tag, champion = promotion.load_champion_model(lake)
    if champion:
        return SavedModels.from_table(to_table(lake.spark, {tag: champion}))
    if not lake.models.datasets:
        raise MissingDatasetError(
            f"{lake.models.zone} holds no model. Train one first."
        )
    return scoring.get_saved_models(lake)


def _write_or_show(df: DataFrame, output_path: str | None) -> None:
    if output_path:
        df.write.parquet(output_path)
    else:
        _show(df)


def _show(df: DataFrame) -> None:
    df.show(MAX_DISPLAY_ROWS, truncate=40)
