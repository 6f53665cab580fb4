"""Monitor saved models on out-of-sample trips."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, expr, lit, row_number

from tipsmith.functions.sql_text import array_literal
from tipsmith.layout import LICENSE, MODEL_TAG, MONTH
from tipsmith.models.saved import SavedModels
from tipsmith.models.tip_model import score_with_selected_model
from tipsmith.operators.columns import COLUMN_NAME
from tipsmith.operators.evaluation import regression_metrics
from tipsmith.operators.profiling import value_counts
from tipsmith.operators.validation import Features, filter_usable_rows
from tipsmith.session import checkpoint


def compare_models(trips: DataFrame, saved: SavedModels, by: str = MONTH) -> DataFrame:
    """Compute every model's error metrics on each group's usable trips in a single scan.

    ``is_best`` marks the lowest RMSE in each group. Ties go to the later model.
    """
    models = saved.load()
    model_indices = f"CAST({array_literal(range(len(models)))} AS array<int>)"
    exploded_df = filter_usable_rows(trips).withColumn(
        "_model", expr(f"explode({model_indices})")
    )
    scored_df = score_with_selected_model(
        list(models.values()), exploded_df, col("_model")
    )
    rank_window = Window.partitionBy(by).orderBy("rmse", desc("_model"))
    return regression_metrics(scored_df, ["_model", by]).select(
        expr(f"string(get({array_literal(models)}, _model))").alias(MODEL_TAG),
        by,
        "n_trips",
        "rmse",
        "r2",
        (row_number().over(rank_window) == 1).alias("is_best"),
    )


def count_unseen_values(trips: DataFrame, saved: SavedModels) -> DataFrame:
    """Count unseen values, their rows, and null rows for each model and categorical feature.

    A value is unseen if the model has no weight or rank for it. Trips are aggregated once by value,
    and unseen counts are the totals minus the seen counts, which avoids a cross join of values
    and models.
    """
    categorical_cols = [*Features.by_type(trips).categorical, LICENSE]
    counts_df = checkpoint(
        value_counts(trips, categorical_cols).selectExpr(
            f"{COLUMN_NAME} AS feature",
            "coalesce(text, string(number)) AS value",
            "n_rows",
        )
    )
    totals_df = counts_df.groupBy("feature").agg(
        expr("sum(if(value IS NULL, 0, n_rows))").alias("rows"),
        count("value").alias("values"),
        expr("sum(if(value IS NULL, n_rows, 0))").alias("nulls"),
    )
    weights_df = saved.weights.filter(col("feature") != LICENSE)
    known_values_df = weights_df.selectExpr(
        MODEL_TAG, "feature", "string(slot) AS value"
    ).union(saved.licenses.select(MODEL_TAG, lit(LICENSE), LICENSE))
    seen_counts_df = (
        known_values_df.join(counts_df, ["feature", "value"])
        .groupBy(MODEL_TAG, "feature")
        .agg(F.sum("n_rows").alias("seen_rows"), count("*").alias("seen_values"))
    )
    return (
        saved.weights.select(MODEL_TAG)
        .distinct()
        .withColumn("feature", expr(f"explode({array_literal(categorical_cols)})"))
        .join(totals_df, "feature", "left")
        .join(seen_counts_df, [MODEL_TAG, "feature"], "left")
        .fillna(0)
        .selectExpr(
            MODEL_TAG,
            "feature",
            "rows - seen_rows AS n_unseen_rows",
            "values - seen_values AS n_unseen_values",
            "nulls AS n_null_rows",
        )
    )
