"""Model evaluation metrics, returned as single-row DataFrames."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, count_if, lit, try_divide

from starmart.operators.ordered import running_sum, with_ordered_windows


def evaluate_classifier(
    predictions: DataFrame, label_col: str, score_col: str
) -> DataFrame:
    """Compute exact ROC AUC and calibration metrics, ignoring rows with a null label."""
    positives = col("positives")
    negatives = col("negatives")
    counts_by_score = (
        predictions.dropna(subset=label_col)
        .groupBy(score_col)
        .agg(
            count_if(col(label_col)).alias("positives"),
            count_if(~col(label_col)).alias("negatives"),
        )
    )
    negatives_below = col("negatives_so_far") - negatives / 2
    cases = F.sum(positives + negatives)
    pair_count = F.sum(positives).cast("double") * F.sum(negatives)
    return with_ordered_windows(
        counts_by_score, [score_col], negatives_so_far=running_sum(negatives)
    ).agg(
        coalesce(cases, lit(0)).alias("cases"),
        try_divide(F.sum(positives * negatives_below), pair_count).alias("roc_auc"),
        try_divide(F.sum(col(score_col) * (positives + negatives)), cases).alias(
            "mean_probability"
        ),
        try_divide(F.sum(positives), cases).alias("observed_rate"),
    )


def evaluate_forecast(predictions: DataFrame, forecast_col: str) -> DataFrame:
    """Compute forecast MAE and totals against `actual_profit`, with `last_year_profit` as a naive baseline."""
    actual = col("actual_profit").cast("double")
    return predictions.agg(
        count("*").alias("cases"),
        avg(F.abs(col(forecast_col) - actual)).alias("mean_absolute_error"),
        avg(F.abs(col("last_year_profit") - actual)).alias("last_year_error"),
        F.sum(forecast_col).alias("forecast_total"),
        F.sum(actual).alias("actual_total"),
    )
