"""Salary imputation from country, title, gender and birth year.

The model is a ridge regression on log salary, so each feature has a multiplicative effect on salary and
unseen features have none. Records with identical features are aggregated into one weighted example before
being passed to MLlib, which gives the same fit from far fewer rows.
"""

import logging
import math
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from stowhouse.functions.bands import SALARY_TIERS
from stowhouse.functions.money import round_cents
from stowhouse.sources.storage import materialize

log = logging.getLogger(__name__)

# Labelled records have a positive, finite salary. One in five ids is held out for evaluation, duplicates included.
LABELLED_FILTER = "salary > 0 AND salary < double('Infinity')"
HOLDOUT_FILTER = f"{LABELLED_FILTER} AND id % 5 = 0"
TRAINING_FILTER = f"{LABELLED_FILTER} AND (id IS NULL OR id % 5 != 0)"

# Size of the hashed feature space. Hashing bounds the model size without dropping any features.
N_FEATURES = 1 << 16

# L2 regularization strength, expressed as the equivalent number of records shrinking each coefficient towards zero.
_RIDGE_PENALTY = 1.0

# Five-year birth cohorts. The year is the first four consecutive digits, regardless of date format.
_COHORT_EXPR = (
    "try_cast(regexp_extract(birthdate, '[0-9]{4}', 0) AS INT) DIV 5 AS _cohort"
)

# Normalize case and padding. Title tokens are also features, so rare titles share signal with similar ones.
_FEATURES_EXPR = """array_compact(concat(
    array('country=' || upper(trim(country)), 'title=' || upper(trim(title)),
          'gender=' || upper(trim(gender)), 'cohort=' || _cohort),
    transform(split(upper(trim(coalesce(title, ''))), ' +'), word -> 'word=' || word)
)) AS _traits"""


@dataclass(frozen=True)
class SalaryModel:
    """A fitted model and the training statistics used for prediction clipping and baselines."""

    regression: PipelineModel
    lowest: float
    highest: float
    median: float
    commonest_tier: str

    def predict(self, people_df: DataFrame) -> DataFrame:
        """Add ``predicted_salary``, rounded to cents and clipped to the range of the training salaries."""
        scored_df = self.regression.transform(
            people_df.selectExpr("*", _COHORT_EXPR).selectExpr("*", _FEATURES_EXPR)
        )
        scored_df = scored_df.withColumn("prediction", F.exp("prediction"))
        salary = F.least(
            F.greatest(round_cents("prediction"), F.lit(self.lowest)),
            F.lit(self.highest),
        )
        return scored_df.select(*people_df.columns, salary.alias("predicted_salary"))


@dataclass(frozen=True)
class PredictionResult:
    """Predictions, with the model and baseline scores on the ``held_out`` records among them."""

    rows: DataFrame
    held_out: int = 0
    score: float | None = None
    baseline: float | None = None


def _collect_salary_histogram(training_df: DataFrame) -> list[Row]:
    """Collect ascending 1%-wide buckets, each within one tier. Fewer than 150,000 cover all positive doubles."""
    rounded_df = training_df.select("salary", round_cents("salary").alias("rounded"))
    buckets_df = rounded_df.groupBy(
        SALARY_TIERS.label("rounded").alias("tier"), F.floor(100 * F.ln("salary"))
    ).agg(
        F.count("*").alias("records"),
        F.min("salary").alias("lowest"),
        F.max("salary").alias("highest"),
    )
    return sorted(buckets_df.collect(), key=lambda bucket: bucket.lowest)


def fit_salary_model(
    training_df: DataFrame, max_factor: float = 30
) -> SalaryModel | None:
    """Fit the model to labelled records, or return None if there are none.

    Salaries are clipped to within a factor of ``max_factor`` of the median, so that data entry errors cannot
    skew the fit. Pass infinity to disable clipping.
    """
    histogram = _collect_salary_histogram(training_df)
    record_count = sum(bucket.records for bucket in histogram)
    if not record_count:
        return None
    cumulative_counts = accumulate(bucket.records for bucket in histogram)
    median = next(
        bucket.lowest
        for bucket, count in zip(histogram, cumulative_counts)
        if 2 * count >= record_count
    )
    modal_tier = max(
        SALARY_TIERS.labels,
        key=lambda tier: sum(b.records for b in histogram if b.tier == tier),
    )

    log_median = math.log(median)
    max_deviation = math.log(max_factor)
    label = F.least(
        F.greatest(F.ln("salary"), F.lit(log_median - max_deviation)),
        F.lit(log_median + max_deviation),
    )
    examples_df = (
        training_df.groupBy("country", "title", "gender", F.expr(_COHORT_EXPR))
        .agg(F.avg(label).alias("label"), F.count("*").cast("double").alias("weight"))
        .selectExpr("label", "weight", _FEATURES_EXPR)
        .persist()
    )
    stages = [
        HashingTF(
            inputCol="_traits",
            outputCol="features",
            numFeatures=N_FEATURES,
            binary=True,
        ),
        LinearRegression(
            weightCol="weight",
            solver="l-bfgs",
            tol=1e-4,
            standardization=False,
            regParam=_RIDGE_PENALTY / record_count,
        ),
    ]
    try:
        regression = Pipeline(stages=stages).fit(examples_df)
    finally:
        examples_df.unpersist()
    return SalaryModel(
        regression, histogram[0].lowest, histogram[-1].highest, median, modal_tier
    )


def _fit_and_predict(
    people_df: DataFrame, columns: Sequence[str]
) -> tuple[DataFrame, SalaryModel | None]:
    model = fit_salary_model(people_df.filter(TRAINING_FILTER))
    inference_df = people_df.filter(f"salary IS NULL OR {HOLDOUT_FILTER}")
    if model is None:
        return (
            inference_df.select(
                *columns, F.lit(None).cast("double").alias("predicted_salary")
            ),
            None,
        )
    return (
        materialize(model.predict(inference_df).select(*columns, "predicted_salary")),
        model,
    )


def _evaluate_predictions(
    df: DataFrame, metric_name: str, score: Column, baseline: Column
) -> PredictionResult:
    holdout_count, *scores = df.agg(
        F.count(score), F.avg(score), F.avg(baseline)
    ).collect()[0]
    log.info(
        "%d held-out records: %s %s, baseline %s", holdout_count, metric_name, *scores
    )
    return PredictionResult(df, holdout_count, *scores)


def impute_salaries(people_df: DataFrame) -> PredictionResult:
    """Return id, country, title, salary and ``predicted_salary`` for holdout records and those with a null salary.

    The score is the mean absolute error in log salary; the baseline always predicts the training median.
    """
    predictions_df, model = _fit_and_predict(
        people_df, ("id", "country", "title", "salary")
    )
    if model is None:
        return PredictionResult(predictions_df)
    errors = (
        F.abs(F.ln("salary") - F.ln(pred))
        for pred in (F.col("predicted_salary"), F.lit(model.median))
    )
    return _evaluate_predictions(predictions_df, "log salary error", *errors)


def predict_tiers(people_df: DataFrame) -> PredictionResult:
    """Return id, country, ``actual_tier`` and ``predicted_tier`` for holdout records and those with a null salary.

    The score is the accuracy; the baseline always predicts the most frequent training tier.
    """
    predictions_df, model = _fit_and_predict(people_df, ("id", "country", "salary"))
    tiers_df = predictions_df.withColumn("rounded", round_cents("salary")).select(
        "id",
        "country",
        SALARY_TIERS.label("rounded").alias("actual_tier"),
        SALARY_TIERS.label("predicted_salary").alias("predicted_tier"),
    )
    if model is None:
        return PredictionResult(tiers_df)
    preds = (F.col("predicted_tier"), F.lit(model.commonest_tier))
    return _evaluate_predictions(
        tiers_df,
        "tier accuracy",
        *((F.col("actual_tier") == pred).cast("int") for pred in preds),
    )
