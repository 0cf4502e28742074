"""Logistic regression models trained on earlier seasons and evaluated on later ones."""

from collections.abc import Sequence
from dataclasses import asdict, dataclass
from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitchlog.sources.reports import report
from pitchlog.sources.scratch import materialize

FIRST_TEST_DATE = date(2024, 7, 1)

# Log odds are clipped to this magnitude to keep every probability strictly between 0 and 1.
_MAX_LOG_ODDS = 12.0
# The aggregated training set is small, so more partitions would only add task overhead to each iteration.
_TRAINING_PARTITIONS = 4


def is_test(first_test_date: date) -> Column:
    return (F.col("match_date") >= first_test_date).alias("is_test")


def quantize(value: Column, step: float) -> Column:
    """Round to the nearest multiple of ``step`` so that similar examples can be aggregated."""
    return F.rint(value / step) * step


@dataclass(frozen=True)
class Evaluation:
    """Mean test log loss of the model and of a baseline that always predicts the training class frequencies."""

    test_rows: int
    loss: float | None
    baseline_loss: float | None


@dataclass(frozen=True)
class ScoringResult:
    """A model's scored rows and evaluation metrics."""

    rows: DataFrame
    evaluation: Evaluation


def count_examples(
    examples: DataFrame, label_col: str, feature_cols: Sequence[str]
) -> DataFrame:
    """Aggregate identical examples into one row with their ``count``.

    With quantized features, the number of bins bounds the output size. The events are scanned once, and the
    cost of each training iteration is independent of the number of events.
    """
    return materialize(
        examples.groupBy("is_test", label_col, *feature_cols).count()
    ).coalesce(_TRAINING_PARTITIONS)


def _fit_logistic_regression(
    train_df: DataFrame, feature_cols: Sequence[str], penalty: float
) -> list[Column]:
    """Fit the model and return one probability expression per outcome, so executors can score without the model."""
    regression = LogisticRegression(
        family="multinomial", weightCol="count", regParam=penalty, maxIter=40, tol=1e-5
    )
    model = regression.fit(
        train_df.withColumn("features", array_to_vector(F.array(*feature_cols)))
    )
    odds = []
    for intercept, weights in zip(
        model.interceptVector.tolist(), model.coefficientMatrix.toArray().tolist()
    ):
        log_odds = sum(
            (F.col(name) * weight for name, weight in zip(feature_cols, weights)),
            F.lit(intercept),
        )
        odds.append(
            F.exp(
                F.greatest(
                    F.least(log_odds, F.lit(_MAX_LOG_ODDS)), F.lit(-_MAX_LOG_ODDS)
                )
            )
        )
    return [outcome_odds / sum(odds) for outcome_odds in odds]


def _evaluate(
    test_df: DataFrame, probabilities: Sequence[Column], baseline: Sequence[Column]
) -> Evaluation:
    num_examples = F.sum("count")
    true_label_probs = (
        F.get(F.array(*predicted), "label") for predicted in (probabilities, baseline)
    )
    losses = (
        F.sum(-F.log(prob) * F.col("count")) / num_examples for prob in true_label_probs
    )
    return Evaluation(*test_df.agg(F.zeroifnull(num_examples), *losses).first())


def fit_outcome_probabilities(
    examples: DataFrame,
    label_col: str,
    outcomes: Sequence,
    feature_cols: Sequence[str],
    *,
    prior_examples: int = 1,
) -> tuple[list[Column], Evaluation]:
    """Estimate the probability of each of the label's ``outcomes`` from examples weighted by ``count``.

    The model is fitted on the rows not marked ``is_test``; its test loss is reported and returned.
    The ridge penalty acts as a prior of ``prior_examples`` examples in which the features had no effect. If an
    outcome is missing from the training data, the probabilities are uniform.
    """
    indexed_df = examples.withColumn(
        "label",
        (F.array_position(F.lit(list(outcomes)), F.col(label_col)) - 1).cast("int"),
    )
    train_df = indexed_df.filter(~F.col("is_test"))
    class_counts = dict(train_df.groupBy(label_col).agg(F.sum("count")).collect())
    probabilities = class_priors = [F.lit(1 / len(outcomes))] * len(outcomes)
    if len(class_counts) == len(outcomes):
        num_examples = sum(class_counts.values())
        probabilities = _fit_logistic_regression(
            train_df, feature_cols, prior_examples / num_examples
        )
        class_priors = [
            F.lit(class_counts[outcome] / num_examples) for outcome in outcomes
        ]
    evaluation = _evaluate(indexed_df.filter("is_test"), probabilities, class_priors)
    report(examples.sparkSession, f"model of {label_col}", asdict(evaluation))
    return probabilities, evaluation
