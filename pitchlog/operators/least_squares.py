"""Distributed ridge regression by conjugate gradients, for feature sets too large for one machine.

Vectors are stored as DataFrames with one row per feature. The solver follows Chronopoulos and Gear (1989), so each
iteration materializes one DataFrame and collects its dot products as metrics in the same pass.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchlog.operators.skew import SaltedRows
from pitchlog.sources.scratch import materialize, materialize_with_metrics


def fit_ridge(
    design_matrix: DataFrame, targets: DataFrame, *, penalty: float, tolerance: float
) -> tuple[DataFrame, float]:
    """Fit a ridge regression and return the ``coefficient`` of each ``feature`` and an unpenalised intercept.

    ``design_matrix`` holds sparse (``example``, ``feature``, ``value``) entries, and ``targets`` holds each example's
    ``target``. The coefficients are within a Euclidean distance of ``tolerance`` from those that minimise the sum of
    squared errors plus ``penalty`` times their squared L2 norm.
    """
    targets, (num_examples, target_mean) = materialize_with_metrics(
        targets, F.count("*"), F.zeroifnull(F.avg("target"))
    )
    design_matrix = materialize(
        design_matrix.select("example", "feature", "value").filter(
            F.isnotnull("feature")
        )
    )
    value = F.col("value")
    with (
        SaltedRows(
            design_matrix, ["feature"], spread_by=["example"]
        ).repeated_join() as join_on_feature,
        SaltedRows(
            design_matrix, ["example"], spread_by=["feature"]
        ).repeated_join() as join_on_example,
    ):

        def with_gram_product(state: DataFrame) -> DataFrame:
            terms = join_on_feature(state.select("feature", "guess"))
            fitted = terms.groupBy("example").agg(
                F.sum(value * F.col("guess")).alias("fitted")
            )
            contributions = join_on_example(fitted).select(
                "feature", (value * F.col("fitted")).alias("image")
            )
            combined = state.unionByName(contributions, allowMissingColumns=True)
            totals = (
                F.sum(name).alias(name)
                for name in combined.columns
                if name != "feature"
            )
            return combined.groupBy("feature").agg(*totals).filter(F.isnotnull("guess"))

        initial_state = materialize(
            join_on_example(targets)
            .groupBy("feature")
            .agg(
                F.sum(value).alias("total"),
                (F.sum(value * value) + penalty).alias("scale"),
                F.sum(value * (F.col("target") - target_mean)).alias("residual"),
                *(
                    F.lit(0.0).alias(name)
                    for name in ("coefficient", "direction", "effect")
                ),
            )
        )
        coefficients, prediction_sum = _solve_coefficients(
            initial_state, with_gram_product, num_examples, penalty, tolerance
        )
    return coefficients, target_mean - prediction_sum / max(num_examples, 1)


def _solve_coefficients(
    state: DataFrame,
    with_gram_product: Callable[[DataFrame], DataFrame],
    num_examples: int,
    penalty: float,
    tolerance: float,
) -> tuple[DataFrame, float]:
    """Solve for the coefficients and return them with the sum of their predictions over all examples.

    ``with_gram_product`` adds the ``image`` column, X^T X z, where X is the design matrix and z is the preconditioned
    residual in the ``guess`` column.
    """
    residual, feature_sum, z = (F.col(name) for name in ("residual", "total", "guess"))
    previous_r_dot_z = alpha = float("inf")
    while True:
        preconditioned = state.withColumn("guess", residual / F.col("scale"))
        matvec_z = F.col("image") + penalty * z
        products = (
            residual * residual,
            residual * z,
            matvec_z * z,
            feature_sum * z,
            feature_sum * F.col("coefficient"),
        )
        materialized, dot_products = materialize_with_metrics(
            with_gram_product(preconditioned), *map(F.sum, products)
        )
        residual_norm_sq, r_dot_z, curvature, xz_sum, prediction_sum = (
            value or 0.0 for value in dot_products
        )
        # No eigenvalue of the system is below the penalty, which bounds the distance to the solution.
        if residual_norm_sq <= (penalty * tolerance) ** 2:
            return materialized.select("feature", "coefficient"), prediction_sum
        # An unpenalised intercept is equivalent to centring every feature.
        matvec_z = matvec_z - feature_sum * xz_sum / num_examples
        curvature = curvature - xz_sum * xz_sum / num_examples
        beta = r_dot_z / previous_r_dot_z
        previous_r_dot_z = r_dot_z
        alpha = r_dot_z / (curvature - beta * r_dot_z / alpha)
        direction = z + beta * F.col("direction")
        matvec_direction = matvec_z + beta * F.col("effect")
        updates = {
            "coefficient": F.col("coefficient") + alpha * direction,
            "residual": residual - alpha * matvec_direction,
        }
        state = materialized.withColumns(
            {"direction": direction, "effect": matvec_direction, **updates}
        ).select(*state.columns)
