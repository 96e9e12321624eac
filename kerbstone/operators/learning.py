"""Small models fitted from distributed aggregates."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    coalesce,
    col,
    count_if,
    covar_pop,
    lit,
)

from kerbstone.operators.joins import broadcast_if_small
from kerbstone.workspace import checkpoint_dataframe

# Thresholds below which features are treated as constant or collinear, respectively.
MIN_VARIANCE = 1e-20
MIN_EIGENVALUE = 1e-11


def fit_least_squares(
    df: DataFrame, target: Column, features: Sequence[Column]
) -> Column:
    """Fit a linear regression of ``target`` on ``features`` and return the prediction expression.

    One aggregation computes the required means and covariances. The expression is null if there
    is no unique solution, because there are too few rows or features are constant or collinear.
    """
    variables = [*features, target]
    count, means, covariances = df.agg(
        F.count("*"),
        array(*map(avg, variables)),
        array(*(array(*(covar_pop(x, y) for y in variables)) for x in features)),
    ).first()
    cov_matrix = np.array(covariances, dtype=float)
    if count <= len(features) or not _has_full_rank(cov_matrix[:, :-1]):
        return lit(None).cast("double")
    coefs = np.linalg.solve(cov_matrix[:, :-1], cov_matrix[:, -1]).tolist()
    terms = (
        coef * (feature - mean) for coef, feature, mean in zip(coefs, features, means)
    )
    return sum(terms, lit(means[-1]))


def fit_k_means(
    df: DataFrame,
    features: Sequence[Column],
    initial_cluster: Column,
    tolerance: float = 0.005,
) -> Column:
    """Refine ``initial_cluster`` with Lloyd's algorithm and return the cluster ID expression.

    Clusters are numbered from 1 by ascending mean of the first feature. The result is never worse
    than ``initial_cluster``, and at most a ``tolerance`` fraction of points are closer to another
    centroid than to their own. Each iteration is one aggregation, so ``df`` should be checkpointed.
    """
    centroid = array(*map(avg, features)).alias("centre")
    centroids = sorted(
        row.centre for row in df.groupBy(initial_cluster).agg(centroid).collect()
    )
    if not centroids:
        return lit(None).cast("int")
    cluster_id = None
    while True:
        nearest = _nearest_centroid(features, centroids)
        reassigned = count_if(
            lit(True) if cluster_id is None else nearest != cluster_id
        ).alias("moved")
        stats_df = df.groupBy(nearest.alias("number")).agg(
            centroid, F.count("*").alias("n"), reassigned
        )
        clusters = sorted(stats_df.collect(), key=lambda row: row.centre)
        if sum(row.moved for row in clusters) <= tolerance * sum(
            row.n for row in clusters
        ):
            return cluster_id
        centroids = [row.centre for row in clusters]
        cluster_id = array_position(
            lit([row.number for row in clusters]), nearest
        ).cast("int")


@dataclass(frozen=True)
class GroupEffects:
    """Additive model: ``baseline`` plus one ``_effect`` per table, joined on its other columns."""

    baseline: float
    tables: Sequence[DataFrame]

    def predict(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add the prediction as ``output_col``. Groups not seen in training have zero effect."""
        df = df.withColumn(output_col, lit(self.baseline))
        for effects_df in self.tables:
            join_keys = effects_df.drop("_effect").columns
            prediction = col(output_col) + coalesce("_effect", lit(0.0))
            df = (
                df.join(effects_df, join_keys, "left")
                .withColumn(output_col, prediction)
                .drop("_effect")
            )
        return df


def fit_group_effects(
    agg_df: DataFrame,
    groupings: Sequence[Sequence[str]],
    shrinkage: float,
    fallback: float,
) -> GroupEffects:
    """Fit each grouping in turn to the residuals of the previous ones.

    ``agg_df`` holds the grouping columns, the target sum (``total``) and the observation count
    (``weight``). Each group gets ``shrinkage`` zero-effect pseudo-observations, which shrinks
    sparse groups towards the coarser ones. On empty input, the model always predicts ``fallback``.
    """
    agg_df = checkpoint_dataframe(agg_df)
    mean = agg_df.agg(F.sum("total") / F.sum("weight")).first()[0]
    model = GroupEffects(fallback if mean is None else mean, [])
    residual_sum = F.sum(col("total") - col("weight") * col("_fitted"))
    effect = (residual_sum / (F.sum("weight") + shrinkage)).alias("_effect")
    for group_cols in groupings:
        effects_df = checkpoint_dataframe(
            model.predict(agg_df, "_fitted").groupBy(*group_cols).agg(effect)
        )
        model = GroupEffects(
            model.baseline, [*model.tables, broadcast_if_small(effects_df)]
        )
    return model


def _has_full_rank(covariances: np.ndarray) -> bool:
    variances = np.diag(covariances)
    if not np.isfinite(covariances).all() or variances.min() < MIN_VARIANCE:
        return False
    correlations = covariances / np.sqrt(np.outer(variances, variances))
    return np.linalg.eigvalsh(correlations).min() > MIN_EIGENVALUE


def _nearest_centroid(
    features: Sequence[Column], centroids: Sequence[Sequence[float]]
) -> Column:
    """Return the 1-based index of the nearest centroid, choosing the first on a tie."""
    distances = array(
        *(
            sum((feature - coord) ** 2 for feature, coord in zip(features, centroid))
            for centroid in centroids
        )
    )
    return array_position(distances, array_min(distances))
