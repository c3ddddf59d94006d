"""Sufficient statistics for per-feed linear regression, computed in a single pass regardless of feed size."""

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattledger.shipping import ship_library

# A variable whose variance is below this fraction of its mean square is constant up to rounding error.
_VARIANCE_TOLERANCE = 1e-10


def compute_product_sums(df: DataFrame, variables: Sequence[str]) -> DataFrame:
    """Compute each feed's ``products``: the flattened Gram matrix of an intercept column and ``variables``."""

    def sum_products(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            values = np.column_stack([np.ones(len(batch)), batch[list(variables)]])
            indices_by_feed = batch.groupby("feed_id").indices
            products = [
                (values[indices].T @ values[indices]).ravel()
                for indices in indices_by_feed.values()
            ]
            yield pd.DataFrame({"feed_id": list(indices_by_feed), "products": products})

    ship_library(df.sparkSession.sparkContext)
    partials = df.select("feed_id", *variables).mapInPandas(
        sum_products, "feed_id long, products array<double>"
    )
    totals = (
        partials.select("feed_id", F.posexplode("products"))
        .groupBy("feed_id", "pos")
        .agg(F.sum("col").alias("total"))
    )
    sorted_totals = F.sort_array(F.collect_list(F.struct("pos", "total")))
    return totals.groupBy("feed_id").agg(sorted_totals["total"].alias("products"))


def compute_moments(product_sums: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
    """Return the row count, means and covariance matrix. Constant variables have zero covariances."""
    product_sums = np.reshape(product_sums, (round(len(product_sums) ** 0.5), -1))
    count = product_sums[0, 0]
    means = product_sums[0, 1:] / count
    mean_products = product_sums[1:, 1:] / count
    covariances = mean_products - np.outer(means, means)
    has_variance = (
        covariances.diagonal() > _VARIANCE_TOLERANCE * mean_products.diagonal()
    )
    return count, means, covariances * np.outer(has_variance, has_variance)


def fit_ridge_weights(
    covariances: np.ndarray, target_covariances: np.ndarray, shrinkage: float
) -> np.ndarray:
    """Solve least squares with an L2 penalty of ``shrinkage`` on the weights of the standardized features."""
    variances = covariances.diagonal()
    return np.linalg.solve(
        covariances + np.diag(np.where(variances > 0, shrinkage * variances, 1)),
        target_covariances,
    )
