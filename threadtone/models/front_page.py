"""Predict whether a post will reach the front page from its point-in-time features."""

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, greatest, lit, log1p, when

_HASH_BUCKETS = 1 << 16


def has_features() -> Column:
    """Return whether retrieval found features for the row."""
    return col("score").isNotNull()


def _vectorize(df: DataFrame) -> DataFrame:
    """Add ``features``. Heavy-tailed counts are log-transformed; authors are hashed so unseen ones need no index."""
    log_cols = {
        f"log_{name}": log1p(greatest(name, lit(0)))
        for name in ("score", "num_comments")
    }
    hasher = FeatureHasher(
        inputCols=[*log_cols, "post_type", "author"],
        outputCol="features",
        numFeatures=_HASH_BUCKETS,
    )
    return hasher.transform(df.withColumns(log_cols))


def train(df: DataFrame, regularization: float = 0.002) -> LogisticRegressionModel:
    """Fit a logistic regression to the rows that have features and a ``front_page`` label of 0 or 1."""
    examples = df.filter(has_features() & col("front_page").isin(0, 1))
    # One featureless example per class smooths the prior and keeps the fit defined when a class is missing.
    pseudo_examples = df.sparkSession.range(0, 2, numPartitions=1).toDF("front_page")
    # Disable standardization so authors with few posts are regularized more strongly than prolific ones.
    estimator = LogisticRegression(
        labelCol="front_page",
        family="binomial",
        regParam=regularization,
        standardization=False,
        maxIter=20,
    )
    return estimator.fit(
        _vectorize(examples.unionByName(pseudo_examples, allowMissingColumns=True))
    )


def predict(model: LogisticRegressionModel, df: DataFrame) -> DataFrame:
    """Add ``has_features`` and ``probability``, which is null for rows without features."""
    probability = when(has_features(), vector_to_array("probability")[1])
    return model.transform(_vectorize(df)).select(
        *df.columns,
        has_features().alias("has_features"),
        probability.alias("probability"),
    )
