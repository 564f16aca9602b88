"""Predict the probability of a server error from features available when a request arrives."""

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logtimeline.sources.topic_store import MESSAGE_KEY
from logtimeline.workspace import materialize

# Feature hashing needs no page vocabulary and handles unseen pages.
_NUM_HASHED_FEATURES = 1 << 14


def train_error_model(
    requests: DataFrame, path: str, regularization: float = 1e-4
) -> None:
    """Fit a logistic regression on `parsed_requests` and save it to a new directory.

    Requests with the same features and label are aggregated into one weighted row, so the cost of
    a solver iteration does not depend on traffic volume.
    """
    feature_columns = _feature_columns()
    label = F.col("is_server_error").cast("double").alias("label")
    examples = (
        requests.withColumns(feature_columns).groupBy(*feature_columns, label).count()
    )
    # One example per class with null features keeps the odds finite when a class never occurs.
    prior = requests.sparkSession.range(0, 2, 1, 1).selectExpr(
        "double(id) label", "1 count"
    )
    examples = materialize(examples.unionByName(prior, allowMissingColumns=True))
    estimator = LogisticRegression(
        weightCol="count",
        regParam=regularization,
        standardization=False,
        maxIter=40,
        tol=1e-4,
    )
    estimator.fit(_hash_features(examples, list(feature_columns))).save(path)


def score_requests(requests: DataFrame, path: str) -> DataFrame:
    """Score requests with a saved model, returning the predicted `risk` and actual `is_error`."""
    feature_columns = _feature_columns()
    features = _hash_features(
        requests.withColumns(feature_columns), list(feature_columns)
    )
    return (
        LogisticRegressionModel.load(path)
        .transform(features)
        .select(
            *MESSAGE_KEY,
            F.col("is_server_error").alias("is_error"),
            vector_to_array("probability")[1].alias("risk"),
        )
    )


def _feature_columns() -> dict[str, Column]:
    return {
        "section": F.substring_index("page", "/", 1),
        "page_shape": F.regexp_replace("page", r"\d+", "#"),
        "method": F.col("http_method"),
        "signed_in": F.col("user_name").isNotNull(),
        "agent_family": F.substring_index(F.coalesce("agent", F.lit("-")), "/", 1),
    }


def _hash_features(df: DataFrame, feature_names: list[str]) -> DataFrame:
    hasher = FeatureHasher(
        numFeatures=_NUM_HASHED_FEATURES, inputCols=feature_names, outputCol="features"
    )
    return hasher.transform(df)
