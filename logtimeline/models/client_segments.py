"""Cluster client IPs by behaviour to separate crawlers, API clients and brute-force attackers."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logtimeline.workspace import materialize

FEATURES = ("write_share", "refused_share", "signed_in_share", "page_variety")


def build_client_features(requests: DataFrame, min_requests: int = 10) -> DataFrame:
    """Compute features from `parsed_requests` for each IP with at least `min_requests` requests.

    Each feature is a ratio between 0 and 1.
    """
    counts = (
        F.count_if(~F.col("http_method").isin("GET", "HEAD")),
        F.count_if(F.col("status_code").between(400, 499)),
        F.count("user_name"),
        F.count_distinct("page"),
    )
    ratios = (
        (count / F.count("*")).alias(name) for name, count in zip(FEATURES, counts)
    )
    clients = requests.groupBy("client_ip").agg(F.count("*").alias("requests"), *ratios)
    return clients.filter(F.col("requests") >= min_requests)


def segment_clients(
    client_features: DataFrame, k: int = 4, num_runs: int = 3
) -> DataFrame:
    """Add `cluster_no` from the lowest-cost k-means run, as any one may hit a poor local optimum."""
    clients = materialize(client_features)
    if clients.isEmpty():
        return clients.withColumn("cluster_no", F.lit(0))
    training_df = clients.withColumn("features", array_to_vector(F.array(*FEATURES)))
    # The default solver fails when there are fewer distinct points than clusters.
    kmeans = KMeans(k=k, maxIter=50, tol=1e-3, solver="row", predictionCol="cluster_no")
    models = (kmeans.fit(training_df, {kmeans.seed: seed}) for seed in range(num_runs))
    return (
        min(models, key=lambda model: model.summary.trainingCost)
        .transform(training_df)
        .drop("features")
    )
