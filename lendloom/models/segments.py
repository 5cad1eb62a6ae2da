"""Cluster applicants into behavioural segments with k-means."""

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendloom.features.catalog import CLIENT_FEATURE_TABLES
from lendloom.features.loading import load_matrix
from lendloom.functions.arrays import array_sum
from lendloom.models.dataset import pack_features
from lendloom.models.scaling import Scaling
from lendloom.operators.grouping import summarize
from lendloom.operators.reshape import create_local_frame
from lendloom.scratch import materialize, output_folder
from lendloom.session import map_concurrently
from lendloom.sources.schemas import CLIENT_ID
from lendloom.sources.store import publish

NUM_SEGMENTS = 6
SEGMENT_FEATURES = (
    "bureau_total_loan_count",
    "bureau_active_debt_ratio",
    "bureau_overdue_loan_ratio",
    "prev_app_count",
    "prev_refused_ratio",
    "pos_dpd_ratio",
    "inst_late_ratio",
    "inst_dpd_max",
)

# K-means converges to a local optimum, so keep the best of several initializations.
NUM_INITS = 4
MAX_INITS = 20

# A fit has converged when no centroid moves further than this, in standard deviations.
TOLERANCE = 0.01


def _fit_best_kmeans(points: DataFrame, segments: int) -> KMeansModel:
    """Return the lowest-cost model with no empty clusters, retrying with new seeds if needed.

    After ``MAX_INITS`` initializations, fall back to the lowest-cost model of the last round.
    """

    def fit(seed: int) -> KMeansModel:
        # Retries use more initialization steps so that even the rarest points get sampled.
        init_steps = 2 + seed // NUM_INITS * segments
        kmeans = KMeans(
            k=segments, seed=seed, initSteps=init_steps, tol=TOLERANCE, maxIter=100
        )
        return kmeans.setPredictionCol("cluster").fit(points)

    for first_seed in range(0, MAX_INITS, NUM_INITS):
        models = map_concurrently(
            points.sparkSession, fit, range(first_seed, first_seed + NUM_INITS)
        )
        models.sort(key=lambda model: model.summary.trainingCost)
        for model in models:
            if sum(size > 0 for size in model.summary.clusterSizes) == segments:
                return model
    return models[0]


def assign_segments(
    points: DataFrame, width: int, segments: int
) -> tuple[DataFrame, DataFrame]:
    """Cluster the ``point`` column and return the assignments and the centroids.

    Each row gets its ``segment`` and its ``distance`` to the centroid. Segments are numbered from 1
    in descending order of size. The segment count is capped at the number of distinct points.
    """
    segments = points.select("point").distinct().limit(segments).count()
    if segments < 2:
        clustered = points.withColumn("cluster", F.lit(0))
    else:
        vectors = points.withColumn("features", array_to_vector("point"))
        clustered = _fit_best_kmeans(vectors, segments).transform(vectors)
    centroid = F.array(*(F.avg(F.col("point")[index]) for index in range(width)))
    clusters = summarize(
        clustered, "cluster", size=F.count("*"), mean=centroid
    ).collect()
    largest_first = sorted(clusters, key=lambda cluster: (-cluster.size, cluster.mean))
    centroids = create_local_frame(
        points.sparkSession,
        (
            (row.cluster, segment, row.mean)
            for segment, row in enumerate(largest_first, start=1)
        ),
        "cluster int, segment int, mean array<double>",
    )
    squared_diffs = F.zip_with(
        "point", "mean", lambda value, centre: (value - centre) ** 2
    )
    assigned = clustered.join(F.broadcast(centroids), "cluster")
    return assigned.withColumn(
        "distance", F.sqrt(array_sum(squared_diffs))
    ), centroids.drop("cluster")


def _centre_table(
    centroids: DataFrame, features: Sequence[str], scaling: Scaling
) -> DataFrame:
    scaling_df = create_local_frame(
        centroids.sparkSession,
        zip(range(len(features)), features, scaling.centers, scaling.scales),
        "index int, feature string, center double, scale double",
    )
    coordinates = centroids.select(
        "segment", F.posexplode("mean").alias("index", "coordinate")
    )
    return coordinates.join(scaling_df, "index").select(
        "segment", "feature", "coordinate", "center", "scale"
    )


def client_segments(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    segments: int = NUM_SEGMENTS,
    features: Sequence[str] = SEGMENT_FEATURES,
) -> DataFrame:
    """Segment applicants by credit volume, leverage, refusals and delays; publish the centroids."""
    folder = output_folder(spark, output_dir)
    feature_tables = [
        table for table in CLIENT_FEATURE_TABLES if set(table.features) & set(features)
    ]
    matrix = load_matrix(spark, input_dir, blocks=feature_tables).select(
        CLIENT_ID, *features
    )
    packed_df = materialize(pack_features(matrix, features))
    scaling = Scaling.fit(packed_df, len(features))
    points = materialize(packed_df.select(CLIENT_ID, scaling.inputs().alias("point")))
    assigned, centroids = assign_segments(points, len(features), segments)
    publish(
        _centre_table(centroids, features, scaling).coalesce(1),
        folder,
        "client_segment_centres",
    )
    return publish(
        assigned.select(CLIENT_ID, "segment", "distance"), folder, "client_segments"
    )
