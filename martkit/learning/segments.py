"""K-means customer segmentation on recency, frequency and monetary value (RFM)."""

from dataclasses import dataclass, replace

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MEASURES = ("recency_days", "frequency", "monetary")
SEED = 7


def _log_transform(measure: str) -> Column:
    return F.log1p(F.greatest(F.col(measure), F.lit(0)))


@dataclass(frozen=True)
class Segmentation:
    """Scaling parameters for the log-transformed `MEASURES`, and centroids by ascending spend."""

    means: list[float]
    scales: list[float]
    centres: list[list[float]]

    @classmethod
    def train(cls, df: DataFrame, num_clusters: int = 5) -> "Segmentation":
        logs = [_log_transform(measure) for measure in MEASURES]
        scales = [
            F.when(F.min(x) < F.max(x), 1 / F.stddev_pop(x)).otherwise(0.0)
            for x in logs
        ]
        means = [F.coalesce(F.avg(x), F.lit(0.0)) for x in logs]
        model = cls(
            *df.agg(F.array(*means), F.array(*scales)).first(), [[0.0] * len(logs)]
        )
        if not any(model.scales):
            return model
        features = df.select(array_to_vector(F.array(*model.point())).alias("features"))
        kmeans = KMeans(k=num_clusters, maxIter=100, tol=0.01, seed=SEED).fit(features)
        model = model._with_centres(
            [centre.tolist() for centre in kmeans.clusterCenters()]
        )
        return model._fill_empty_clusters(df, num_clusters)

    def point(self) -> list[Column]:
        """Return the standardized feature columns."""
        scaling = zip(MEASURES, self.means, self.scales, strict=True)
        return [
            (_log_transform(measure) - mean) * scale for measure, mean, scale in scaling
        ]

    def assign(self, df: DataFrame) -> DataFrame:
        """Add a `cluster` column with the index of the nearest centroid."""
        return self._measure(df).select(*df.columns, "nearest.cluster")

    def _measure(self, df: DataFrame) -> DataFrame:
        def build_candidate(cluster_id: int, centre: list[float]) -> Column:
            distance = sum(
                (F.col("point")[axis] - value) ** 2 for axis, value in enumerate(centre)
            )
            cluster = F.lit(cluster_id).cast("bigint")
            return F.struct(distance.alias("distance"), cluster.alias("cluster"))

        candidates = [
            build_candidate(i, centre) for i, centre in enumerate(self.centres)
        ]
        features = df.withColumn("point", F.array(*self.point()))
        return features.withColumn("nearest", F.array_min(F.array(*candidates)))

    def _with_centres(self, centres: list[list[float]]) -> "Segmentation":
        return replace(self, centres=sorted(centres, key=lambda centre: centre[::-1]))

    def _fill_empty_clusters(self, df: DataFrame, num_clusters: int) -> "Segmentation":
        """Reseed each cluster that k-means left empty at the point farthest from any centroid."""
        farthest = F.max(F.struct("nearest.distance", "point"))
        used_ids, outlier = (
            self._measure(df).agg(F.collect_set("nearest.cluster"), farthest).first()
        )
        model = self._with_centres(
            [self.centres[cluster_id] for cluster_id in used_ids]
        )
        if len(used_ids) == num_clusters or outlier.distance == 0:
            return model
        reseeded = model._with_centres([*model.centres, outlier.point])
        return reseeded._fill_empty_clusters(df, num_clusters)
