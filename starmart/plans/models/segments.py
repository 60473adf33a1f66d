"""K-means customer segmentation, as a counterpart to the rule-based personas."""

from dataclasses import asdict, dataclass
from datetime import date
from math import ceil

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    col,
    count,
    lit,
    log1p,
    signum,
    stddev_pop,
)

from starmart.operators.frames import create_single_row_df
from starmart.plans.approximate.scores import rfm_measures
from starmart.settings import REPORT_DATE
from starmart.sources.scratch import materialize
from starmart.sources.store import Replace, Store
from starmart.sources.tables import read_star

MODEL_TABLE = "rfm_clusters_model"
POINTS_PER_TASK = 250_000


@dataclass(frozen=True)
class SegmentModel:
    """Means and standard deviations of the three RFM features, and the standardised centroids."""

    means: list[float]
    deviations: list[float]
    centres: list[list[float]]

    @classmethod
    def fit(
        cls, measures: DataFrame, segments: int = 6, seed: int = 0
    ) -> "SegmentModel":
        """Fit the model on materialized `rfm_measures` with no nulls.

        K-means runs on all distinct points, weighted by customer count. Seeded initialisation depends on
        partitioning, so points are partitioned and sorted by value, independent of session config and file layout.
        """
        moments = measures.agg(
            *(
                array(*map(moment, _clustering_features()))
                for moment in (avg, stddev_pop)
            )
        ).first()
        means, stddevs = (
            [round(value or 0.0, 9) for value in values] for values in moments
        )
        features = cls(means, stddevs, []).point()
        points = materialize(
            measures.groupBy(array(*features).alias("features")).agg(
                count("*").alias("weight")
            )
        )
        point_count = points.count()
        if point_count <= segments:
            # With no more points than segments, use each point as a centroid.
            return cls(
                means,
                stddevs,
                sorted(row.features for row in points.collect())
                or [[0.0] * len(features)],
            )
        estimator = KMeans(
            k=segments, seed=seed, weightCol="weight", maxIter=200, tol=1e-3
        )
        points = points.repartition(
            ceil(point_count / POINTS_PER_TASK), "features"
        ).sortWithinPartitions("features")
        model = estimator.fit(
            points.withColumn("features", array_to_vector("features"))
        )
        return cls(
            means,
            stddevs,
            sorted(centroid.round(6).tolist() for centroid in model.clusterCenters()),
        )

    @classmethod
    def load(cls, store: Store) -> "SegmentModel":
        return cls(**store.read(MODEL_TABLE).first().asDict())

    def point(self) -> list[Column]:
        """Return the standardised feature columns, using 0 for features with zero variance."""
        return [
            (feature - mean) / stddev if stddev else lit(0.0)
            for feature, mean, stddev in zip(
                _clustering_features(), self.means, self.deviations
            )
        ]

    def assign(self, measures: DataFrame) -> DataFrame:
        """Add a `segment` column with the index of the nearest centroid to each row of `rfm_measures`."""
        features = [col("_point")[index] for index in range(len(self.means))]
        distances = [
            sum((x - c) * (x - c) for x, c in zip(features, centroid))
            for centroid in self.centres
        ]
        nearest = array_position("_distances", array_min("_distances")) - 1
        with_distances = measures.withColumn("_point", array(*self.point())).withColumn(
            "_distances", array(*distances)
        )
        return with_distances.select(
            *measures.columns, nearest.cast("int").alias("segment")
        )


def _clustering_features() -> list[Column]:
    """Return the RFM features, log-scaling orders and profit so the largest accounts do not dominate."""
    profit = col("total_profit").cast("double")
    return [
        col("recency_months").cast("double"),
        log1p("total_orders"),
        signum(profit) * log1p(F.abs(profit)),
    ]


def rfm_clusters(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    today: date = REPORT_DATE,
    segments: int = 6,
    seed: int = 0,
) -> DataFrame:
    """Cluster customers by recency, frequency and profit, and save the model for later scoring."""
    measures = materialize(rfm_measures(*read_star(spark, data_dir), today).dropna())
    model = SegmentModel.fit(measures, segments, seed)
    Store(spark, out_dir).commit(
        [Replace(MODEL_TABLE, create_single_row_df(spark, **asdict(model)))]
    )
    return model.assign(measures)
