"""Streaming jobs over raw point lines ``(line_id, landed_at, line)``."""

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.functions.fields import to_year_month
from tallymill.jobs.loads import open_rejected_lines_table
from tallymill.models import kmeans
from tallymill.models.kmeans import Centers
from tallymill.sources import exports
from tallymill.sources.journal import Journal
from tallymill.sources.parquet import write_partitioned_table
from tallymill.sources.scratch import scratch_path
from tallymill.sources.versioned import MergedTable
from tallymill.streaming.base import StreamJob


class ClusterTrafficStream(StreamJob):
    """Maintain ``(landed_on, cid, n_points, mean_distance, max_distance)`` for fixed centers."""

    def __init__(self, spark: SparkSession, path: str, centers: Centers):
        super().__init__(path)
        self._centers = centers
        self.rejected = open_rejected_lines_table(spark, f"{path}/rejected")
        self.days = MergedTable(
            spark,
            f"{path}/days",
            """landed_on date, cid bigint,
               n_points bigint, mean_distance double, max_distance double""",
            merge=_merge_daily_stats,
        )

    def commit(self, batch_df: DataFrame, batch_id: int) -> None:
        parsed_df = exports.parse_vectors(batch_df, self._centers.dimension)
        points_df, rejected_df = exports.split_valid_and_rejected(
            parsed_df, ["landed_at", "vector"]
        )
        point_stats_df = kmeans.assign_clusters(points_df, self._centers).select(
            F.to_date("landed_at").alias("landed_on"),
            "cid",
            F.lit(1).alias("n_points"),
            F.col("distance").alias("mean_distance"),
            F.col("distance").alias("max_distance"),
        )
        self.rejected.append(rejected_df, batch_id)
        self.days.append(_merge_daily_stats(point_stats_df), batch_id)

    def compact(self) -> None:
        self.days.compact()

    def result(self) -> DataFrame:
        return self.days.read()


def _merge_daily_stats(rows: DataFrame) -> DataFrame:
    total_distance = F.sum(F.col("n_points") * F.col("mean_distance"))
    return rows.groupBy("landed_on", "cid").agg(
        F.sum("n_points").alias("n_points"),
        (total_distance / F.sum("n_points")).alias("mean_distance"),
        F.max("max_distance").alias("max_distance"),
    )


class MonthlyKMeansStream(StreamJob):
    """Maintain k-means centers ``(cid, vector, n_points)`` with incremental monthly updates.

    Points are assigned using the centers as of the start of their month and are never reassigned.
    Each center is the mean of all points ever assigned to it. A month may span multiple batches
    and a batch multiple months, provided months arrive in chronological order. Late points from a
    closed month are included in the currently open month.
    """

    def __init__(self, spark: SparkSession, path: str, initial: Centers):
        super().__init__(path)
        self._spark = spark
        self._initial = initial
        self._journal = Journal(spark, f"{path}/steps")

    def _state(self) -> dict:
        vectors = self._initial.vectors
        return self._journal.latest() or {
            "batch_id": -1,
            "month": "",
            "centers_at_month_start": vectors.tolist(),
            "centers": vectors.tolist(),
            "sums": np.zeros_like(vectors).tolist(),
            "counts": [0] * len(vectors),
        }

    def _centers(self, vectors: list) -> Centers:
        return Centers(self._initial.ids, np.array(vectors))

    def commit(self, batch_df: DataFrame, batch_id: int) -> None:
        state = self._state()
        lines_df = batch_df.withColumn(
            "month", F.greatest(to_year_month("landed_at"), F.lit(state["month"]))
        )
        months = sorted(
            month for month, in lines_df.select("month").distinct().collect()
        )
        if len(months) > 1:
            lines_df = write_partitioned_table(
                lines_df, scratch_path(self._spark, "months"), "month"
            )
        for month in months:
            # When a batch is retried, skip the months committed before the failure.
            if (batch_id, month) > (state["batch_id"], state["month"]):
                state = self._step(
                    state, lines_df.filter(F.col("month") == month), month
                )
                self._journal.append(state | {"batch_id": batch_id})

    def _step(self, state: dict, lines_df: DataFrame, month: str) -> dict:
        start_centers = state[
            "centers" if month > state["month"] else "centers_at_month_start"
        ]
        points_df = exports.read_vectors(self._spark, lines_df, self._initial.dimension)
        cluster_stats = kmeans.tally(points_df, self._centers(start_centers))
        sums = cluster_stats.sums + state["sums"]
        counts = cluster_stats.counts + state["counts"]
        return state | {
            "month": month,
            "centers_at_month_start": start_centers,
            "centers": self._initial.moved_to_means(sums, counts).vectors.tolist(),
            "sums": sums.tolist(),
            "counts": counts.tolist(),
        }

    def result(self) -> DataFrame:
        state = self._state()
        centers = self._centers(state["centers"])
        return centers.to_frame(self._spark, n_points=np.array(state["counts"]))
