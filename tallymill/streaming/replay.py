"""Replay a stored table through a streaming job, as in a backfill."""

import math
from collections.abc import Callable
from typing import TypeVar

from pyspark.sql import Column, DataFrame

from tallymill.sources import files
from tallymill.sources.scratch import scratch_path
from tallymill.streaming.base import StreamJob

Job = TypeVar("Job", bound=StreamJob)


def replay(
    df: DataFrame, batch_key: Column, job_factory: Callable[[str], Job], n_runs: int = 2
) -> Job:
    """Stream ``df`` through a job, one micro-batch per ``batch_key`` value in lexicographic order.

    ``job_factory`` creates the job for a given directory. Batches are split across ``n_runs`` runs,
    each of which recreates the job and resumes from its checkpoint to simulate a restart.
    """
    spark = df.sparkSession
    replay_dir = scratch_path(spark, "replay")
    staging_dir = f"{replay_dir}/waiting"
    input_dir = f"{replay_dir}/inbox"
    df.withColumn("delivery", batch_key).write.partitionBy("delivery").parquet(
        staging_dir
    )
    batch_dirs = [
        name for name in files.names(spark, staging_dir) if name.startswith("delivery=")
    ]

    files.make_folder(spark, input_dir)
    stream_df = (
        spark.readStream.schema(df.schema)
        .option("recursiveFileLookup", True)
        .parquet(input_dir)
    )
    batches_per_run = max(1, math.ceil(len(batch_dirs) / n_runs))
    for start in range(0, len(batch_dirs), batches_per_run):
        query = job_factory(f"{replay_dir}/job").writer(stream_df).start()
        try:
            for name in batch_dirs[start : start + batches_per_run]:
                files.rename(spark, f"{staging_dir}/{name}", f"{input_dir}/{name}")
                query.processAllAvailable()
        finally:
            query.stop()
    job = job_factory(f"{replay_dir}/job")
    job.compact()
    return job
