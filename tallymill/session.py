"""SparkSession setup for local mode."""

from pyspark.sql import SparkSession


def get_local_session(
    cores: int | str = "*",
    driver_memory: str = "4g",
    task_attempts: int = 1,
    **overrides: str,
) -> SparkSession:
    """Get or create a local session with one shuffle partition per core and the web UI disabled.

    On a cluster, use the session that ``spark-submit`` configures; the only setting the library
    requires is ``spark.checkpoint.dir``.
    """
    defaults = {
        "spark.driver.memory": driver_memory,
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.session.timeZone": "UTC",
        # Reduce the overhead of starting many short stages, which dominates runtime in local mode.
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        "spark.sql.codegen.cache.maxEntries": "2000",
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    }
    master = (
        f"local[{cores},{task_attempts}]" if task_attempts > 1 else f"local[{cores}]"
    )
    builder = SparkSession.builder.master(master).appName("tallymill")
    spark = builder.config(map=defaults | overrides).getOrCreate()
    if "spark.sql.shuffle.partitions" not in overrides:
        spark.conf.set(
            "spark.sql.shuffle.partitions", spark.sparkContext.defaultParallelism
        )
    return spark
