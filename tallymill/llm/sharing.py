"""Broadcast this package's objects to executors that do not have the package installed."""

import pickle

from pyspark import Broadcast, cloudpickle
from pyspark.sql import SparkSession


class _CloudpickleWrapper:
    def __init__(self, value: object):
        self._value = value

    def __reduce__(self):
        return pickle.loads, (cloudpickle.dumps(self._value),)


def share(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast a value of bounded size, serializing it with cloudpickle like a task closure."""
    return spark.sparkContext.broadcast(_CloudpickleWrapper(value))
