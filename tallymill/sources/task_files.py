"""File system access from Python tasks, for operations that Spark's readers do not support."""

from dataclasses import dataclass, field
from urllib.parse import quote, unquote, urlsplit

from pyarrow import fs
from pyspark.sql import SparkSession

from tallymill.sources import files

_HADOOP_SCHEMES = ("hdfs", "viewfs")
# Maps PyArrow S3 options to the corresponding Hadoop config keys.
_S3_SETTINGS = {
    "access_key": "fs.s3a.access.key",
    "secret_key": "fs.s3a.secret.key",
    "session_token": "fs.s3a.session.token",
    "role_arn": "fs.s3a.assumed.role.arn",
    "endpoint_override": "fs.s3a.endpoint",
    "region": "fs.s3a.endpoint.region",
}


@dataclass(frozen=True)
class TaskFolder:
    """A directory URI and the session's file system settings, serializable for use in tasks."""

    uri: str
    settings: dict[str, str] = field(repr=False)

    @classmethod
    def of(cls, spark: SparkSession, path: str) -> "TaskFolder":
        """Resolve a path to a `TaskFolder` using the session's Hadoop configuration."""
        uri = quote(files.qualified(spark, path), safe=":/@")
        scheme = urlsplit(uri).scheme
        hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
        if scheme == "s3a":
            return cls(
                uri,
                {
                    option: hadoop_conf.get(key) or None
                    for option, key in _S3_SETTINGS.items()
                },
            )
        if scheme in _HADOOP_SCHEMES:
            return cls(
                uri,
                dict(
                    hadoop_conf.getValByRegex(r"^(dfs|fs\.viewfs|hadoop\.security)\.")
                ),
            )
        return cls(uri, {})

    def open(self) -> tuple[fs.FileSystem, str]:
        """Return the PyArrow file system and the directory's path within it."""
        parsed_uri = urlsplit(self.uri)
        if parsed_uri.scheme == "s3a":
            return fs.S3FileSystem(**self.settings), parsed_uri.netloc + unquote(
                parsed_uri.path
            )
        if parsed_uri.scheme in _HADOOP_SCHEMES:
            host = f"{parsed_uri.scheme}://{parsed_uri.netloc}"
            return fs.HadoopFileSystem(host, 0, extra_conf=self.settings), unquote(
                parsed_uri.path
            )
        return fs.FileSystem.from_uri(self.uri)
