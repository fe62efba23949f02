"""SparkSession setup for the CLI and scripts."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import SparkSession

DEFAULT_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    # JDBC converts timestamps using each JVM's default time zone.
    "spark.driver.defaultJavaOptions": "-Duser.timezone=UTC",
    "spark.executorEnv.TZ": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Unlike the default INT96, this type has min/max statistics, so timestamp filters can skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Spark redacts passwords and URLs in logged query plans. Also redact usernames and Kafka JAAS credentials.
    "spark.sql.redaction.options.regex": "(?i)url|user|jaas",
    # Recording a Python call site for every column expression slows down each micro-batch.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


@dataclass(frozen=True)
class ObjectStore:
    """Connection settings for ``s3a://`` paths on S3 or an S3-compatible store at ``endpoint``.

    If no keys are set, Hadoop falls back to its default credential providers, such as an instance role.
    """

    endpoint: str | None = None
    access_key: str | None = field(default=None, repr=False)
    secret_key: str | None = field(default=None, repr=False)

    def __post_init__(self) -> None:
        if bool(self.access_key) != bool(self.secret_key):
            raise ValueError(
                "an object store needs both an access key and a secret key, or neither"
            )

    def options(self) -> dict[str, str]:
        """Return the Hadoop S3A options for connecting to the store."""
        options = {}
        if self.endpoint:
            options["fs.s3a.endpoint"] = self.endpoint
            options["fs.s3a.path.style.access"] = "true"
        if self.access_key:
            options["fs.s3a.access.key"] = self.access_key
            options["fs.s3a.secret.key"] = self.secret_key
        return options

    def attach(self, spark: SparkSession) -> None:
        """Configure a running session to access the store.

        Credentials are set only in the Hadoop configuration to keep them out of query plans and SQL settings.
        """
        hadoop_conf = spark.sparkContext._jsc.hadoopConfiguration()
        for key, value in self.options().items():
            hadoop_conf.set(key, value)


def build_session(
    app_name: str, master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a UTC session with adaptive execution. ``master`` defaults to the ``spark-submit`` setting."""
    builder = SparkSession.builder.appName(app_name).config(
        map={**DEFAULT_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()
