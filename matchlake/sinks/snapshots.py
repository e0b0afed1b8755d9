"""A keyed table kept as immutable snapshot versions.

Each version is written to a new folder; a version becomes current only when
a row for it is appended to the table's version log after the write has
committed. A job can therefore read the current version while it writes the
next one, and a failed write never changes what readers see. Old versions
stay in place for readers that started before the switch.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_LOG_SCHEMA = T.StructType(
    [
        T.StructField("version", T.LongType()),
        T.StructField("path", T.StringType()),
        T.StructField("committed_at", T.TimestampType()),
    ]
)


class SnapshotTable:
    def __init__(self, spark: SparkSession, root: str, schema: T.StructType):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema

    @property
    def log_path(self) -> str:
        return f"{self.root}/_versions"

    def _log(self) -> DataFrame | None:
        try:
            return self.spark.read.schema(_LOG_SCHEMA).parquet(self.log_path)
        except AnalysisException:
            return None

    def current_version(self) -> int | None:
        log = self._log()
        if log is None:
            return None
        return log.agg(F.max("version")).first()[0]

    def exists(self) -> bool:
        return self.current_version() is not None

    def read(self) -> DataFrame:
        version = self.current_version()
        if version is None:
            raise FileNotFoundError(f"no committed version under {self.root}")
        return self.spark.read.schema(self.schema).parquet(self._version_path(version))

    def _version_path(self, version: int) -> str:
        return f"{self.root}/v{version:08d}"

    def commit(self, df: DataFrame) -> int:
        """Write ``df`` as the next version, then make it current."""
        version = (self.current_version() or 0) + 1
        path = self._version_path(version)
        df.select(*[F.col(f.name).cast(f.dataType) for f in self.schema.fields]).write.mode(
            "errorifexists"
        ).parquet(path)
        entry = self.spark.createDataFrame([(version, path)], "version bigint, path string").withColumn(
            "committed_at", F.current_timestamp()
        )
        entry.coalesce(1).write.mode("append").parquet(self.log_path)
        return version

    def create_if_absent(self, initial: DataFrame) -> None:
        """Create the table from ``initial`` when it has no version yet."""
        if not self.exists():
            self.commit(initial)
