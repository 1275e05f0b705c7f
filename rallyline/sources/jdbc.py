"""JDBC source and sink, for deployments that serve from a SQL database."""

from __future__ import annotations

from dataclasses import dataclass, field
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from rallyline.schemas import TableSpec
from rallyline.sources.tables import conform_to_schema

_JDBC_BATCH_SIZE = 10_000


@dataclass(frozen=True)
class JdbcTable:
    """An existing database table. Requires the database's JDBC driver on the classpath.

    Attributes:
        url: The JDBC URL.
        spec: The table's name and schema.
        connections: Maximum number of concurrent connections per read or write.
        options: Additional JDBC options, such as the user and password.
    """

    url: str = field(repr=False)
    spec: TableSpec
    connections: int = 16
    options: dict[str, str] = field(default_factory=dict, repr=False)

    def write_options(self) -> dict[str, str]:
        """Return the JDBC options for batched inserts."""
        return self._address() | {"batchsize": str(_JDBC_BATCH_SIZE)} | self.options

    def read_options(self, start: datetime, end: datetime) -> dict[str, str]:
        """Return the JDBC read options that partition a time range evenly across connections."""
        partition_options = {
            "partitionColumn": self.spec.time_column,
            "lowerBound": start.astimezone(UTC).isoformat(),
            "upperBound": end.astimezone(UTC).isoformat(),
            "fetchsize": str(_JDBC_BATCH_SIZE),
        }
        return self._address() | partition_options | self.options

    def read(self, spark: SparkSession, start: datetime, end: datetime) -> DataFrame:
        """Read the rows in ``[start, end)``, pushing the filter down to the database."""
        df = spark.read.format("jdbc").options(**self.read_options(start, end)).load()
        time_col = col(self.spec.time_column)
        return df.filter((time_col >= start) & (time_col < end))

    def append(self, df: DataFrame) -> None:
        """Insert rows at least once. Extra columns are dropped; missing columns use defaults."""
        schema = {
            name: dtype
            for name, dtype in self.spec.columns.items()
            if name in df.columns
        }
        writer = conform_to_schema(df, schema).write.format("jdbc").mode("append")
        writer.options(**self.write_options()).save()

    def _address(self) -> dict[str, str]:
        return {
            "url": self.url,
            "dbtable": self.spec.name,
            "numPartitions": str(self.connections),
        }
