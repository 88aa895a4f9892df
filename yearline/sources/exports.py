"""Read-only access to a directory of exported tables, each stored as `<name>.parquet`."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from yearline import schemas


@dataclass(frozen=True)
class ExportedTable:
    """A Parquet file or directory. If `schema` is None, it is inferred from the files."""

    name: str
    schema: StructType | None

    def read(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read the full table as a batch DataFrame."""
        reader = spark.read if self.schema is None else spark.read.schema(self.schema)
        return reader.parquet(f"{data_dir}/{self.name}.parquet")

    def stream(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read the table as a stream that processes each file once per checkpoint location."""
        schema = self.schema or self.read(spark, data_dir).schema
        # The file source requires a directory or glob; the braces make a single file path a glob.
        return spark.readStream.schema(schema).parquet(
            f"{data_dir}/{{{self.name}}}.parquet"
        )


FEED_PAGES = ExportedTable("feed_pages", schemas.RESPONSES_SCHEMA)
LANDING_LINES = ExportedTable("landing_lines", schemas.LANDED_LINES_SCHEMA)
BRONZE_RECORDS = ExportedTable("bronze_records", None)
SILVER_OBSERVATIONS = ExportedTable("silver_observations", schemas.SILVER_SCHEMA)
FLAGGED_OBSERVATIONS = ExportedTable("flagged_observations", schemas.QUARANTINE_SCHEMA)
REFRESH_LOG = ExportedTable("refresh_log", schemas.REFRESH_LOG_SCHEMA)
