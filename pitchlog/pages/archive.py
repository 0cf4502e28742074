"""Compact many small page files into two tables: deduplicated contents and a path index."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchlog.operators.skew import SaltedRows

CONTENTS_SCHEMA = "content_sha256 string, size_bytes bigint, content binary"
PATHS_SCHEMA = "file_path string, modified_at timestamp_ntz, content_sha256 string"

# Restored rows contain whole pages, so each salt bucket should hold far fewer rows than usual.
_COPIES_PER_CHUNK = 2000


class PageArchive:
    def __init__(self, spark: SparkSession, location: str):
        self._spark = spark
        self._contents = f"{location}/contents"
        self._paths = f"{location}/paths"

    def pack(self, files_df: DataFrame) -> None:
        """Write a new archive. The index is written last, so it never references missing content."""
        hashed_df = files_df.withColumn("content_sha256", F.sha2("content", 256))
        contents_df = hashed_df.groupBy("content_sha256").agg(
            F.first("content").alias("content")
        )
        contents_df.withColumn(
            "size_bytes", F.octet_length("content").cast("bigint")
        ).write.parquet(self._contents)
        hashed_df.select("file_path", "modified_at", "content_sha256").write.parquet(
            self._paths
        )

    def contents(self) -> DataFrame:
        return self._spark.read.schema(CONTENTS_SCHEMA).parquet(self._contents)

    def paths(self) -> DataFrame:
        return self._spark.read.schema(PATHS_SCHEMA).parquet(self._paths)

    def files(self) -> DataFrame:
        """Restore every archived file, byte for byte."""
        salted_paths = SaltedRows(
            self.paths(),
            ["content_sha256"],
            ["file_path"],
            rows_per_piece=_COPIES_PER_CHUNK,
        )
        return salted_paths.join(self.contents()).select(
            "file_path", "modified_at", "content"
        )

    def summary(self) -> DataFrame:
        """Return one row per content hash with its size, copy count, smallest path and earliest modification time."""
        copies_df = (
            self.paths()
            .groupBy("content_sha256")
            .agg(
                F.count("*").alias("copies"),
                F.min("file_path").alias("first_path"),
                F.min("modified_at").alias("first_modified"),
            )
        )
        return self.contents().drop("content").join(copies_df, "content_sha256")
