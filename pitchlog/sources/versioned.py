"""Versioned Parquet datasets that are updated together in atomic transactions.

New rows are always written to a new folder under ``data/``. They become visible once a numbered
manifest under ``versions/`` lists that folder, so a job that fails midway leaves the table unchanged.
Files are never overwritten or deleted.
"""

import json
import uuid
from collections import Counter
from collections.abc import Collection, Iterator
from contextlib import contextmanager
from copy import deepcopy
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pitchlog.schemas import empty_dataframe
from pitchlog.sources.files import Folder
from pitchlog.sources.scratch import write_table

# Checkpoint folder for streaming queries that write to the table.
PROGRESS_FOLDER = "progress"


def _version_file(version: int) -> str:
    return f"versions/{version:012d}.json"


def _matches_bucket_filter(
    part: dict, buckets: Collection[int] | None, generation: int | None
) -> bool:
    return buckets is None or (
        part["bucket"] in buckets and generation in (None, part["generation"])
    )


class VersionedTable:
    """A snapshot of the latest table version at ``location``, or an empty version 0 if none exists.

    ``state`` is a small dictionary that is saved with every version.
    """

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self._folder = Folder(spark, location)
        self.location = self._folder.location
        self._report, self.version = None, 0
        visible_entries = {
            name for name in self._folder.names("") if not name.startswith(".")
        }
        if visible_entries - {"data", "versions", PROGRESS_FOLDER}:
            raise ValueError(f"{self.location} exists but is not a versioned table")
        self._read_newest_version()

    @classmethod
    def open(cls, spark: SparkSession, location: str) -> Self:
        """Open an existing table. Raise if it is missing, so a mistyped location is not read as an empty table."""
        table = cls(spark, location)
        if table.version == 0:
            raise FileNotFoundError(f"There is no table at {table.location}")
        return table

    def newest(self) -> Self:
        """Return the latest snapshot, including other writers' commits. This instance keeps its version."""
        return type(self)(self.spark, self.location)

    def _read_newest_version(self) -> None:
        """Load the latest manifest. Versions are consecutive, so exponential search avoids a directory listing."""
        step = 1
        while step:
            if self._folder.exists(_version_file(self.version + step)):
                self.version, step = self.version + step, 2 * step
            else:
                step //= 2
        manifest = (
            json.loads(self._folder.read_text(_version_file(self.version)))
            if self.version
            else {}
        )
        self._datasets, self.state = manifest.get("datasets", {}), manifest.get(
            "state", {}
        )

    def _publish(self, report: dict) -> None:
        manifest = {
            "version": self.version + 1,
            "datasets": self._datasets,
            "state": self.state,
            "report": report,
        }
        self._folder.publish_text(_version_file(self.version + 1), json.dumps(manifest))
        self.version += 1

    @property
    def has_changes(self) -> bool:
        """Whether the current transaction has anything to commit."""
        return bool(self._report) or (self._datasets, self.state) != self._before

    @contextmanager
    def transaction(self) -> Iterator[dict]:
        """Commit the changes made in the block as one version, together with the yielded report.

        Transactions can be nested; only the outermost commits, and only if there are changes. If another
        writer has committed in the meantime, the transaction raises ``FileExistsError`` and can be retried.
        """
        if self._report is not None:
            yield self._report
            return
        self._read_newest_version()
        self._report, self._before = {}, deepcopy((self._datasets, self.state))
        try:
            yield self._report
            if self.has_changes:
                self._publish(self._report)
        except BaseException:
            self._read_newest_version()
            raise
        finally:
            self._report = None

    def locations(
        self,
        dataset: str,
        buckets: Collection[int] | None = None,
        generation: int | None = None,
    ) -> list[str]:
        """List a dataset's folders, optionally filtered to ``buckets`` and to one generation within them."""
        parts = (
            part
            for part in self._datasets.get(dataset, [])
            if _matches_bucket_filter(part, buckets, generation)
        )
        return [
            part.get("attached") or f"{self.location}/data/{part['folder']}"
            for part in parts
        ]

    def folders_per_bucket(self, dataset: str, generation: int) -> Counter[int]:
        return Counter(
            part["bucket"]
            for part in self._datasets.get(dataset, [])
            if part["generation"] == generation
        )

    def read(
        self,
        dataset: str,
        schema: str | StructType,
        buckets: Collection[int] | None = None,
        generation: int | None = None,
    ) -> DataFrame:
        locations = self.locations(dataset, buckets, generation)
        return (
            self.spark.read.schema(schema).parquet(*locations)
            if locations
            else empty_dataframe(self.spark, schema)
        )

    def attach(self, dataset: str, location: str) -> None:
        """Add existing Parquet data to a dataset without copying it. The data must not change afterwards."""
        with self.transaction():
            self._datasets.setdefault(dataset, []).append(
                {"attached": Folder(self.spark, location).location}
            )

    @contextmanager
    def new_folder(
        self, dataset: str, *, generation: int | None = None
    ) -> Iterator[str]:
        """Yield an output location, then add the data written there to the dataset.

        If ``generation`` is set, the caller must write one subfolder per bucket.
        """
        with self.transaction():
            folder = f"{dataset}-{uuid.uuid4().hex}"
            yield f"{self.location}/data/{folder}"
            parts = [{"folder": folder}]
            if generation is not None:
                parts = [
                    {
                        "folder": f"{folder}/{name}",
                        "bucket": int(name.partition("=")[2]),
                        "generation": generation,
                    }
                    for name in self._folder.names(f"data/{folder}")
                    if name.startswith("bucket=")
                ]
            self._datasets.setdefault(dataset, []).extend(parts)

    def append(self, dataset: str, df: DataFrame) -> DataFrame:
        """Append rows to a dataset and return a DataFrame backed by the written files."""
        with self.new_folder(dataset) as location:
            return write_table(df, location)

    def append_to_buckets(
        self,
        dataset: str,
        df: DataFrame,
        bucket: Column,
        sort_key: str,
        generation: int = 0,
    ) -> None:
        """Append rows partitioned by bucket. Files are sorted by ``sort_key`` to enable data skipping on it."""
        sorted_df = (
            df.withColumn("bucket", bucket)
            .hint("rebalance", "bucket")
            .sortWithinPartitions("bucket", sort_key)
        )
        with self.new_folder(dataset, generation=generation) as location:
            sorted_df.write.parquet(location, partitionBy="bucket")

    def clear(
        self,
        dataset: str,
        buckets: Collection[int] | None = None,
        generation: int | None = None,
    ) -> None:
        """Remove the matching folders (see ``locations``) from the manifest. Earlier reads remain valid."""
        with self.transaction():
            parts = self._datasets.get(dataset, [])
            self._datasets[dataset] = [
                part
                for part in parts
                if not _matches_bucket_filter(part, buckets, generation)
            ]

    def relabel(self, source_dataset: str, target_dataset: str) -> None:
        """Move all rows from one dataset to another as a metadata-only operation."""
        with self.transaction():
            self._datasets.setdefault(target_dataset, []).extend(
                self._datasets.pop(source_dataset, [])
            )

    def consolidate(self) -> None:
        """Compact each unbucketed dataset that has multiple folders into a single folder."""
        with self.transaction():
            for dataset, parts in list(self._datasets.items()):
                if len(parts) > 1 and "bucket" not in parts[0]:
                    df = self.spark.read.parquet(
                        *self.locations(dataset), mergeSchema=True
                    )
                    self.clear(dataset)
                    self.append(dataset, df)

    def reports(self) -> DataFrame:
        """Return every non-empty run report with the version it was committed in."""
        manifests_df = self.spark.read.schema(
            "version bigint, report map<string,bigint>"
        ).json(f"{self.location}/versions", pathGlobFilter="*.json")
        return manifests_df.filter(F.size("report") > 0)

    def unused_folders(self) -> list[str]:
        """List data folders not referenced by this version. They can be deleted while no job is running."""
        used = {
            part.get("folder", "").partition("/")[0]
            for parts in self._datasets.values()
            for part in parts
        }
        return [
            f"{self.location}/data/{name}"
            for name in self._folder.names("data")
            if name not in used
        ]
