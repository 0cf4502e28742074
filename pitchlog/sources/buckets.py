"""Bucketed datasets whose update cost is proportional to the size of the update.

Each batch is appended to the affected buckets, and rows with the same key are merged on read. Once a bucket has many
folders in one generation, they are compacted into one folder in the next, which keeps write amplification low.
"""

from collections.abc import Callable, Sequence
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitchlog.operators import skew
from pitchlog.sources.versioned import VersionedTable

# These three constants are part of the storage layout. IDs increase over time, so the IDs in a batch
# are close together and fall into few buckets.
IDS_PER_STRIPE = 16_384
DAYS_PER_STRIPE = 7
BUCKETS = 16_384

FOLDERS_PER_GENERATION = 16

# Compacts rows without changing read results. It must accept its own output mixed with other rows.
type Combine = Callable[[DataFrame], DataFrame]


def id_stripe(column: str) -> Column:
    return F.floor(F.col(column) / IDS_PER_STRIPE)


def time_stripe(column: str) -> Column:
    return F.floor(F.unix_date(F.col(column).cast("date")) / DAYS_PER_STRIPE)


class AffectedBuckets:
    """The table buckets that ``batch_df`` maps to when ``stripe_fn`` is applied to its ``key`` column."""

    def __init__(
        self,
        table: VersionedTable,
        batch_df: DataFrame,
        key: str,
        stripe_fn: Callable[[str], Column] = id_stripe,
    ):
        self._table = table
        self._key = key
        self._keys = batch_df.select(key).distinct()
        self._bucket = F.pmod(stripe_fn(key), F.lit(BUCKETS))
        bounds = (agg_fn(key).cast("string") for agg_fn in (F.min, F.max))
        buckets, self._load_rows, *bounds = batch_df.agg(
            F.collect_set(self._bucket), F.count("*"), *bounds
        ).first()
        self._buckets = set(buckets)
        self._in_range = F.col(key).between(
            *(F.lit(bound).cast(batch_df.schema[key].dataType) for bound in bounds)
        )

    def read_range(self, dataset: str, like: DataFrame) -> DataFrame:
        """Read the rows in the affected buckets that lie between the batch's minimum and maximum keys."""
        return self._table.read(dataset, like.schema, self._buckets).filter(
            self._in_range
        )

    def read(self, dataset: str, like: DataFrame) -> DataFrame:
        """Read rows matching the batch's keys, or its whole key range if the batch is too large to broadcast."""
        range_df = self.read_range(dataset, like)
        if self._load_rows > skew.MAX_BROADCAST_IDS:
            return range_df
        return range_df.join(F.broadcast(self._keys), self._key, "left_semi")

    def append(
        self, dataset: str, df: DataFrame, combine_fn: Combine = lambda df: df
    ) -> None:
        if not self._buckets:
            return
        with self._table.transaction():
            self._table.append_to_buckets(dataset, df, self._bucket, self._key)
            for generation in count():
                folder_counts = self._table.folders_per_bucket(dataset, generation)
                if not (
                    full_buckets := {
                        bucket
                        for bucket, n in folder_counts.items()
                        if n >= FOLDERS_PER_GENERATION
                    }
                ):
                    return
                compacted_df = combine_fn(
                    self._table.read(dataset, df.schema, full_buckets, generation)
                )
                self._table.clear(dataset, full_buckets, generation)
                self._table.append_to_buckets(
                    dataset, compacted_df, self._bucket, self._key, generation + 1
                )

    def restate(self, dataset: str, df: DataFrame) -> None:
        """Upsert rows, superseding all earlier rows with the same keys when read with ``read_latest_records``."""
        versioned_df = df.withColumn(
            "stated_in", F.lit(self._table.version).cast("bigint")
        )
        self.append(
            dataset,
            versioned_df,
            lambda stored_df: _keep_latest_version(stored_df, self._key),
        )


def _keep_latest_version(df: DataFrame, key: str) -> DataFrame:
    latest_versions_df = df.groupBy(key).agg(F.max("stated_in").alias("stated_in"))
    return skew.salted_join(
        df,
        latest_versions_df,
        latest_versions_df.columns,
        "left_semi",
        spread_by=df.columns,
    )


def read_latest_records(
    table: VersionedTable, dataset: str, schema: str, key: str
) -> DataFrame:
    return _keep_latest_version(
        table.read(dataset, f"{schema}, stated_in bigint"), key
    ).drop("stated_in")


def latest_value_aggregates(
    version: Column | str, columns: Sequence[str]
) -> list[Column]:
    """Return aggregates that take all ``columns``, including nulls, from the row with the highest version."""
    latest_row = F.max_by(F.struct(*columns), version)
    return [latest_row[column].alias(column) for column in columns]
