"""The wide-format event archive, whose schema gains a column for every new qualifier key."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchlog.events.wide import (
    ORIGINAL_COLUMNS,
    discover_columns,
    assign_column_names,
    to_long,
    to_wide,
)
from pitchlog.schemas import WIDE_FIXED_COLUMNS, to_ddl
from pitchlog.sources.versioned import VersionedTable
from pitchlog.tasks import register_pickle_by_value

register_pickle_by_value(__name__)

_SUMMARY_KEY = ["match_id", "qualifier_key"]
_SUMMARY_COLUMNS = (
    "match_id bigint, qualifier_key string, filled bigint, max_value string"
)


def _summarise_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each batch's count and maximum of ``value`` per match and key. Arrow orders strings as Spark does."""
    for batch in batches:
        groups = pa.Table.from_batches([batch]).group_by(
            _SUMMARY_KEY, use_threads=False
        )
        aggregated = groups.aggregate([("value", "count"), ("value", "max")])
        summary = aggregated.select([*_SUMMARY_KEY, "value_count", "value_max"])
        yield from summary.rename_columns(
            [*_SUMMARY_KEY, "filled", "max_value"]
        ).to_batches()


class WideArchive(VersionedTable):
    """An event archive with schema evolution. Old files are never rewritten; columns added later read as null."""

    @property
    def columns(self) -> dict[str, str]:
        """The mapping from exact qualifier keys to column names."""
        return self.state.get("columns", ORIGINAL_COLUMNS)

    def rows(self) -> DataFrame:
        return self.read(
            "rows",
            to_ddl(
                {**WIDE_FIXED_COLUMNS, **dict.fromkeys(self.columns.values(), "string")}
            ),
        )

    def events(self) -> DataFrame:
        """Return the events in long format."""
        return to_long(self.rows(), self.columns)

    def matches(self) -> DataFrame:
        """Return each ``match_id``, including null, with its event count in ``events``."""
        return self.rows().groupBy("match_id").agg(F.count("*").alias("events"))

    def attach_history(self, location: str) -> None:
        """Attach a Parquet archive that follows this library's column naming, without copying it.

        A new column ``q_name`` maps to the qualifier key ``name``. Any other unknown column
        raises ``ValueError``; use ``import_archive`` for archives with other naming conventions.
        """
        with self.transaction():
            known_columns = {*WIDE_FIXED_COLUMNS, *self.columns.values()}
            new_columns = [
                name
                for name in self.spark.read.parquet(location, mergeSchema=True).columns
                if name not in known_columns
            ]
            column_mapping = assign_column_names(
                (name.removeprefix("q_") for name in new_columns), self.columns
            )
            if invalid_columns := set(new_columns) - set(column_mapping.values()):
                raise ValueError(
                    f"{location} has columns that are not named like qualifiers: {sorted(invalid_columns)}"
                )
            self.state["columns"] = column_mapping
            self.attach("rows", location)

    def append_events(self, events_df: DataFrame) -> None:
        """Convert long-format events to wide format and append them."""
        fixed_columns = (
            F.col(name).cast(data_type)
            for name, data_type in WIDE_FIXED_COLUMNS.items()
        )
        with self.transaction():
            self.state["columns"] = discover_columns(events_df, self.columns)
            self.append(
                "rows",
                to_wide(events_df.select(*fixed_columns, "qualifiers"), self.columns),
            )

    def cell_summary(self) -> DataFrame:
        """Return the non-null count and maximum value per match and qualifier key, with the match's row count.

        Spark sorts a task's entire input to compute a string maximum, and one archive split holds millions of
        cells. Pre-aggregating each Arrow batch means only the partial aggregates are sorted, after the shuffle.
        """
        summary_df = (
            self.events()
            .filter(F.isnotnull("match_id"))
            .select(
                "match_id",
                F.explode_outer("qualifiers").alias("qualifier_key", "value"),
            )
            .filter(F.isnotnull("qualifier_key"))
            .mapInArrow(_summarise_batches, _SUMMARY_COLUMNS)
            .repartition(*_SUMMARY_KEY)
            .groupBy(*_SUMMARY_KEY)
            .agg(F.sum("filled").alias("filled"), F.max("max_value").alias("max_value"))
        )
        # Spark underestimates the exploded row count and might broadcast the whole summary without this hint.
        return summary_df.join(
            self.matches()
            .withColumnRenamed("events", "match_rows")
            .hint("shuffle_hash"),
            "match_id",
        )
