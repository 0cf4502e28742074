"""The event table: one row per event, with its qualifiers in a map."""

from typing import Self

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from pitchlog.functions.qualifiers import with_qualifier_map
from pitchlog.operators.ordered import with_row_numbers
from pitchlog.operators.skew import prefilter_by_ids
from pitchlog.schemas import EVENT_TABLE, INPUT_TABLES, to_ddl, empty_dataframe
from pitchlog.sources.scratch import checkpoint
from pitchlog.sources.versioned import VersionedTable

# Row lineage: the source page and the row's position in that page's event list.
LINEAGE_COLUMNS = {"file_path": "string", "event_seq": "int"}

_STORED_COLUMNS = {**EVENT_TABLE, **LINEAGE_COLUMNS}
# The match index has one row per match, load and span of 2 ** _SPAN_BITS IDs. Including the span in
# the join key avoids skew by spreading a very large match across tasks.
_INDEX_SCHEMA = "match_id bigint, span bigint, events bigint, last_id bigint"
_SPAN_BITS = 18


class EventStore(VersionedTable):
    """An event table with a match index, so that loads do not have to scan existing events."""

    @classmethod
    def create(cls, spark: SparkSession, location: str) -> Self:
        """Open the table, creating an empty one if it does not exist."""
        store = cls(spark, location)
        if store.version == 0:
            with store.transaction():
                store.state["schema"] = to_ddl(EVENT_TABLE)
        return store

    @property
    def last_id(self) -> int:
        """The highest ID ever stored, or 0 if the table has always been empty."""
        return self.state.get("last_id", 0)

    def events(self, *, lineage: bool = False) -> DataFrame:
        history_df = with_qualifier_map(
            self.read("history", to_ddl(INPUT_TABLES["match_events"]))
        )
        events_df = self.read("events", to_ddl(_STORED_COLUMNS)).unionByName(
            history_df, allowMissingColumns=True
        )
        active_df = self._without_retired(
            events_df.withColumn("span", F.shiftright("id", _SPAN_BITS)), "id"
        )
        return active_df.select(*(_STORED_COLUMNS if lineage else EVENT_TABLE))

    def matches(self) -> DataFrame:
        """Return each stored ``match_id`` with its event count in ``events``."""
        return self._index().groupBy("match_id").agg(F.sum("events").alias("events"))

    def match_ids(self, *, needed_for: DataFrame | None = None) -> DataFrame:
        """Return stored match IDs, possibly with duplicates. IDs not in ``needed_for`` may be omitted."""
        ids_df = self.read("matches", _INDEX_SCHEMA).select("match_id")
        return (
            ids_df
            if needed_for is None
            else prefilter_by_ids(ids_df, needed_for, "match_id")
        )

    def register(self, view_name: str) -> None:
        """Register the current version as a temporary SQL view."""
        self.events().createOrReplaceTempView(view_name)

    def attach_history(self, location: str) -> None:
        """Initialise from an existing Parquet event table with JSON string qualifiers, without copying it."""
        with self.transaction():
            self._require_no_ids()
            self.attach("history", location)
            self._add_to_index(
                self.read("history", to_ddl(INPUT_TABLES["match_events"]))
            )

    def copy_history(self, events_df: DataFrame) -> None:
        """Initialise from a copy of existing events, preserving IDs and clustering rows for selective reads."""
        with self.transaction():
            self._require_no_ids()
            self._write_by_match(events_df)

    def append_numbered(self, events_df: DataFrame) -> None:
        """Append events that already have IDs. Derive the IDs from ``last_id`` within the same transaction."""
        # Each Parquet page holds one event type and a range of matches, so min/max statistics
        # enable data skipping for filters on either column.
        aligned_df = empty_dataframe(self.spark, to_ddl(_STORED_COLUMNS)).unionByName(
            events_df, allowMissingColumns=True
        )
        typed_df = aligned_df.select(
            *(
                F.col(name).cast(data_type)
                for name, data_type in _STORED_COLUMNS.items()
            )
        )
        with self.transaction():
            self._add_to_index(
                self.append(
                    "events",
                    typed_df.sortWithinPartitions("event_type", "match_id", "id"),
                )
            )

    def append_events(self, events_df: DataFrame) -> None:
        """Append events, assigning the next consecutive IDs in the current row order."""
        with self.transaction():
            self.append_numbered(
                with_row_numbers(checkpoint(events_df), "id", self.last_id + 1)
            )

    def replace_matches(self, events_df: DataFrame) -> None:
        """Replace all stored rows for the matches in ``events_df`` in a single version.

        Old rows are only soft-deleted, so the cost scales with the new events rather than the table size.
        """
        with self.transaction():
            checkpointed_df = checkpoint(events_df)
            match_ids_df = checkpointed_df.select("match_id").distinct()
            self.append(
                "retired", self._index().join(match_ids_df, "match_id", "left_semi")
            )
            self.append_numbered(
                with_row_numbers(checkpointed_df, "id", self.last_id + 1)
            )

    def compact(self, without: DataFrame | None = None) -> None:
        """Compact attached history and all loads into one, dropping soft-deleted rows and the IDs in ``without``."""
        with self.transaction():
            events_df = self.events(lineage=True)
            if without is not None:
                events_df = events_df.join(without.select("id"), "id", "left_anti")
            for dataset in ("history", "events", "matches", "retired"):
                self.clear(dataset)
            self._write_by_match(events_df)
            self.consolidate()

    def _require_no_ids(self) -> None:
        if "last_id" in self.state:
            raise ValueError(
                f"{self.location} already holds events, whose ids could collide with the history's"
            )

    def _write_by_match(self, events_df: DataFrame) -> None:
        self.append_numbered(
            with_qualifier_map(events_df.repartitionByRange("match_id", "id"))
        )

    def _add_to_index(self, events_df: DataFrame) -> None:
        by_span = events_df.groupBy(
            "match_id", F.shiftright("id", _SPAN_BITS).alias("span")
        )
        index_df = by_span.agg(
            F.count("*").alias("events"), F.max("id").alias("last_id")
        )
        observation = Observation()
        self.append(
            "matches", index_df.observe(observation, F.max("last_id").alias("highest"))
        )
        if (max_id := observation.get["highest"]) is not None:
            self.state["last_id"] = max(max_id, self.state.get("last_id", max_id))

    def _index(self) -> DataFrame:
        return self._without_retired(self.read("matches", _INDEX_SCHEMA), "last_id")

    def _without_retired(self, df: DataFrame, id_column: str) -> DataFrame:
        if not self.locations("retired"):
            return df
        tombstones_df = self.read("retired", _INDEX_SCHEMA).toDF(
            "old_match", "old_span", "old_events", "old_last_id"
        )
        is_deleted = [
            F.col("match_id") == F.col("old_match"),
            F.col("span") == F.col("old_span"),
            F.col(id_column) <= F.col("old_last_id"),
        ]
        return df.join(tombstones_df, is_deleted, "left_anti")
