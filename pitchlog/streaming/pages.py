"""Load match pages into the event table as they arrive in a folder.

Spark's file source would miss empty files and names that start with an underscore, and would keep every path it has
ever seen in memory. Instead, each trigger lists the folder on the executors and selects the unprocessed files.
Processed files are recorded in the same table version as their events, so retrying a batch is idempotent.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pitchlog.functions.text import is_visible_page
from pitchlog.operators.skew import salted_join
from pitchlog.pages.payload import NOT_OPENED
from pitchlog.plans.ingest import intake_first_sound_pages, store_intake
from pitchlog.plans.intake import LOADED, SKIPPED, Intake, decode, unknown, verdicts
from pitchlog.sources.event_store import EventStore
from pitchlog.sources.page_folder import LISTING_COLUMNS, PageFolder
from pitchlog.sources.scratch import materialize
from pitchlog.streaming.runner import start_table_update_stream, create_trigger_stream

# Destinations for processed inbox files. The leading dot hides them from every ingest.
ARCHIVE_FOLDER = ".archive"
QUARANTINE_FOLDER = ".quarantine"

_PROCESSED_FILES_DATASET = "finished_files"
_FILE_KEY = ["file_path", "size_bytes", "modified_at", "folder"]


def _list_pages(folder: PageFolder, *, recursive: bool) -> DataFrame:
    files = folder.list_files(recursive=recursive)
    return files.filter(is_visible_page(F.col("file_path"))).withColumn(
        "folder", F.lit(folder.location)
    )


def _read_processed_files(store: EventStore) -> DataFrame:
    return store.read(
        _PROCESSED_FILES_DATASET, f"{LISTING_COLUMNS}, folder string, status string"
    )


def _commit_batch(store: EventStore, intake: Intake) -> None:
    """Commit a batch. Files that could not be opened are not marked as processed, so the next batch retries them."""
    with store.transaction() as report:
        report.update(store_intake(store, intake))
        store.append(
            _PROCESSED_FILES_DATASET,
            intake.outcomes()
            .filter(F.col("status") != NOT_OPENED)
            .select(*_FILE_KEY, "status"),
        )


def _load_new_files(folder: PageFolder, store: EventStore) -> None:
    new_files = _list_pages(folder, recursive=True).join(
        _read_processed_files(store), _FILE_KEY, "left_anti"
    )
    if not new_files.isEmpty():
        arrival_order = F.struct("modified_at", "file_path")
        _commit_batch(
            store,
            intake_first_sound_pages(
                store, folder.read(new_files), first_by=arrival_order
            ),
        )


def start_page_ingest(
    folder: PageFolder, store: EventStore, every: str | None = None
) -> StreamingQuery:
    """Load each new match once, from its oldest valid page, and quarantine every invalid page.

    The folder is scanned recursively. Files are left in place and reprocessed if they change. Each batch writes a
    report to the table.
    """
    return start_table_update_stream(
        store,
        create_trigger_stream(store.spark),
        lambda table, _: _load_new_files(folder, table),
        "pages",
        every,
    )


def _load_inbox_files(inbox: PageFolder, store: EventStore) -> None:
    new_files = _list_pages(inbox, recursive=False).join(
        _read_processed_files(store), _FILE_KEY, "left_anti"
    )
    if new_files.isEmpty():
        return
    decoded, files = decode(inbox.read(new_files))
    pages = materialize(
        unknown(verdicts(decoded), files, store.match_ids(needed_for=decoded))
    )
    arrival_order = F.struct("modified_at", "file_path")
    first_valid_arrivals = (
        pages.filter(F.isnull("reason"))
        .groupBy("match_id")
        .agg(F.min(arrival_order).alias("loaded_at"))
    )
    joined = salted_join(
        pages, first_valid_arrivals, ["match_id"], "left", spread_by=["file_path"]
    )
    _commit_batch(
        store,
        Intake(
            decoded,
            joined.filter(
                F.isnull("loaded_at") | (arrival_order <= F.col("loaded_at"))
            ),
            files,
        ),
    )


def move_processed_files(inbox: PageFolder, store: EventStore) -> None:
    """Archive or quarantine the files recorded as processed, unless they have changed since."""
    subfolder = F.when(F.col("status").isin(LOADED, SKIPPED), ARCHIVE_FOLDER).otherwise(
        QUARANTINE_FOLDER
    )
    with store.transaction() as report:
        processed_files = _list_pages(inbox, recursive=False).join(
            _read_processed_files(store), _FILE_KEY
        )
        if moved_count := inbox.move(
            processed_files.withColumn("subfolder", subfolder)
        ):
            report["files_cleared"] = moved_count


def start_inbox_watch(
    inbox: PageFolder, store: EventStore, every: str | None = None
) -> StreamingQuery:
    """Load the top-level pages of the inbox, oldest first, and move them out once processed.

    Loaded pages go to ``ARCHIVE_FOLDER``, as does any page, valid or not, whose match was loaded before it. Other
    invalid pages go to ``QUARANTINE_FOLDER``. Files are moved only after their batch is committed; any left behind
    by an interrupted run are moved with the next batch.
    """
    return start_table_update_stream(
        store,
        create_trigger_stream(store.spark),
        lambda table, _: _load_inbox_files(inbox, table),
        "inbox",
        every,
        afterwards=lambda table: move_processed_files(inbox, table),
    )
