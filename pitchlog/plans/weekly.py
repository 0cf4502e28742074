"""The weekly ingestion pipeline, from captured calendars to stored events, and inbox cleanup."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchlog.pages.calendars import DEFAULT_SITE
from pitchlog.plans.ingest import load_intake
from pitchlog.plans.intake import LOADED, SKIPPED, Intake, intake_from_table
from pitchlog.plans.staging import count_links, stage_pages
from pitchlog.schemas import empty_dataframe
from pitchlog.sources.event_store import EventStore
from pitchlog.sources.inbox import Inbox
from pitchlog.sources.quarantine import quarantine_pages
from pitchlog.sources.scratch import materialize

log = logging.getLogger(__name__)

_FILES_SCHEMA = "file_name string, origin string, match_id bigint, status string, events_added bigint"


@dataclass(frozen=True)
class InboxRunResult:
    """Per-file outcomes and summary counts of an inbox run."""

    files: DataFrame
    report: dict[str, int]


def _classify_inbox_files(
    inbox: Inbox, known_ids: DataFrame
) -> tuple[Intake, DataFrame]:
    intake = intake_from_table(
        inbox.waiting().withColumnRenamed("file_name", "file_path"), known_ids
    )
    return intake, materialize(
        intake.outcomes().withColumnRenamed("file_path", "file_name")
    )


def load_inbox(inbox: Inbox, store: EventStore) -> InboxRunResult:
    """Load all pending pages, quarantine the invalid ones in the event store, and archive the rest.

    The inbox is cleared only after the events are committed. If the run fails in between, the pages
    remain in the inbox and the next run skips them as already loaded.
    """
    with inbox.transaction() as report:
        with store.transaction():
            intake, outcomes = _classify_inbox_files(inbox, store.match_ids())
            report["files_cleared"] = load_intake(store, intake).files
        inbox.clear_out(archive=outcomes.filter(F.col("status").isin(SKIPPED, LOADED)))
    return InboxRunResult(outcomes, report)


def run_weekly_update(
    calendar_pages: DataFrame,
    captures: DataFrame,
    inbox: Inbox,
    store: EventStore,
    site: str = DEFAULT_SITE,
) -> InboxRunResult:
    """Stage the pages of new matches and, if any were staged, load and clear the whole inbox."""
    links = stage_pages(calendar_pages, captures, store.match_ids(), inbox, site)
    result = InboxRunResult(
        empty_dataframe(inbox.spark, _FILES_SCHEMA),
        {**count_links(links).first().asDict(), "files_cleared": 0},
    )
    if result.report["pages_saved"]:
        with inbox.transaction() as report:
            report.update(result.report)
            outcomes = load_inbox(inbox, store).files
        staged_files = links.filter(F.col("status") == "SAVED").select(
            "file_name", F.lit("STAGED").alias("origin")
        )
        files = outcomes.join(staged_files, "file_name", "left").fillna(
            {"origin": "LEFTOVER"}
        )
        result = InboxRunResult(files.select(*result.files.columns), report)
    log.info("Weekly update: %s", result.report)
    return result


def drain(inbox: Inbox, known_ids: DataFrame) -> InboxRunResult:
    """Archive the pages of already loaded matches and quarantine invalid pages. Valid new pages stay in the inbox."""
    with inbox.transaction() as report:
        intake, outcomes = _classify_inbox_files(inbox, known_ids)
        status = F.col("status")
        quarantine_pages(inbox, intake.rejected())
        inbox.clear_out(
            archive=outcomes.filter(status == SKIPPED),
            keep=outcomes.filter(status == LOADED),
        )
        report["files_cleared"] = outcomes.filter(status != LOADED).count()
    log.info("Drained %s: %s", inbox.location, report)
    disposition = (
        F.when(status == SKIPPED, "ARCHIVED")
        .when(status == LOADED, "KEPT")
        .otherwise("QUARANTINED")
    )
    return InboxRunResult(
        outcomes.select("file_name", "match_id", disposition.alias("disposition")),
        report,
    )
