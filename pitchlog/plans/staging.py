"""Join each weekly run's match links to the captured pages, and stage the new pages."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchlog.operators.skew import salted_join
from pitchlog.pages.calendars import DEFAULT_SITE, choose_weeks, extract_match_links
from pitchlog.pages.captures import identify_captures
from pitchlog.pages.inventory import deduplicate_by_file_name
from pitchlog.sources.inbox import Inbox
from pitchlog.sources.page_folder import PageFolder
from pitchlog.sources.scratch import materialize, materialize_with_metrics

LINK_KEY = ["run_id", "link_pos"]

# Maps each run metric to the link statuses it counts.
RUN_COUNTS = {
    "links_found": ("NOT_OPENED", "NO_MARKER", "NO_INFO", "KNOWN", "PRESENT", "SAVED"),
    "pages_opened": ("NO_MARKER", "NO_INFO", "KNOWN", "PRESENT", "SAVED"),
    "pages_failed": ("NO_MARKER", "NO_INFO"),
    "pages_skipped": ("KNOWN", "PRESENT"),
    "pages_saved": ("SAVED",),
}


def _join_links_to_captures(
    calendar_pages: DataFrame, captures: DataFrame, site: str
) -> DataFrame:
    """Left-join each link in a run's selected week to its first capture that contains the data marker."""
    # Extract links before selecting weeks to avoid shuffling the HTML.
    selected_weeks = choose_weeks(
        calendar_pages.withColumn("links", extract_match_links(F.col("html"), site))
    )
    links = selected_weeks.select(
        "run_id", F.posexplode("links").alias("link_pos", "url")
    )
    page = F.when(
        F.col("status") != "NO_MARKER", F.struct("capture_id", "match_id", "file_name")
    )
    first_captures = (
        identify_captures(captures)
        .groupBy("run_id", "url")
        .agg(F.min(page).alias("page"))
    )
    return links.join(
        first_captures.select("run_id", "url", "page.*", F.lit(True).alias("opened")),
        ["run_id", "url"],
        "left",
    )


def classify_links(
    calendar_pages: DataFrame,
    captures: DataFrame,
    known_ids: DataFrame,
    staged_files: DataFrame,
    site: str = DEFAULT_SITE,
) -> DataFrame:
    """Assign each link a status: NOT_OPENED, NO_MARKER, NO_INFO, KNOWN, PRESENT or SAVED.

    If several links share a file name that is not yet staged, only the first by run and position can be SAVED.
    """
    joined_links = materialize(_join_links_to_captures(calendar_pages, captures, site))
    known_matches = known_ids.select("match_id", F.lit(True).alias("known")).distinct()
    first_link_per_new_file = (
        joined_links.filter(F.isnotnull("file_name"))
        .groupBy("file_name")
        .agg(F.min(F.struct(*LINK_KEY)).alias("link"))
        .join(staged_files.select("file_name"), "file_name", "left_anti")
        .select("link.*", F.lit(True).alias("first_claim"))
    )
    status = (
        F.when(F.isnull("opened"), "NOT_OPENED")
        .when(F.isnull("capture_id"), "NO_MARKER")
        .when(F.isnull("match_id"), "NO_INFO")
        .when(F.col("known"), "KNOWN")
        .when(F.col("first_claim"), "SAVED")
        .otherwise("PRESENT")
    )
    return (
        salted_join(
            joined_links, known_matches, ["match_id"], "left", spread_by=LINK_KEY
        )
        .join(first_link_per_new_file, LINK_KEY, "left")
        .select(
            *LINK_KEY,
            "url",
            "capture_id",
            status.alias("status"),
            "match_id",
            F.when(F.isnull("known"), F.col("file_name")).alias("file_name"),
        )
    )


def get_saved_pages(
    links: DataFrame, captures: DataFrame, *passthrough_columns: str
) -> DataFrame:
    """Return the ``file_name``, UTF-8 page ``content`` and ``passthrough_columns`` of each SAVED link."""
    saved_links = links.filter(F.col("status") == "SAVED").select(
        "capture_id", "file_name", *passthrough_columns
    )
    content = F.col("html").cast("binary").alias("content")
    return captures.join(saved_links, "capture_id").select(
        "file_name", content, *passthrough_columns
    )


def stage_pages(
    calendar_pages: DataFrame,
    captures: DataFrame,
    known_ids: DataFrame,
    inbox: Inbox,
    site: str = DEFAULT_SITE,
) -> DataFrame:
    """Write the pages of SAVED links to the inbox unchanged, and return all links with their statuses."""
    with inbox.transaction():
        classified_links = classify_links(
            calendar_pages, captures, known_ids, inbox.pages(), site
        )
        links, (saved_count,) = materialize_with_metrics(
            classified_links, F.count_if(F.col("status") == "SAVED")
        )
        if saved_count:
            inbox.add(get_saved_pages(links, captures))
    return links


def stage_folder(folder: PageFolder, inbox: Inbox) -> None:
    """Copy a folder's visible pages to the inbox, deduplicated by file name. Pending pages are not overwritten."""
    with inbox.transaction():
        unstaged_files = inbox.unstaged(
            deduplicate_by_file_name(folder.list_files(), "size_bytes")
        )
        inbox.add(folder.read(unstaged_files).filter(F.isnotnull("content")))


def count_links(links: DataFrame, *group_columns: str) -> DataFrame:
    """Compute the ``RUN_COUNTS`` metrics over classified links, per group or overall."""
    counts = (
        F.count_if(F.col("status").isin(*statuses)).alias(name)
        for name, statuses in RUN_COUNTS.items()
    )
    return links.groupBy(*group_columns).agg(*counts)


def count_links_per_run(calendar_pages: DataFrame, links: DataFrame) -> DataFrame:
    """Compute the ``RUN_COUNTS`` metrics for every run, including runs with no links."""
    return count_links(
        links.unionByName(calendar_pages.select("run_id"), allowMissingColumns=True),
        "run_id",
    )
