"""The staging inbox: pages that have been fetched but not yet loaded, one per file name.

Using a table rather than a folder avoids millions of small files. Page content is written only once: clearing
the inbox just reassigns its folders to another dataset and records which file names are archived.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchlog.sources.versioned import VersionedTable

# A file name can be staged again after it has been cleared, so the key includes the version that staged it.
_PAGE_KEY = ["file_name", "staged_in"]
_INDEX_SCHEMA = "file_name string, staged_in bigint"
_SCHEMA = f"{_INDEX_SCHEMA}, content binary"


class Inbox(VersionedTable):
    def waiting(self) -> DataFrame:
        """Return the pending pages with the version that staged them."""
        return self.read("waiting", _SCHEMA)

    def pages(self) -> DataFrame:
        return self.waiting().drop("staged_in")

    def archived(self) -> DataFrame:
        archived_keys_df = self.read("archived_names", _INDEX_SCHEMA)
        return (
            self.read("cleared", _SCHEMA)
            .join(archived_keys_df, _PAGE_KEY, "left_semi")
            .drop("staged_in")
        )

    def add(self, pages_df: DataFrame) -> None:
        """Stage pages. File names must be unique and not already pending; see ``unstaged``."""
        with self.transaction():
            staged_in = F.lit(self.version + 1).cast("bigint").alias("staged_in")
            self.append("waiting", pages_df.select("file_name", staged_in, "content"))

    def unstaged(self, files_df: DataFrame) -> DataFrame:
        """Return the rows whose ``file_name`` is not already pending. Call this before fetching their content."""
        return files_df.join(self.pages().select("file_name"), "file_name", "left_anti")

    def clear_out(self, *, archive: DataFrame, keep: DataFrame | None = None) -> None:
        """Clear the pending pages, marking those in ``archive`` as archived and restaging those in ``keep``."""
        with self.transaction():
            pending_df = self.waiting()
            self.append("archived_names", archive.select(*_PAGE_KEY))
            self.relabel("waiting", "cleared")
            if keep is not None:
                self.add(
                    pending_df.join(keep.select(*_PAGE_KEY), _PAGE_KEY, "left_semi")
                )
