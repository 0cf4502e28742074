"""Import an external wide event archive that uses its own column names."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitchlog.events.wide import assign_column_names
from pitchlog.functions.qualifiers import OVERRIDE_NAMES
from pitchlog.schemas import WIDE_FIXED_COLUMNS
from pitchlog.session import clone_session
from pitchlog.sources.files import Folder
from pitchlog.sources.wide_archive import WideArchive

# Maps each fixed column to its name in the source archive.
SOURCE_COLUMN_NAMES = (
    {name: name for name in WIDE_FIXED_COLUMNS}
    | {"match_id": "matchId"}
    | OVERRIDE_NAMES
)

# Qualifier names may differ only by case, and pandas writes nanosecond timestamps.
_READER_SETTINGS = {
    "spark.sql.caseSensitive": True,
    "spark.sql.legacy.parquet.nanosAsLong": True,
    "spark.sql.session.timeZone": "UTC",
}


def _typed(df: DataFrame, name: str) -> Column:
    if name == "match_date" and dict(df.dtypes)[name] == "bigint":
        return F.expr("timestamp_micros(match_date div 1000)::TIMESTAMP_NTZ").alias(
            name
        )
    return F.col(name).cast(WIDE_FIXED_COLUMNS.get(name, "string"))


def import_archive(location: str, target: WideArchive) -> dict[str, int]:
    """Idempotently copy a plain Parquet archive into the target and return its row, match and qualifier column counts.

    Any column not in ``SOURCE_COLUMN_NAMES`` is treated as a qualifier with that exact name. Raises ``ValueError``
    if a fixed column is missing. The source files are never modified.
    """
    location = Folder(target.spark, location).location
    with target.transaction() as report:
        import_reports = target.state.setdefault("adopted", {})
        if location in import_reports:
            return import_reports[location]
        source_df = clone_session(target.spark, _READER_SETTINGS).read.parquet(
            location, mergeSchema=True
        )
        if missing_columns := [
            name
            for name in SOURCE_COLUMN_NAMES.values()
            if name not in source_df.columns
        ]:
            raise ValueError(f"{location} lacks the columns {missing_columns}")
        qualifier_keys = [
            name
            for name in source_df.columns
            if name not in SOURCE_COLUMN_NAMES.values()
        ]
        target.state["columns"] = assign_column_names(qualifier_keys, target.columns)
        column_mapping = target.columns | {
            source_name: target_name
            for target_name, source_name in SOURCE_COLUMN_NAMES.items()
        }
        renamed_df = source_df.toDF(*map(column_mapping.get, source_df.columns))
        written_df = target.append(
            "rows",
            renamed_df.select(
                *(_typed(renamed_df, name) for name in renamed_df.columns)
            ),
        )
        counts = written_df.agg(
            F.count("*").alias("rows"), F.count_distinct("match_id").alias("matches")
        ).first()
        report.update(counts.asDict(), qualifier_columns=len(qualifier_keys))
        return import_reports.setdefault(location, report)
