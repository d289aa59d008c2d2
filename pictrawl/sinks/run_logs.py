"""Run logs stored as CSV with the ten log columns, in keyword list order."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pictrawl.schemas import LOG_COLUMNS, LOG_ENTRY, LOG_ENTRY_TYPES, LOG_TIME_FORMAT
from pictrawl.sinks.tables import OutputTable

_CSV_OPTIONS = {
    "escape": '"',
    "timestampNTZFormat": LOG_TIME_FORMAT,
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
_CSV_FILE_OPTIONS = {**_CSV_OPTIONS, "header": "true", "lineSep": "\n"}
# Use a nullValue that never appears in logs, so an unquoted empty field reads as null and "" as an empty string.
_CSV_READ_OPTIONS = {
    **_CSV_FILE_OPTIONS,
    "multiLine": "true",
    "nullValue": "\0",
    "mode": "FAILFAST",
}


@dataclass(frozen=True)
class RunLog:
    """A run log partitioned by engine. Reading a partition's files in name order yields rows in keyword list order.

    Before the first save, the log contains ``initial`` if provided and is otherwise empty.
    """

    spark: SparkSession
    path: str
    initial: DataFrame | None = None

    @classmethod
    def new(
        cls, spark: SparkSession, folder: str, initial: DataFrame | None = None
    ) -> RunLog:
        """Create a log under ``folder``, named with the current timestamp."""
        return cls(spark, f"{folder}/download_log_{datetime.now():%m%d%H%M%S}", initial)

    def load(self) -> DataFrame:
        """Load the rows from the last successful save."""
        table = self._table()
        df = table.read() if self.initial is None or table.commits() else self.initial
        return df.select(*LOG_COLUMNS)

    def save(self, df: DataFrame) -> None:
        """Replace the entire log. If the write is interrupted, ``load`` still returns the previous version.

        Sorting reads ``df`` twice, so materialize it first.
        """
        self._table().replace(
            df.select(*LOG_ENTRY_TYPES, "engine").orderBy(
                "engine", "row_number", "keyword"
            )
        )

    def _table(self) -> OutputTable:
        return OutputTable(
            self.spark,
            self.path,
            f"{LOG_ENTRY}, engine string",
            partition_by=["engine"],
            file_format="csv",
            write_options=_CSV_FILE_OPTIONS,
            read_options=_CSV_READ_OPTIONS,
        )


def as_log_files(records: DataFrame) -> DataFrame:
    """Serialize the valid records from ``parse_log_files`` back to CSV files (``file_path``, ``body``).

    The size of each group is bounded by the size of its source file.
    """
    line = F.concat(
        F.to_csv(F.struct(*LOG_ENTRY_TYPES), _CSV_OPTIONS), F.lit("\n")
    ).alias("line")
    valid_line = F.when(F.col("is_valid"), F.struct("row_number", "record_no", line))
    text = F.concat_ws(
        "",
        F.lit(",".join(LOG_ENTRY_TYPES) + "\n"),
        F.sort_array(F.collect_list(valid_line))["line"],
    )
    return records.groupBy("file_path").agg(text.cast("binary").alias("body"))
