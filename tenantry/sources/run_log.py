"""Append-only run log that distinguishes empty loads from successful ones."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from dataclasses import asdict, dataclass
from datetime import date, timedelta
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, desc, to_date

from tenantry.sources import paths
from tenantry.sources.literals import create_literal_df, create_empty_df
from tenantry.sources.schemas import to_ddl, parse_columns

SUCCESS, EMPTY, FAIL = "SUCCESS", "EMPTY", "FAIL"

ENTRY_COLUMNS = parse_columns(
    """target_date date, job_name string, table_name string, status string, inserted_rows bigint,
    updated_rows bigint, rejected_rows bigint, error_message string"""
)
_COLUMNS = {**ENTRY_COLUMNS, "logged_at": "timestamp"}


@dataclass(frozen=True)
class LogEntry:
    """The outcome of one job for one table."""

    target_date: date | None
    job_name: str
    table_name: str | None
    status: str
    inserted_rows: int | None = None
    updated_rows: int | None = None
    rejected_rows: int | None = None
    error_message: str | None = None


def log_entries_to_df(spark: SparkSession, entries: Iterable[LogEntry]) -> DataFrame:
    """Convert log entries to a DataFrame."""
    return create_literal_df(spark, [asdict(entry) for entry in entries], ENTRY_COLUMNS)


class RunLog:
    """A run log that writes each append to a separate directory to avoid conflicts between concurrent jobs."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path

    def append(self, *entries: LogEntry) -> None:
        """Log the outcomes of one run."""
        self.append_rows(log_entries_to_df(self.spark, entries))

    def append_rows(self, entries_df: DataFrame) -> DataFrame:
        """Append a DataFrame of log entries and return the stored rows. Missing columns are filled with nulls."""
        conformed_df = create_empty_df(self.spark, ENTRY_COLUMNS).unionByName(
            entries_df, allowMissingColumns=True
        )
        output_dir = f"{self.path}/{uuid4().hex}"
        conformed_df.selectExpr(
            *ENTRY_COLUMNS, "current_timestamp() AS logged_at"
        ).write.parquet(output_dir)
        return self.spark.read.schema(to_ddl(_COLUMNS)).parquet(output_dir)

    @contextmanager
    def logging_failure(
        self, target_date: date | None, job_name: str, table_name: str | None
    ) -> Iterator[None]:
        """Log any exception as a FAIL entry, then re-raise it so that the scheduler sees the failure."""
        try:
            yield
        except Exception as error:
            self.append(
                LogEntry(
                    target_date, job_name, table_name, FAIL, error_message=str(error)
                )
            )
            raise

    def read(self) -> DataFrame:
        """Read all log entries."""
        if not paths.exists(self.spark, self.path):
            return create_empty_df(self.spark, _COLUMNS)
        return (
            self.spark.read.schema(to_ddl(_COLUMNS))
            .option("recursiveFileLookup", True)
            .parquet(self.path)
        )

    def recent(self, as_of: date, days: int = 7) -> DataFrame:
        """Return log entries for the ``days`` days ending on ``as_of``, newest first, including status and error."""
        entry_date = coalesce("target_date", to_date("logged_at"))
        recent_df = self.read().where(
            entry_date.between(as_of - timedelta(days=days - 1), as_of)
        )
        return recent_df.orderBy(entry_date.desc(), desc("logged_at"), "table_name")
