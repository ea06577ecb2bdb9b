"""Report sinks: JSON records for the dashboard front end."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Keep NULL fields in every record: the front end expects all columns.
JSON_OPTIONS = {"ignoreNullFields": "false"}


def json_record(columns: list[str]) -> Column:
    """The JSON object of a row with exactly these columns (NULLs written, Unicode unescaped)."""
    return F.to_json(F.struct(*[F.col(c) for c in columns]), JSON_OPTIONS)


def report_records(name: str, report: DataFrame, order: list[Column], columns: list[str] | None = None) -> DataFrame:
    """(`report`, `pos`, `record`) rows: one JSON object per report row, numbered in report order.

    `columns` are the record's fields (default: all of the frame's columns;
    other columns may serve only for ordering). Reports are aggregates bounded
    by the number of types, hours, days, countries or k, so numbering them in
    one ordered window is cheap.
    """
    numbered = report.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("pos"),
        json_record(columns or report.columns).alias("record"),
    )
    return numbered.select(F.lit(name).alias("report"), "pos", "record")


def write_json_records(records: DataFrame, path: str) -> None:
    """Write one report's records as JSON Lines, in position order, in one file."""
    (
        records.orderBy("pos")
        .select("record")
        .coalesce(1)
        .write.mode("errorifexists")
        .text(path)
    )
