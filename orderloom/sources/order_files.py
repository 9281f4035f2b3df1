"""Read and validate tab-separated order files whose headers vary from file to file.

Spark's CSV reader applies one header to all files and silently drops extra fields, so this module
splits the lines itself and maps the fields using each file's own header.
"""

from __future__ import annotations

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.functions.delimited import (
    count_fields,
    has_content,
    parse_header,
    split_fields,
)
from orderloom.functions.fields import null_if_missing
from orderloom.operators.frames import with_pushdown_barrier, union_all
from orderloom.operators.joins import lookup_join
from orderloom.schemas import LINE_FIELDS
from orderloom.scratch import materialize, create_scratch_folder
from orderloom.sources.landing import RawZone

# Sort key for records across files.
RECORD_POSITION = ("file_name", "record_no")

log = logging.getLogger(__name__)


class OrderFiles(NamedTuple):
    """The ``records`` of the accepted files, with every file's validation result in ``checks``."""

    records: DataFrame
    checks: DataFrame
    files_refused: int


def validate_files(lines: DataFrame) -> DataFrame:
    """Return one validation result per file, given rows of ``file_name``, ``line_no`` and ``line_text``.

    A file is accepted if its header has all required fields and no record has more fields than the header.
    """
    return _build_file_checks(_count_lines_by_field_count(lines)).drop("places")


def read_order_files(zone: RawZone, files: DataFrame | None = None) -> OrderFiles:
    """Read all landed files, or the given subset of ``zone.files()``, into one raw table.

    Each record includes its ``file_name`` and ``record_no``. Values are unquoted but otherwise unchanged;
    missing values are null. Rejected files produce no rows. An empty file is rejected because it has no header.
    """
    lines = zone.filled_lines(files)
    all_files = (zone.files() if files is None else files).selectExpr(
        "file_name", "0 AS width"
    )
    results = materialize(
        _build_file_checks(union_all([_count_lines_by_field_count(lines), all_files])),
        "verdicts",
    )
    checks = results.drop("places")
    rejected_count = checks.filter("NOT accepted").count()
    if rejected_count:
        log.warning(
            "%d files in %s lack columns or have long records, and are left out.",
            rejected_count,
            zone.root,
        )
    layouts = results.filter("accepted").select("file_name", "places")
    return OrderFiles(
        _records(lookup_join(lines, layouts, "file_name")), checks, rejected_count
    )


def read_sales_tsv(spark: SparkSession, source: str | DataFrame) -> OrderFiles:
    """Read source files for one-off use through a temporary raw zone that is deleted on application exit."""
    zone = RawZone(spark, create_scratch_folder(spark, "raw"))
    zone.land(source)
    return read_order_files(zone)


def _count_lines_by_field_count(lines: DataFrame) -> DataFrame:
    """Return the line count and first line for each file and field count (0 for blank lines)."""
    text = F.col("line_text")
    field_count = F.when(has_content(text), count_fields(text)).otherwise(0)
    return lines.groupBy("file_name", field_count.alias("width")).agg(
        F.expr("count(*) AS lines"),
        F.expr("min(struct(line_no, line_text)) AS first_line"),
    )


def _build_file_checks(line_counts: DataFrame) -> DataFrame:
    """Build each file's validation result. ``places`` holds the header index of each required field."""
    file_stats = (
        line_counts.groupBy("file_name")
        .agg(
            F.expr("min(struct(first_line, width)) FILTER (WHERE width > 0) AS header"),
            F.expr(
                "collect_list(struct(width, lines)) FILTER (WHERE width > 0) AS widths"
            ),
        )
        .withColumn(
            "names",
            F.coalesce(parse_header(F.col("header.first_line.line_text")), F.array()),
        )
    )

    def count_records_sql(condition: str) -> str:
        without_header = "w.lines - IF(w.width = header.width, 1, 0)"
        return (
            f"aggregate(widths, 0L, (n, w) -> n + IF({condition}, {without_header}, 0))"
        )

    return file_stats.selectExpr(
        "file_name",
        "size(names) AS header_fields",
        f"array_join(array_except(array{LINE_FIELDS}, names), ',') AS missing_columns",
        f"{count_records_sql('true')} AS records",
        f"{count_records_sql('w.width < size(names)')} AS short_records",
        f"{count_records_sql('w.width > size(names)')} AS long_records",
        f"transform(array{LINE_FIELDS}, name -> CAST(array_position(names, name) - 1 AS int)) AS places",
    ).withColumn("accepted", F.expr("missing_columns = '' AND long_records = 0"))


def _records(lines: DataFrame) -> DataFrame:
    # The header is record 0.
    parsed = (
        lines.withColumnRenamed("line_no", "record_no")
        .filter("record_no > 0")
        .select(
            *RECORD_POSITION, "places", split_fields(F.col("line_text")).alias("fields")
        )
        .selectExpr(
            *RECORD_POSITION,
            *(
                f"get(fields, places[{i}]) AS {name}"
                for i, name in enumerate(LINE_FIELDS)
            ),
        )
    )
    # Codegen emits a separate method for an operator that consumes all columns. Without the barriers, the single
    # generated method would be too large to JIT-compile and would be interpreted for every record.
    records = with_pushdown_barrier(parsed, *parsed.columns).withColumns(
        {name: null_if_missing(name) for name in LINE_FIELDS}
    )
    return with_pushdown_barrier(records, *records.columns)
