"""Read CSV extracts losslessly and write CSV reports."""

import csv
import re
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_join,
    array_sort,
    coalesce,
    col,
    collect_list,
    collect_set,
    expr,
    from_csv,
    inline,
    lit,
    min_by,
    monotonically_increasing_id,
    octet_length,
    raise_error,
    replace,
    struct,
    substring_index,
    when,
)
from pyspark.sql.types import StringType, StructField, StructType

from tillroll.operators.frames import union_all
from tillroll.operators.ordered import RunningSum, with_window_measures
from tillroll.sources import files
from tillroll.sources.tables import materialize

Header = tuple[str, ...]

# RFC 4180: quotes are escaped by doubling, backslashes are literal, and whitespace is preserved.
CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

MALFORMED = "_malformed"
SINGLE_TASK_BYTES_SETTING = "spark.tillroll.csvBytesInOneTask"
MAX_SINGLE_TASK_BYTES = 256 * 2**20
_FAILFAST_OPTIONS = {"mode": "FAILFAST", "unescapedQuoteHandling": "RAISE_ERROR"}
_PERMISSIVE_OPTIONS = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": MALFORMED}

# Matches a well-formed CSV line, which may begin or end inside a quoted field.
_QUOTED_FIELD_PATTERN = '(?:[^"]++|"")*+(?:"|$)'
_VALID_LINE_PATTERN = f'^(?:"?{_QUOTED_FIELD_PATTERN}|[^",]*+)(?:,(?:"{_QUOTED_FIELD_PATTERN}|[^",]*+))*+$'


@dataclass(frozen=True)
class CsvFile:
    """Metadata for a CSV file, which is read from ``path`` and appears as ``uri`` in ``_source_file``.

    A file is ``splittable`` if every line is one record. It ``needs_stitching`` if it has quoted line breaks and
    is either too large for one task or uses CRLF line endings.
    """

    path: str
    uri: str
    header: Header = ()
    splittable: bool = False
    unparsable: bool = False
    needs_stitching: bool = False


def inspect_csv_files(spark: SparkSession, paths: Sequence[str]) -> list[CsvFile]:
    """Scan all files in parallel to extract their headers and check their quoting. An empty file has no columns."""
    if not paths:
        return []
    line = col("line")
    split_start = col("_metadata.file_block_start")
    # In single-line mode, a stray carriage return would end a record and a whitespace-only line would be dropped.
    multiline = (
        (_quote_parity() == 1)
        | line.contains("\r")
        | ((F.ascii(line) <= 32) & line.rlike(r"^[\x00-\x20]+$"))
    )
    # Spark's multiLine reader converts a quoted CRLF to LF in files whose records end with CRLF.
    max_task_bytes = int(
        spark.conf.get(SINGLE_TASK_BYTES_SETTING, str(MAX_SINGLE_TASK_BYTES))
    )
    line_flags = {
        "is_odd": multiline,
        "is_broken": line.contains('"') & ~line.rlike(_VALID_LINE_PATTERN),
        "is_awkward": (split_start >= max_task_bytes) | col("value").endswith("\r"),
    }
    lines_df = _read_lines(spark, paths).withColumn("line", _strip_trailing_cr())
    # ``collect_set`` lets Spark use hash aggregation. With ``bool_or`` it would sort every line first.
    file_flags = (array_contains(collect_set(flag), True) for flag in line_flags)
    summary_df = (
        lines_df.withColumns(
            {
                "place": when(split_start == 0, monotonically_increasing_id()),
                **line_flags,
            }
        )
        .groupBy("_metadata.file_path")
        .agg(min_by(substring_index(line, "\r", 1), "place"), *file_flags)
    )
    files_by_path = {_strip_uri_scheme(path): CsvFile(path, path) for path in paths}
    for (
        uri,
        header_line,
        multiline,
        has_invalid_quoting,
        is_large_or_crlf,
    ) in summary_df.collect():
        path, header = _strip_uri_scheme(unquote(uri)), _parse_header(header_line)
        has_ambiguous_columns = len(
            {column.lower() for column in header} - {MALFORMED}
        ) < len(header)
        read_flags = (
            not multiline,
            has_invalid_quoting or has_ambiguous_columns,
            multiline and is_large_or_crlf,
        )
        files_by_path[path] = CsvFile(
            files_by_path[path].path, uri, header, *read_flags
        )
    return list(files_by_path.values())


def read_by_name(
    spark: SparkSession,
    csv_files: Sequence[CsvFile],
    at_least: Sequence[str] = (),
    permissive: bool = False,
) -> DataFrame:
    """Read files as string columns plus ``_source_file`` and union them by name, filling missing columns with null.

    Large files are split across tasks unless their compression is not splittable. A malformed record fails the job
    unless ``permissive`` is set, in which case its raw text goes in the ``_malformed`` column.
    """
    paths_by_layout = defaultdict(
        list, {(tuple(at_least), True, False): []} if at_least else {}
    )
    for file in csv_files:
        paths_by_layout[file.header, file.splittable, file.needs_stitching].append(
            file.path
        )
    options = CSV_OPTIONS | (_PERMISSIVE_OPTIONS if permissive else _FAILFAST_OPTIONS)

    def read_files(
        header: Header, splittable: bool, needs_stitching: bool, paths: list[str]
    ) -> DataFrame:
        schema = StructType(
            [
                StructField(name, StringType())
                for name in (*header, *[MALFORMED] * permissive)
            ]
        )
        if needs_stitching:
            fields = from_csv(
                "value",
                schema.toDDL(),
                {name: str(value) for name, value in options.items()},
            )
            return _read_multiline_records(spark, paths).select(
                inline(array(fields)), "_source_file"
            )
        df = (
            spark.read.schema(schema)
            .options(**options)
            .csv(paths, multiLine=not splittable)
        )
        return df.withColumn("_source_file", col("_metadata.file_path"))

    return union_all(
        read_files(*layout, paths) for layout, paths in paths_by_layout.items()
    )


def _read_multiline_records(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Read each record after the header into a single ``value``.

    Lines with an odd number of quotes alternately start and end a multiline record.
    """
    lines_df = _read_lines(spark, paths).select(
        col("_metadata.file_path").alias("_source_file"),
        struct(
            "_metadata.file_block_start", monotonically_increasing_id().alias("line")
        ).alias("place"),
        "value",
        _quote_parity().alias("odd"),
        lit(1).alias("one"),
    )
    running_counts = {"odd_so_far": RunningSum("odd"), "line_no": RunningSum("one")}
    numbered_df = with_window_measures(
        materialize(lines_df), ["_source_file"], ["place"], running_counts
    )
    line_ending_check = when(
        col("value").rlike("\r."), raise_error("Records must end with a line feed")
    )
    body_df = numbered_df.filter(
        when(col("line_no") > 1, True).otherwise(line_ending_check)
    )
    is_single_line = expr("odd = 0 AND odd_so_far % 2 = 0")
    multiline_df = (
        body_df.filter(~is_single_line)
        .groupBy("_source_file", expr("(odd_so_far + 1) div 2"))
        .agg(
            array_join(
                array_sort(collect_list(struct("place", "value")))["value"], "\n"
            ).alias("value")
        )
    )
    records_df = union_all(
        df.select("value", "_source_file")
        for df in (body_df.filter(is_single_line), multiline_df)
    )
    return records_df.withColumn("value", _strip_trailing_cr()).filter("value <> ''")


def _read_lines(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    return spark.read.text(list(paths), lineSep="\n")


def _strip_trailing_cr() -> Column:
    return expr("if(endswith(value, '\\r'), left(value, length(value) - 1), value)")


def _quote_parity() -> Column:
    return (octet_length("value") - octet_length(replace("value", lit('"')))) % 2


def _strip_uri_scheme(uri: str) -> str:
    return re.sub(r"^(\w+:)?/+", "/", uri)


def _parse_header(line: str | None) -> Header:
    return tuple(next(csv.reader([(line or "").removeprefix("\N{BYTE ORDER MARK}")])))


def write_report(
    df: DataFrame, order_by: Sequence[Column], folder: str, name: str
) -> str:
    """Write a report to a single sorted file, ``<name>.csv``, atomically replacing any previous version.

    One task writes the file, so use this only for aggregates whose size doesn't grow with the number of bookings.
    """
    spark = df.sparkSession
    target_path = f"{folder}/{name}.csv"
    with files.temporary_folder(spark, folder) as temp_dir:
        df.repartition(1).sortWithinPartitions(*order_by).write.options(
            **CSV_OPTIONS
        ).csv(f"{temp_dir}/report")
        [part_file] = files.list_data_files(spark, f"{temp_dir}/report")
        files.atomic_move(spark, part_file, target_path, replace=True)
    return target_path


def read_report(spark: SparkSession, path: str) -> DataFrame:
    """Read a report file, returning each record's 1-based ``position`` and its ``fields`` as an array of strings."""
    header = _parse_header(files.read_first_line(spark, path))
    return read_by_name(spark, [CsvFile(path, path, header)]).select(
        (monotonically_increasing_id() + 1).cast("int").alias("position"),
        array(*(coalesce(name, lit("")) for name in header)).alias("fields"),
    )
