"""Ingest bars from CSV snapshots that have varying column layouts and may contain malformed lines.

Spark's CSV reader maps columns by position and does not report the line numbers of rejected records, so snapshots are
read as numbered text lines and mapped using each file's own header. Lines are split on every comma; quoting is not
supported.
"""

import posixpath
import re
from itertools import count, takewhile

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from daybreak.functions.parsing import parse_count, parse_instant, parse_number
from daybreak.functions.values import make_struct
from daybreak.operators.bars import (
    BAR_COLUMNS,
    BAR_KEY,
    BAR_VALUE_COLUMNS,
    nullify_invalid_values,
    get_latest_versions,
)
from daybreak.operators.features import MODEL_INPUT_COLUMNS
from daybreak.operators.partitioning import salted_join
from daybreak.operators.series import before
from daybreak.sources.storage import glob_paths, materialize

LINE_REJECTION_REASONS = ("bad_width", "bad_symbol", "bad_timestamp")
FILE_REJECTION_REASON = "missing_columns"
# Matches the scheme and authority of a URI, which Hadoop and Spark format differently.
URI_PREFIX_PATTERN = "^[^:/]+:(//[^/]*)?"


def read_lines(spark: SparkSession, directory: str) -> DataFrame:
    """Read the lines of all `*.csv` files under a directory as `file_name`, `line_no` and `line_text`.

    The extension is case-insensitive, and file names are relative to the directory. `skipped_files` lists the files
    that yield no lines.

    A large file is read in multiple splits. Lines are numbered within each split and offset by the cumulative line
    count of the preceding splits, which avoids shuffling a whole file into one task.
    """
    raw_df = spark.read.text(
        directory, pathGlobFilter="*.[cC][sS][vV]", recursiveFileLookup=True
    )
    # Spark URL-encodes the path but leaves "+" unescaped, so escape it or it would be decoded as a space.
    path = F.url_decode(
        F.replace(
            F.regexp_replace("_metadata.file_path", URI_PREFIX_PATTERN, ""),
            F.lit("+"),
            F.lit("%2B"),
        )
    )
    indexed_df = raw_df.select(
        F.substr(path, F.lit(len(_resolve_base_path(spark, directory)) + 1)).alias(
            "file_name"
        ),
        F.col("_metadata.file_block_start").alias("split_start"),
        F.monotonically_increasing_id().alias("counter"),
        F.col("value").alias("line_text"),
    )
    lines = materialize(indexed_df, "csv-lines")
    splits = lines.groupBy("file_name", "split_start").agg(
        F.min("counter").alias("first"), F.count("*").alias("n")
    )
    preceding_count = F.sum("n").over(
        before(Window.partitionBy("file_name").orderBy("split_start"))
    )
    offset = F.coalesce(preceding_count, F.lit(0)) + 1 - F.col("first")
    joined_df = lines.join(
        splits.withColumn("shift", offset), ["file_name", "split_start"]
    )
    return joined_df.select(
        "file_name", (F.col("counter") + F.col("shift")).alias("line_no"), "line_text"
    )


def skipped_files(spark: SparkSession, directory: str, lines: DataFrame) -> DataFrame:
    """List the files with no rows in `lines`, with a `reason` of 'hidden' (ignored by Spark), 'not_csv' or 'empty'."""
    levels = takewhile(
        bool, (glob_paths(spark, directory + "/*" * depth) for depth in count(1))
    )
    prefix_len = len(_resolve_base_path(spark, directory))
    names = {
        re.sub(URI_PREFIX_PATTERN, "", path)[prefix_len:]
        for level in levels
        for path in level
    }
    files = [
        name
        for name in names - set(map(posixpath.dirname, names))
        if posixpath.basename(name) != "_SUCCESS"
    ]
    name = F.col("file_name")
    reason = (
        F.when(name.rlike("(^|/)[_.]"), "hidden")
        .when(name.ilike("%.csv"), "empty")
        .otherwise("not_csv")
    )
    files_df = spark.createDataFrame(
        pa.table({"file_name": pa.array(files, pa.string())})
    )
    return files_df.join(
        lines.select("file_name").distinct(), "file_name", "left_anti"
    ).withColumn("reason", reason)


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse each non-empty data line into a cleaned bar. Rejected lines include a `reason` and their raw text.

    The header of a rejected file is also returned as a rejected line.
    """
    is_rejected_header = (F.col("line_no") == 1) & (F.size(_missing_columns()) > 0)
    rejected_text = F.when(F.col("reason").isNotNull(), F.col("line_text")).alias(
        "line_text"
    )
    parsed_df = _validate_lines(lines).filter(_is_data_line() | is_rejected_header)
    return parsed_df.select(
        "file_name", "line_no", "reason", rejected_text, *BAR_COLUMNS
    )


def deduplicate_valid_bars(parsed_df: DataFrame) -> DataFrame:
    """Return the latest valid bar per symbol and timestamp, ordered by file name (download order), then line number."""
    valid_df = parsed_df.filter(F.col("reason").isNull()).select(
        "file_name", "line_no", *BAR_COLUMNS
    )
    return get_latest_versions(valid_df, ("file_name", "line_no")).select(*BAR_COLUMNS)


def rejected_lines(parsed_df: DataFrame) -> DataFrame:
    """Return the rejected lines, including those from rejected files."""
    return parsed_df.filter(F.col("reason").isNotNull()).select(
        "file_name", "line_no", "reason", "line_text"
    )


def validate_files(lines: DataFrame) -> DataFrame:
    """Report each file's missing required columns and its counts of rejected, superseded and kept lines.

    Lines are parsed only once. Accepted lines are counted per file and bar key, all others per file and status.
    """
    file_columns = ["file_name", "missing_columns"]
    status = F.col("verdict")
    validated_df = _validate_lines(lines).withColumns(
        {
            "missing_columns": _missing_columns(),
            "verdict": F.when(_is_data_line(), F.coalesce("reason", F.lit("accepted"))),
        }
    )
    is_accepted = status == "accepted"
    # Key lines without a bar by their file name to avoid skew on a single null key.
    bar_key = F.when(is_accepted, F.struct(*BAR_KEY)).otherwise(
        make_struct(symbol=F.col("file_name"), timestamp=None)
    )
    counts_df = validated_df.groupBy(
        *file_columns, status, bar_key.alias("bar")
    ).count()
    is_latest = is_accepted & (
        F.col("file_name") == F.max("file_name").over(Window.partitionBy("bar"))
    )

    def count_lines_if(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("count")).otherwise(0))

    return (
        counts_df.withColumn("wins", is_latest)
        .groupBy(*file_columns)
        .agg(
            count_lines_if(status.isNotNull()).alias("n_lines"),
            *(
                count_lines_if(status == reason).alias(f"n_{reason}")
                for reason in LINE_REJECTION_REASONS
            ),
            (count_lines_if(is_accepted) - F.count_if("wins")).alias("n_superseded"),
            F.count_if("wins").alias("n_kept"),
        )
    )


def _resolve_base_path(spark: SparkSession, directory: str) -> str:
    """Return the base path for relative file names, with a trailing slash. Accepts a directory, glob or single file."""
    matched_paths = glob_paths(spark, f"{directory}/*") or glob_paths(spark, directory)
    parent_dirs = {
        posixpath.dirname(re.sub(URI_PREFIX_PATTERN, "", path))
        for path in matched_paths
    }
    return posixpath.join(posixpath.commonpath(list(parent_dirs)), "")


def _validate_lines(lines: DataFrame) -> DataFrame:
    """Add the file's header layout, the cleaned bar values and any rejection `reason` to each line."""

    def get_field(name: str) -> Column:
        return F.trim(F.get("fields", F.col(f"{name}_index")))

    is_rejected_file = F.size(_missing_columns()) > 0
    raw_fields_df = (
        salted_join(lines, _parse_headers(lines), "file_name", "line_no", "left")
        .withColumn("fields", F.split("line_text", ","))
        .withColumns({name: get_field(name) for name in BAR_COLUMNS})
    )
    parsers = {
        **dict.fromkeys(BAR_VALUE_COLUMNS, parse_number),
        "trade_count": parse_count,
        "timestamp": parse_instant,
    }
    typed_df = nullify_invalid_values(
        raw_fields_df.withColumns(
            {name: parse(F.col(name)) for name, parse in parsers.items()}
        )
    )
    reason = (
        F.when(is_rejected_file, FILE_REJECTION_REASON)
        .when(F.size("fields") != F.col("width"), "bad_width")
        .when(F.col("symbol") == "", "bad_symbol")
        .when(F.col("timestamp").isNull(), "bad_timestamp")
    )
    return typed_df.withColumn("reason", reason)


def _is_data_line() -> Column:
    return (F.col("line_no") != 1) & (F.col("line_text") != "")


def _parse_headers(lines: DataFrame) -> DataFrame:
    """Parse each header into its field count, missing required columns and bar column indexes (-1 if absent)."""
    headers = lines.filter((F.col("line_no") == 1) & F.col("line_text").isNotNull())
    names_df = headers.withColumn(
        "names", F.transform(F.split("line_text", ","), lambda name: F.trim(name))
    )
    return names_df.select(
        "file_name",
        F.size("names").alias("width"),
        F.array_except(F.lit(list(MODEL_INPUT_COLUMNS)), "names").alias("lacking"),
        *(
            (F.array_position("names", name) - 1).cast("int").alias(f"{name}_index")
            for name in BAR_COLUMNS
        ),
    )


def _missing_columns() -> Column:
    """Return the required columns missing from the file, or all of them if it has no header."""
    return F.coalesce("lacking", F.lit(list(MODEL_INPUT_COLUMNS)))
