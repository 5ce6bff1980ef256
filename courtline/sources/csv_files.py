"""Read folders of CSV files with differing headers.

A single Spark scan over many CSV files aligns columns by position. This module first finds each
file's header in a distributed pass, then scans each layout separately and unions the results by name.
The first pass also detects files with multiline fields, the only ones that Spark cannot split.
"""

from __future__ import annotations

import csv
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from courtline.functions.text import empty_to_null, trimmed
from courtline.operators.relational import create_small_dataframe, union_by_name
from courtline.operators.timeline import number_rows
from courtline.schemas import MissingColumnsError, make_string_struct
from courtline.storage.filesystem import escape_glob
from courtline.storage.scratch import materialize

_BYTE_ORDER_MARK = "\ufeff"
_FILE_ORDER = ["_path", "_offset", "_position"]
# Row number columns that are generated when missing from the files, mapped to their partition keys.
_ROW_NUMBER_PARTITIONS = {"row_id": [], "line_no": ["_path"]}


@dataclass(frozen=True)
class CsvLayout:
    """A group of CSV files with the same header, line separator and multiline setting."""

    header: tuple[str, ...]
    line_end: str
    breaks_in_cells: bool
    paths: tuple[str, ...]

    def require(self, *columns: str) -> None:
        """Raise ``MissingColumnsError`` if the header lacks any of ``columns``."""
        missing = [name for name in columns if name not in self.header]
        if missing:
            raise MissingColumnsError(
                f"{self.paths[0]} lacks the required columns {missing}"
            )


def find_layouts(
    spark: SparkSession,
    folders: Sequence[str],
    pattern: str,
    aliases: Mapping[str, str],
    *,
    recursive: bool = True,
    wanted: Column | None = None,
) -> list[CsvLayout]:
    """Group the files matching ``pattern`` by layout, applying ``aliases`` to the column names.

    ``wanted`` is an additional predicate on ``_metadata``; files that fail it are never opened. The
    result holds one path per file, as does Spark's own file listing.
    """
    lines_df = spark.read.text(
        list(folders),
        lineSep="\n",
        pathGlobFilter=pattern,
        recursiveFileLookup=recursive,
    )
    if wanted is not None:
        lines_df = lines_df.filter(wanted)
    paths_by_layout = defaultdict(list)
    for path, header, is_multiline in _describe_files(lines_df).toLocalIterator():
        paths_by_layout[header.removeprefix(_BYTE_ORDER_MARK), is_multiline].append(
            unquote(path)
        )
    return [
        CsvLayout(
            header=tuple(
                aliases.get(name, name) for name in next(csv.reader([header]))
            ),
            line_end="\r\n" if header.endswith("\r") else "\n",
            breaks_in_cells=is_multiline,
            paths=tuple(sorted(paths)),
        )
        for (header, is_multiline), paths in sorted(paths_by_layout.items())
    ]


def read_layouts(
    spark: SparkSession, layouts: Sequence[CsvLayout], schema: StructType
) -> DataFrame:
    """Read the files into one DataFrame with ``schema``; empty fields and missing columns are null.

    These columns are generated if they are in the schema but not in a file: ``file_name`` (source file
    name), ``line_no`` (row number within the file) and ``row_id`` (global row number in path order).
    """
    if not layouts:
        return create_small_dataframe(spark, [], schema)
    df = union_by_name(_read_layout(spark, layout, schema) for layout in layouts)
    for column, partition_keys in _ROW_NUMBER_PARTITIONS.items():
        if column in schema.names and not all(
            column in layout.header for layout in layouts
        ):
            numbered_df = number_rows(
                materialize(df), _FILE_ORDER, "_number", partition_keys
            )
            # Source row numbers can only be preserved if they need not be unique across files.
            df = numbered_df.withColumn(
                column,
                F.coalesce(column, "_number") if partition_keys else F.col("_number"),
            )
    return df.select(*(F.col(field.name).cast(field.dataType) for field in schema))


def _describe_files(lines_df: DataFrame) -> DataFrame:
    """Return each non-blank file's path, first non-blank line, and whether it has multiline quoted fields."""
    line = F.col("value")
    quote_count = F.octet_length(line) - F.octet_length(F.replace(line, F.lit('"')))
    is_first_block = F.col("_metadata.file_block_start") == 0
    flags_df = lines_df.filter(~trimmed(line).isin("", _BYTE_ORDER_MARK)).select(
        "_metadata.file_path",
        F.when(is_first_block, line).alias("line"),
        F.when(is_first_block, F.monotonically_increasing_id()).alias("place"),
        (quote_count % 2 == 1).alias("open_quote"),
    )
    return flags_df.groupBy("file_path").agg(
        F.coalesce(F.min_by("line", "place"), F.lit("")), F.bool_or("open_quote")
    )


def _read_layout(
    spark: SparkSession, layout: CsvLayout, schema: StructType
) -> DataFrame:
    raw_df = spark.read.csv(
        [escape_glob(path) for path in layout.paths],
        schema=make_string_struct(
            *(f"_c{index}" for index in range(len(layout.header)))
        ),
        header=True,
        escape='"',
        multiLine=layout.breaks_in_cells,
        lineSep=layout.line_end,
    )
    # The metadata file name is URI-encoded, so a plus sign is literal and must not decode to a space.
    file_name = F.url_decode(F.replace("_metadata.file_name", F.lit("+"), F.lit("%2B")))

    def resolve_column(name: str) -> Column:
        if name in layout.header:
            return empty_to_null(f"_c{layout.header.index(name)}")
        return file_name if name == "file_name" else F.lit(None)

    return raw_df.select(
        *(
            resolve_column(field.name).try_cast(field.dataType).alias(field.name)
            for field in schema
        ),
        F.col("_metadata.file_path").alias("_path"),
        F.col("_metadata.file_block_start").alias("_offset"),
        F.monotonically_increasing_id().alias("_position"),
    )
