"""Reading delivered CSV feeds, line by line.

The first line of every file is its header and each other line one row, blank
ones included.  A comma separates fields where an even number of double quotes
stands before it.  Every field is a string (no type inference): an empty field
- quoted or not - is NULL, blanks inside values are kept, a short line is
padded with NULLs and fields beyond the header's width are dropped.  Header
names that repeat (compared without regard to case) get their 0-based position
appended, and an empty header name becomes ``_c<position>``, which is how
Spark's CSV reader names them.

Spark's own CSV reader skips blank lines, so it only reads the header here.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def line_fields(line: Column) -> Column:
    """The fields of a CSV line as an array, as written, quotes included."""
    # Every second part lies inside quotes.  A line holds no line break, so that can mark the other commas.
    parts = F.transform(F.split(line, '"', -1), lambda part, i: F.when(i % 2 == 0, F.replace(part, F.lit(","), F.lit("\n"))).otherwise(part))
    return F.split(F.array_join(parts, '"'), "\n", -1)


def field_value(field: Column) -> Column:
    """What a field says: a quoted one loses its quotes, a doubled quote in it is one, empty is NULL."""
    inner = F.replace(F.substring(field, F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"'))
    quoted = field.startswith('"') & field.endswith('"') & (F.length(field) > 1)
    return F.nullif(F.when(quoted, inner).otherwise(field), F.lit(""))


def named_fields(lines: DataFrame, names: list[str], line_col: str = "line") -> DataFrame:
    """One string column for each of ``names``, taken by position from the line."""
    fields = lines.select(line_fields(F.col(line_col)).alias("_fields"))
    return fields.select(*(field_value(F.get("_fields", F.lit(i))).alias(name) for i, name in enumerate(names)))


def _without_headers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Drop the line at the very start of each file; a task reads each piece of a file in one go."""
    last = None
    for batch in batches:
        if not len(batch):
            continue
        piece = np.column_stack([batch.column(c).to_numpy() for c in ("file", "start")])
        first = np.append(last is None or (piece[0] != last).any(), (piece[1:] != piece[:-1]).any(axis=1))
        last = piece[-1]
        yield batch.filter(pa.array(~first | (piece[:, 1] != 0))).select(["line"])


def read_data_lines(spark: SparkSession, path) -> DataFrame:
    """``line``: every line of the files under ``path`` but the first of each."""
    where = F.xxhash64("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("start")
    return spark.read.text(path).select(*where, F.col("value").alias("line")).mapInArrow(_without_headers, "line string")


def read_csv_feed(
    spark: SparkSession, path, width: int | None = None, names: list[str] | None = None
) -> DataFrame:
    """Read every CSV file under ``path`` as string columns named by the header.

    With ``width`` set, only the first ``width`` header columns are kept and
    fields are taken by position in every file, so a file whose header has
    extra trailing columns still lands in the same table.  With ``names`` set,
    fields take these names by position, whatever the headers say.
    """
    # The escape makes a doubled quote in a name stand for one.
    names = names or spark.read.option("header", True).option("escape", '"').csv(path).columns
    if width is not None:
        if len(names) < width:
            raise ValueError(
                f"feed header has {len(names)} columns, expected at least {width}: {names}"
            )
        names = names[:width]
    return named_fields(read_data_lines(spark, path), names)
