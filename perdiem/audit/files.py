"""Source file validation, run on the line archive.

The checks apply the ingestion rules line by line, so files never need to be reassembled.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from perdiem.functions.delimited import ENCODING, field_count, fields, is_blank
from perdiem.functions.names import file_year, safe_name_of
from perdiem.schema import ENTITIES, SOURCE_YEAR
from perdiem.sources.line_archive import FILE_PATH, LINE_BYTES, LINE_NO


def _target_table() -> Column:
    path = F.col(FILE_PATH)
    return F.coalesce(
        *(
            F.when(
                path.rlike(rf"^[^/]+/[^/]*{re.escape(entity.file_suffix)}\z"),
                entity.table,
            )
            for entity in ENTITIES
        )
    )


def _decode_line() -> Column:
    return F.decode(LINE_BYTES, ENCODING)


def map_headers_to_columns(lines: DataFrame) -> DataFrame:
    """Map headers to column names for each file with a target table, flagging name collisions."""
    matching_names = F.filter("names", lambda name: name == F.col("column_name"))
    return (
        lines.filter(
            (F.col(LINE_NO) == 1)
            & _target_table().isNotNull()
            & ~is_blank(_decode_line())
        )
        .select(FILE_PATH, fields(_decode_line()).alias("headers"))
        .withColumn("names", F.transform("headers", safe_name_of))
        .select("*", F.posexplode_outer("names").alias("index", "column_name"))
        .select(
            FILE_PATH,
            (F.col("index") + 1).alias("position"),
            F.get("headers", "index").alias("header"),
            "column_name",
            (F.size(matching_names) > 1).alias("clashes"),
        )
    )


def get_file_statuses(lines: DataFrame) -> DataFrame:
    """Classify each file as ignored, rejected or loaded, and count its malformed lines.

    Lines are pre-aggregated by field count, which leaves only a few rows per file to compare with
    its header.
    """
    is_header = F.col(LINE_NO) == 1
    num_fields = F.when(
        ~is_header & ~is_blank(_decode_line()), field_count(_decode_line())
    ).alias("width")
    files = (
        lines.groupBy(
            FILE_PATH, F.when(is_header, _decode_line()).alias("header"), num_fields
        )
        .count()
        .groupBy(FILE_PATH)
        .agg(
            F.transform(fields(F.max("header")), safe_name_of).alias("names"),
            F.collect_list(F.struct("width", "count")).alias("widths"),
        )
        .withColumn("table_name", _target_table())
    )

    expected_fields = F.size("names")
    has_valid_header = (
        F.size(F.array_except("names", F.array(F.lit("")))) == expected_fields
    )
    status = (
        F.when(F.col("table_name").isNull(), "ignored")
        .when(F.col("names").isNotNull() & has_valid_header, "loaded")
        .otherwise("rejected")
    )

    def count_lines(min_fields: Column | int, max_fields: Column | int) -> Column:
        def add_bucket(acc: Column, bucket: Column) -> Column:
            return acc + F.when(
                bucket["width"].between(min_fields, max_fields), bucket["count"]
            ).otherwise(0)

        line_count = F.aggregate("widths", F.lit(0).cast("long"), add_bucket)
        return F.when(F.col("status") == "loaded", line_count)

    max_int = 2**31 - 1
    return files.withColumn("status", status).select(
        FILE_PATH,
        "table_name",
        "status",
        file_year(F.col(FILE_PATH)).alias(SOURCE_YEAR),
        count_lines(1, max_int).alias("row_count"),
        count_lines(1, expected_fields - 1).alias("short_rows"),
        count_lines(expected_fields + 1, max_int).alias("long_rows"),
    )
