"""Assign IDs and line numbers to the lines of text files."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanloom.operators.ordering import BLOCK_COL, number_rows_across_blocks
from loanloom.schemas import LINE_ID_COL

FILE_PATH = "file_path"


def with_file_metadata(text_df: DataFrame) -> DataFrame:
    """Return the output of Spark's text reader as ``line_text``, with each line's source file and split metadata."""
    file_split = F.expr(
        "struct(unix_micros(_metadata.file_modification_time) AS modified,"
        " _metadata.file_path AS path, _metadata.file_block_start AS offset)"
    )
    return text_df.select(
        F.col("value").alias("line_text"),
        F.col("_metadata.file_path").alias(FILE_PATH),
        F.col("_metadata.file_name").alias("file_name"),
        F.col("_metadata.file_modification_time").alias("modified_at"),
        file_split.alias(BLOCK_COL),
    )


def assign_line_numbers(lines_df: DataFrame) -> DataFrame:
    """Number the output of ``with_file_metadata`` in line order, oldest file first.

    ``line_id`` is 0-based across all files; ``line_no`` is 1-based within each file.
    """
    numbered_df = number_rows_across_blocks(
        lines_df, {LINE_ID_COL: [], "line_no": [f"{BLOCK_COL}.path"]}
    )
    return numbered_df.withColumn("line_no", F.col("line_no") + 1)
