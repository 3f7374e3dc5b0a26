"""Read source files as numbered lines, so that they can be validated before parsing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    monotonically_increasing_id,
    replace,
    substr,
    url_decode,
)

from cartable.operators.joins import lookup_join
from cartable.sources.folders import Folder
from cartable.sources.scratch import materialise


def read_lines(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read every line under `input_dir` as `file_name` (relative path), `line_no` (1-based) and `line_text`.

    Large files are read in parallel blocks. A line's number is its position in its block plus the line
    counts of the preceding blocks, so no file has to pass through a single task.
    """
    root = Folder(spark, input_dir).path
    # File paths are percent-encoded, but plus signs are literal and must not be decoded as spaces.
    path = url_decode(replace("_metadata.file_path", lit("+"), lit("%2B")))
    lines_df = materialise(
        spark.read.text(root, recursiveFileLookup=True).select(
            substr(path, lit(len(root.rstrip("/")) + 2)).alias("file_name"),
            col("_metadata.file_block_start").alias("block"),
            monotonically_increasing_id().alias("serial"),
            col("value").alias("line_text"),
        )
    )
    blocks_df = lines_df.groupBy("file_name", "block").agg(
        count("*").alias("lines"), F.max("serial").alias("last")
    )
    cumulative_lines = F.sum("lines").over(
        Window.partitionBy("file_name").orderBy("block")
    )
    offsets_df = blocks_df.select(
        "file_name", "block", (cumulative_lines - col("last")).alias("shift")
    )
    return lookup_join(lines_df, offsets_df, ["file_name", "block"]).select(
        "file_name", (col("serial") + col("shift")).alias("line_no"), "line_text"
    )
