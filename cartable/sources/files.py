"""Source file readers that enforce a declared schema. Any malformed file fails the load."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, coalesce, col, concat, inline, lit, raise_error
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from cartable.functions.text import strip_byte_order_mark
from cartable.operators.conform import project_as
from cartable.operators.documents import with_parsed_json
from cartable.sources.datasets import Dataset


class HeaderError(ValueError):
    """Raised when a declared column is missing or duplicated in a source header."""


@dataclass(frozen=True)
class DelimitedFiles:
    """Delimited UTF-8 files with a header row and double-quote quoting. Empty fields load as null.

    Set `multi_line` when quoted values may contain line breaks; Spark then reads each file in one task.
    Set `infer_types` to infer the schema in an extra pass, at the risk of turning `075` into 75.
    """

    path: str
    separator: str = ";"
    multi_line: bool = False
    infer_types: bool = False

    def read(self, spark: SparkSession, dataset: Dataset) -> DataFrame:
        """Read the declared columns by header name, followed by any extra columns under their original headers.

        The first file determines the column order. Every other file is validated against it on read.
        """
        reader = spark.read.options(**self._options())
        schema = reader.csv(self.path, inferSchema=self.infer_types).schema
        missing = [header for header in dataset.headers if header not in schema.names]
        if missing:
            raise HeaderError(
                f"{self.path}: the header must name each of {missing} exactly once"
            )
        if not self.infer_types:
            types = {field.header: field.data_type for field in dataset.fields}
            schema = StructType(
                [
                    StructField(name, types.get(name, StringType()))
                    for name in schema.names
                ]
            )
        declared = {field.name: field.header for field in dataset.fields}
        extra = {
            header: header for header in schema.names if header not in dataset.headers
        }
        if declared.keys() & extra.keys():
            raise HeaderError(
                f"{self.path}: {sorted(declared.keys() & extra.keys())} would hide declared columns"
            )
        return project_as(reader.csv(self.path, schema=schema), declared | extra)

    def stream(
        self, spark: SparkSession, dataset: Dataset, files_per_batch: int = 10_000
    ) -> DataFrame:
        """Stream files as they land in the directory. Each must have exactly the declared header."""
        reader = spark.readStream.options(
            **self._options(), maxFilesPerTrigger=files_per_batch
        )
        return reader.csv(self.path, schema=dataset.file_schema).toDF(*dataset.columns)

    def _options(self) -> dict[str, str | bool]:
        return {
            "sep": self.separator,
            "header": True,
            "escape": '"',
            "multiLine": self.multi_line,
            # The schema is applied by position; this makes Spark validate it against each file's header.
            "enforceSchema": False,
            "mode": "FAILFAST",
            "unescapedQuoteHandling": "RAISE_ERROR",
        }


@dataclass(frozen=True)
class JsonFiles:
    """UTF-8 JSON files keyed by the dataset's headers, with one object per line or one array per file."""

    path: str
    array_per_file: bool = False

    def read(self, spark: SparkSession, dataset: Dataset) -> DataFrame:
        """Read the declared columns. Missing fields load as null.

        Spark's JSON reader ignores anything after the first value of a line or file, which would silently
        drop rows. The files are therefore read as text and parsed strictly.
        """
        text_df = spark.read.text(self.path, wholetext=self.array_per_file)
        text_df = text_df.filter(col("value").rlike(r"\S")).select(
            strip_byte_order_mark(col("value")).alias("text"), "_metadata.file_path"
        )
        schema = (
            ArrayType(dataset.file_schema)
            if self.array_per_file
            else dataset.file_schema
        )
        parse_error = raise_error(concat(lit("malformed JSON in "), "file_path"))
        document = coalesce("document", parse_error)
        records = inline(document if self.array_per_file else array(document))
        return (
            with_parsed_json(text_df, col("text"), schema)
            .select(records)
            .toDF(*dataset.columns)
        )


SourceFiles = DelimitedFiles | JsonFiles
