"""Test data generators for the corpus tests. All text is synthetic, and the edge-case rows are intentional."""

from __future__ import annotations

import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

SYLLABLES = {
    "north": "th er on an re he in ed nd ha at en es or nt ea ti".split(),
    "south": "ca ñu lo mi que sá do vu pé zo gui ja bo".split(),
    "east": "sch ung keit zü ach pf ber lich tz öl wa".split(),
}
SCHEMAS = {
    "documents": {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
    },
    "labels": {"doc_id": pa.int64(), "quality": pa.int32(), "toxic": pa.int32()},
    "benchmark": {"item_id": pa.int64(), "text": pa.string()},
}

# Extra input columns whose names collide with columns the operators create.
CONFLICTING_COLUMNS = "key node row start end size count score kept rate copy n group root value domain held_out".split()


def make_words(seed: object, count: int, lang: str = "north") -> list[str]:
    rng = random.Random(str(seed))
    return [
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 3))) for _ in range(count)
    ]


def make_text(seed: object, count: int = 60, lang: str = "north") -> str:
    return " ".join(make_words(seed, count, lang))


def replace_words(text: str, *positions: int) -> str:
    """Replace the words at the given positions with out-of-vocabulary tokens."""
    return " ".join(
        f"x{i}y" if i in positions else word for i, word in enumerate(text.split(" "))
    )


def make_edge_case_rows() -> list[tuple]:
    """Return rows covering nulls, empty and long text, unusual characters, and duplicate rows and IDs. IDs start at 9000."""
    return [
        (9000, None, None, None),
        (9001, ""),
        (9002, " \t\n\x0b\x0c\r "),
        (9003, "One"),
        (9004, "ÉTÉ été 🌼 İ a b c\x00d <|endoftext|> it's 12", None),
        (9005, make_text("long", 30_000)),
        (9006, "z" * 5_000),
        (9007, "again " * 3_000),
        *[(9008, make_text("twice", 120))] * 2,
        (9009, make_text("one text")),
        (9009, make_text("another text")),
        (None, make_text("no id")),
    ]


def to_arrow_table(table_name: str, rows: list[tuple]) -> pa.Table:
    defaults = {"lang": "north", "source": "web"}
    return pa.Table.from_pylist(
        [defaults | dict(zip(SCHEMAS[table_name], row)) for row in rows],
        pa.schema(SCHEMAS[table_name]),
    )


def make_dataframe(
    spark: SparkSession, rows: list[tuple], table_name: str = "documents"
) -> DataFrame:
    """Create a DataFrame from the rows, coalesce it to three partitions and add the conflicting columns."""
    df = spark.createDataFrame(to_arrow_table(table_name, rows)).coalesce(3)
    return df.withColumns(dict.fromkeys(CONFLICTING_COLUMNS, lit("extra")))


def write_corpus(data_dir: Path, **tables: list[tuple]) -> str:
    for table_name in SCHEMAS:
        pq.write_table(
            to_arrow_table(table_name, tables.get(table_name, [])),
            data_dir / f"{table_name}.parquet",
        )
    return str(data_dir)
