"""Synthetic texts and corpora for tests."""

import random
from collections.abc import Iterable, Sequence
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from curbwatch.sources.tables import table_path

DOCUMENT_SCHEMA = "doc_id long, text string"
SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, quality int, toxic int",
    "benchmark": "item_id long, text string",
    "embeddings": "vec_id long, embedding array<float>",
    "pages": "page_id long, url string, html string",
}

EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\r\n ",
    "one",
    "Two  WORDS",
    " ÉTÉ à Zürich, 世界 😀 e\u0301 \u0301x no\u00a0break\u3000wide\x00nul\x1fend\n",
    "It's 7 o'clock, isn't it?\n\n\n  3.14,7 .7 <|endoftext|> ...",
)

_SYLLABLES = (
    "ba",
    "ne",
    "tor",
    "li",
    "qua",
    "sen",
    "mö",
    "ri",
    "dú",
    "pel",
    "vo",
    "ith",
)


def generate_text(rng: random.Random, num_words: int) -> str:
    """Generate sentences of random pseudo-words, in which short words repeat frequently."""
    words = (
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    )
    return "".join(
        word + rng.choice([" "] * 9 + [", ", ". ", ".\n"]) for word in words
    ).strip()


def make_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str = DOCUMENT_SCHEMA
) -> DataFrame:
    """Create a DataFrame from row tuples and a DDL schema."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [dict(zip(arrow_schema.names, row)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, arrow_schema))


def with_placeholder_columns(df: DataFrame, *column_names: str) -> DataFrame:
    """Add literal columns to ``df``, each with its own name as the value."""
    return df.withColumns({name: lit(name) for name in column_names})


def write_corpus(spark: SparkSession, output_dir: Path, **tables: list[tuple]) -> str:
    """Write the corpus tables as Parquet, leaving any that aren't provided empty."""
    for name, schema in SCHEMAS.items():
        make_dataframe(spark, tables.get(name, []), schema).write.parquet(
            table_path(str(output_dir), name)
        )
    return str(output_dir)
