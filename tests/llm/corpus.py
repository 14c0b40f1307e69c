"""Small test corpora. All text is synthetic."""

import random
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse import crosscheck
from tests.helpers import frame

DOCUMENTS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "one",
    "Two  WORDS",
    "it's we'll 12345 <|endoftext|> x<|startoftext|>y  \n\n  z ",
    "ÉCOLE école école İstanbul ΟΔΟΣ 東京都 🙂🙂 ̈a",
    "no break em\x1cfile\x85next \x00nul ▁ ▁x",
    "a a a a a a a a a a a a a",
    "same line.\nsame line.\r\nsame line.\n\n\n \n \n",
]


def prose(seed: int, words: int) -> str:
    """Generate deterministic text from random words, with one sentence of up to 12 words per line."""
    rng = random.Random(seed)
    syllables = "ka lo mi ne ru sta ven dor pil ach tion é".split()
    random_words = [
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(words)
    ]
    return "\n".join(
        " ".join(random_words[start : start + 12]) + "."
        for start in range(0, words, 12)
    )


def split_words(text: str | None) -> list[str]:
    return [word.decode() for word in (text or "").encode().split()]


def documents(
    spark: SparkSession,
    rows: Iterable[Sequence],
    schema: str = "doc_id long, text string",
) -> DataFrame:
    return frame(spark, schema, rows).repartition(3)


def numbered(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    return documents(spark, enumerate(texts))


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add columns that collide with the operators' temporary columns, plus one whose name needs quoting."""
    conflicting_names = dict.fromkeys(
        ["row", "result", "id_order", "text_hash", "_lane", "odd.name", *names]
    )
    return df.select("*", *[F.lit("extra").alias(name) for name in conflicting_names])


def write_documents(data_dir: Path, rows: Iterable[Sequence]) -> str:
    """Write `rows` as the documents table in `data_dir`. Omitted trailing columns are null."""
    records = [dict(zip(DOCUMENTS_SCHEMA.names, row)) for row in rows]
    pq.write_table(
        pa.Table.from_pylist(records, DOCUMENTS_SCHEMA), data_dir / "documents.parquet"
    )
    return str(data_dir)


def read_texts(data_dir: str) -> dict[int, str | None]:
    return {
        row["doc_id"]: row["text"]
        for row in pq.read_table(f"{data_dir}/documents.parquet").to_pylist()
    }


def run_reference_sql(data_dir: str, name: str) -> pa.Table:
    """Run a job's reference SQL in DuckDB and return the result."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        return pa.table(connection.sql(crosscheck.render_statement(name)))
