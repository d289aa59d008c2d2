"""Builders for small test corpora. All texts, addresses, numbers and credentials in these tests are synthetic."""

import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SCHEMAS = {
    "documents": pa.schema(
        {"doc_id": pa.int64(), "text": pa.string(), "source": pa.string()}
    ),
    "labels": pa.schema({"doc_id": pa.int64(), "toxic": pa.int32()}),
    "benchmark": pa.schema({"item_id": pa.int64(), "text": pa.string()}),
    "embeddings": pa.schema(
        {"vec_id": pa.int64(), "embedding": pa.list_(pa.float32())}
    ),
}
# Column names that the operators use internally, plus one that requires quoting.
CONFLICTING_COLUMNS = (
    "row",
    "size",
    "label",
    "score",
    "spans",
    "ids",
    "document",
    "identity",
    "origin",
    "rank",
    "level",
    "copies",
    "overlap",
    "node",
    "findings",
    "families",
    "vector",
    "n_tokens",
    "count",
    "_key_hash",
    "odd.name",
)


def table(name: str, rows: list[tuple]) -> pa.Table:
    return pa.Table.from_pylist(
        [dict(zip(SCHEMAS[name].names, row)) for row in rows], SCHEMAS[name]
    )


def make_df(
    spark: SparkSession, rows: list[tuple], name: str = "documents"
) -> DataFrame:
    """Create a DataFrame from the rows, adding extra columns to expose column name collisions."""
    return spark.createDataFrame(table(name, rows)).select(
        "*", *(F.lit("x").alias(column) for column in CONFLICTING_COLUMNS)
    )


def write_tables(folder: Path, **tables: list[tuple]) -> str:
    """Write all corpus tables to ``folder`` as Parquet and return its path. Omitted tables are written empty."""
    for name in SCHEMAS:
        pq.write_table(table(name, tables.get(name, [])), folder / f"{name}.parquet")
    return str(folder)


def read_rows(folder: Path | str, name: str = "documents") -> list[tuple]:
    columns = pq.read_table(
        f"{folder}/{name}.parquet", columns=SCHEMAS[name].names
    ).to_pydict()
    return list(zip(*columns.values()))


def words(n_words: int, seed: int) -> list[str]:
    rng = random.Random(seed)
    return [
        "".join(rng.choices("ba ke li mo nu ré sa ti".split(), k=rng.randint(1, 4)))
        for _ in range(n_words)
    ]


def make_text(n_words: int, seed: int) -> str:
    return " ".join(words(n_words, seed))


def make_edge_case_rows() -> list[tuple]:
    """Return rows covering nulls in every column, empty, blank and very long texts, and duplicate rows and IDs."""
    return [
        (9001, None, "a"),
        (9002, "", None),
        (9003, " \t\r\n ", "a"),
        (9004, "?!", "b"),
        (9005, make_text(60_000, seed=1), "b"),
        (9006, "x" * 70_000, "b"),
        (9007, "🙂 naïve 日本語\u00a0text\x00 İß", "é"),
        (9008, "the same row comes twice in this table", "a"),
        (9008, "the same row comes twice in this table", "a"),
        (9008, "and its id once more", "b"),
        (None, "a row without any id at all", "a"),
        (None, None, None),
        (-5, "a negative id", ""),
    ]


def make_tokenizer_edge_cases(n_texts: int) -> list[str]:
    """Generate random strings from the characters and sequences that a tokenizer's split pattern distinguishes."""
    rng = random.Random(0)
    parts = [
        *" \n\t\r\x0b\x1c\x85\xa0\u2003\u3000\u200b'.,!-<|>_0½٣éßİ日🙂\u0301\x00stremvldaS",
        *(
            "  ",
            "\n\n",
            " the",
            "ing",
            "'ll",
            "'re",
            "'s",
            "aaaa",
            "====",
            "123",
            "<|endoftext|>",
            "<|endof",
            "text|>",
        ),
    ]
    return ["".join(rng.choices(parts, k=rng.randint(0, 25))) for _ in range(n_texts)]
