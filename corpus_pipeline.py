"""Five-stage pipeline that turns raw documents into a token stream for training.

Each stage is a function of ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory of the corpus tables. A stage
consumes the full output of the previous one, and all but the last return rows of ``docs`` with their columns
unchanged. Each result is checkpointed as Parquet in the shared directory, so losing an executor recomputes at most
part of one stage.

Every stage handles nulls in any column, empty and very long texts, duplicate rows, extra columns of any name and
empty input. Null text is treated as an empty string.
"""

from pyspark.sql import DataFrame, SparkSession

from pictrawl.llm.corpus import read_documents, read_table, stage_to_parquet
from pictrawl.llm.decontamination import drop_contaminated
from pictrawl.llm.mixing import mix_sources
from pictrawl.llm.near_duplicates import drop_near_duplicates
from pictrawl.llm.queries import MIX_CONFIG, store_tokens, toxicity_model
from pictrawl.llm.toxicity import drop_toxic


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows flagged as toxic by a classifier trained on the labelled documents in ``sf_dir``."""
    return drop_toxic(docs, toxicity_model(spark, sf_dir))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the lowest id in each near-duplicate cluster. All empty texts form one cluster."""
    return drop_near_duplicates(docs)


def remove_benchmark_overlap(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows that share a word 10-gram with a benchmark item, or contain a shorter item in full."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each row zero to three times so that every source has its target share of the word count."""
    return mix_sources(docs, MIX_CONFIG)


def write_token_stream(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write every row's token ids, including duplicates, and return each row's file position and checksum."""
    return store_tokens(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", remove_benchmark_overlap),
    ("mixing", mix_to_weights),
    ("token_output", write_token_stream),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the output of the final stage."""
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = stage_to_parquet(stage(spark, docs, sf_dir), name)
    return docs
