"""Queries that run the corpus operators on a directory of corpus tables with their standard parameters.

Each query takes ``(spark, data_dir)``, runs one operator over its full input table and returns a flat schema.
Spans are reported by offset and never by value, so reports on sensitive data do not leak it.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pictrawl.llm import credentials, personal_data, search, toxicity
from pictrawl.llm.corpus import read_documents, read_table
from pictrawl.llm.decontamination import find_contamination
from pictrawl.llm.licenses import find_licenses, fit_licenses
from pictrawl.llm.mixing import Recipe, plan_mix
from pictrawl.llm.near_duplicates import near_duplicate_classes
from pictrawl.llm.spans import count_spans, format_spans
from pictrawl.llm.token_counts import count_tokens
from pictrawl.llm.token_files import read_tokens, write_tokens
from pictrawl.workspace import materialize, new_output_path

MIX_CONFIG = Recipe(weights=(5, 2, 1), max_copies=3)
END_TOKEN_ID = 2
TOKEN_LIMIT = 1024
N_FOLDS = 5
QUERY_SAMPLE_INTERVAL = 50
N_NEIGHBOURS = 5

NEAREST_VECTORS_SQL = f"""
WITH vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(256 * x::DOUBLE)) AS vector
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: x IS NULL OR NOT isfinite(x))) = 0
), scored AS (
    SELECT query.vec_id AS query_id, other.vec_id, list_inner_product(query.vector, other.vector)::BIGINT AS score
    FROM vectors AS query JOIN vectors AS other ON query.vec_id <> other.vec_id
    WHERE query.vec_id % {QUERY_SAMPLE_INTERVAL} = 0
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INTEGER AS rank, vec_id, score
FROM scored
QUALIFY rank <= {N_NEIGHBOURS}
"""


def _build_span_report(
    detections: DataFrame, base_col: str, kinds: tuple[str, ...]
) -> DataFrame:
    return detections.select(
        "doc_id",
        *(count_spans(F.col(base_col), kind).alias(f"n_{kind}") for kind in kinds),
        F.sha2(format_spans(F.col(base_col)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
        (F.size("spans") - F.size(base_col)).cast("long").alias("n_added"),
    )


def _is_held_out() -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % N_FOLDS == 0


def toxicity_model(spark: SparkSession, data_dir: str) -> toxicity.ToxicityModel:
    """Train the toxicity classifier on the labelled documents, holding out one of the five folds."""
    labels = read_table(spark, data_dir, "labels").filter(~_is_held_out())
    return toxicity.fit_toxicity(read_documents(spark, data_dir), labels)


def store_tokens(documents: DataFrame) -> DataFrame:
    """Write the documents as a token stream in the shared directory, then read it back and summarize each document."""
    output_dir = new_output_path(documents.sparkSession, "tokens")
    write_tokens(documents, output_dir, END_TOKEN_ID)
    stored = read_tokens(documents.sparkSession, output_dir)
    return stored.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's strict PII match counts by kind, their digest, and all spans including discovered ones."""
    detections = personal_data.find_personal_data(read_documents(spark, data_dir))
    return _build_span_report(detections, "seeds", personal_data.KINDS)


def credential_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's strong secret match counts by kind, their digest, and all spans including linked weak ones."""
    detections = credentials.find_credentials(read_documents(spark, data_dir))
    return _build_span_report(detections, "strong", credentials.STRONG_KINDS)


def license_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's confirmed license families, their strictest terms, and notices as ``family:start:end``."""
    documents = read_documents(spark, data_dir)
    confirmed = F.filter("findings", lambda finding: finding["confirmed"])
    return find_licenses(documents, fit_licenses(documents)).select(
        "doc_id",
        F.array_join("families", ",").alias("families"),
        "terms",
        format_spans(
            F.transform(
                confirmed, lambda finding: finding.withField("kind", finding["family"])
            )
        ).alias("notices"),
        F.array_min(confirmed["probability"]).alias("min_probability"),
        (F.size("findings") - F.size(confirmed)).cast("long").alias("n_unconfirmed"),
    )


def token_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's offset, length and checksum in the Huffman-coded token stream, read back from its files."""
    return store_tokens(read_documents(spark, data_dir))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score, its predicted label, and whether it is in the held-out fold."""
    scores = toxicity.score_toxicity(
        read_documents(spark, data_dir), toxicity_model(spark, data_dir)
    )
    predicted = (F.col("score") >= toxicity.THRESHOLD).cast("int")
    return scores.select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        predicted.alias("predicted"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how many words each document contributes to a mix with source weights 5, 2 and 1 assigned in turn."""
    mix_plan = plan_mix(read_documents(spark, data_dir), MIX_CONFIG)
    n_sampled_words = (F.col("size") * F.col("copies")).alias("taken")
    return mix_plan.select(
        "doc_id", "size", "source_size", "target", n_sampled_words, "source", "copies"
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds a 1,024-token context window."""
    counts = count_tokens(read_documents(spark, data_dir))
    return counts.select(
        "doc_id",
        "n_bytes",
        "n_tokens",
        (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit"),
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five nearest neighbours by integer inner product for every fiftieth embedding, excluding itself."""
    vectors = materialize(search.quantize(read_table(spark, data_dir, "embeddings")))
    return search.top_k(
        search.build_index(vectors),
        vectors.filter(F.col("vec_id") % QUERY_SAMPLE_INTERVAL == 0),
        N_NEIGHBOURS,
    )


def duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster, the cluster size, and whether deduplication keeps the document."""
    clusters = near_duplicate_classes(read_documents(spark, data_dir))
    return clusters.withColumn("keep", F.col("doc_id").eqNullSafe(F.col("class_id")))


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's count of words covered by benchmark 10-grams, and a digest of the matched item ids."""
    contamination = find_contamination(
        read_documents(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )
    n_matched_words = F.aggregate(
        "spans",
        F.lit(0).cast("long"),
        lambda acc, span: acc + span["end_word"] - span["first_word"],
    )
    return contamination.select(
        "doc_id",
        "n_words",
        n_matched_words.alias("n_hit"),
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (n_matched_words > 0).alias("contaminated"),
    )


QUERIES = {
    query.__name__: query
    for query in (
        personal_data_spans,
        credential_spans,
        license_families,
        token_stream,
        toxicity_scores,
        source_mix,
        token_counts,
        nearest_vectors,
        duplicate_classes,
        benchmark_overlap,
    )
}
