"""Group near-duplicate documents into classes using Order MinHash and banded alignment.

Two texts match if the edit similarity of their word shingle sequences (one minus the edit distance divided by the
longer length) is at least the threshold. Classes are the connected components of the match graph.

Exact duplicates are collapsed first. Texts that share a sketch key go into the same bucket, and every pair in a bucket
is eventually aligned, already connected, or proven too different. To avoid enumerating all pairs, a bucket's members
are aligned with a few pivots, which are then removed. The bucket is resolved once its remaining members are in one
class, which takes a single pivot for a group of near duplicates. A group that only shares boilerplate would not
shrink this way, so texts in large buckets are first rebucketed by their rarest shingles, which loses no matches.
Groups with the same passages in different orders still share those buckets and are split by the triangle inequality.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pictrawl.llm.alignment import capped_edit_distance, is_within_edit_distance
from pictrawl.llm.arrays import (
    to_binary_column,
    get_bytes_and_offsets,
    to_list_column,
    make_sliced_udf,
)
from pictrawl.llm.components import connected_components
from pictrawl.llm.corpus import document_key, whole_text
from pictrawl.llm.counted import Counted
from pictrawl.llm.order_minhash import Shingles
from pictrawl.operators.joins import lookup_join

LARGE_BUCKET_SIZE = 16

_PIVOT_GROWTH = 32
# Up to this rank, Spark applies the window group limit before the shuffle.
_MAX_PIVOTS = 1000
# With more members than this outside a bucket's largest class, splitting buckets is cheaper than adding pivots.
_MAX_MINORITY_MEMBERS = 100
# Distances from a vantage point are capped at this multiple of the edits allowed for a match.
_HORIZON = 3
# Keep splitting buckets while each pass leaves at most this fraction of their members unresolved.
_SPLIT_PAYOFF_RATIO = 0.9
_SEQUENCES_PER_TASK = 20_000
_SYMBOL_DTYPE = np.uint32


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and sketch parameters for near-duplicate detection.

    At the default threshold, matching texts share at least two thirds of their labelled shingles. The default keys
    then give over 99.9% recall, and miss only one in a million of the matches that share four fifths.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    n_keys: int = 20
    key_shingles: int = 3

    def __post_init__(self) -> None:
        if (
            not 0 < self.threshold <= 1
            or min(self.shingle_words, self.n_keys, self.key_shingles) < 1
        ):
            raise ValueError(
                "the threshold must be above 0 and at most 1, and all sizes at least 1"
            )

    def slack(self) -> Fraction:
        """Return the maximum edit ratio relative to the longer text, as a ``Fraction`` to avoid rounding errors."""
        return 1 - Fraction(self.threshold).limit_denominator(10_000)


def _max_edits(size: Column, config: SimilarityConfig) -> Column:
    return F.floor(
        size.cast("long") * config.slack().numerator / config.slack().denominator
    )


def _compute_sketches(documents: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Compute each document's ``row`` id, ``identity``, ``fingerprint``, ``size`` in shingles and sketch ``keys``."""

    def sketch_texts(texts: pa.Array) -> pa.Array:
        shingles = Shingles.of(texts, config.shingle_words)
        keys = shingles.keys(config.n_keys, config.key_shingles)
        keys = to_list_column(keys.ravel(), np.arange(len(texts) + 1) * config.n_keys)
        fields = (
            pa.array(shingles.fingerprints()),
            np.diff(shingles.offsets).astype(np.int32),
            keys,
        )
        return pa.StructArray.from_arrays(fields, ["fingerprint", "size", "keys"])

    sketch_udf = make_sliced_udf(
        sketch_texts, "struct<fingerprint: binary, size: int, keys: array<bigint>>"
    )
    sketches = documents.select(
        document_key(), sketch_udf(whole_text()).alias("sketch")
    )
    return Counted.of(
        sketches.select(
            F.monotonically_increasing_id().alias("row"), "identity", "sketch.*"
        )
    ).rows


def _shared(df: DataFrame) -> DataFrame:
    """Drop rows in singleton buckets and add the bucket size as ``n_members``."""
    counts = df.groupBy("bucket").agg(F.count("*").alias("n_members"))
    return lookup_join(
        df, Counted.of(counts.filter("n_members > 1")).for_join(), ["bucket"]
    )


def _build_shingle_sequences(
    documents: DataFrame, candidates: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return each candidate ``node``, its large-bucket flag ``in_crowd``, and its ``shingles`` as 32-bit symbols."""

    def encode_shingles(texts: pa.Array) -> pa.Array:
        shingles = Shingles.of(texts, config.shingle_words)
        return to_binary_column(shingles.hashes.astype(_SYMBOL_DTYPE), shingles.offsets)

    texts = Counted.of(candidates).attach_to(
        documents.select(document_key(), whole_text().alias("text")), "identity"
    )
    sequences = texts.select(
        "node",
        "in_crowd",
        make_sliced_udf(encode_shingles, "binary")("text").alias("shingles"),
    )
    return Counted.of(sequences.distinct(), _SEQUENCES_PER_TASK).rows


def _bucket_by_rare_shingles(
    sequences: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Rebucket by prefix filtering, so that matching texts still share a bucket but boilerplate does not group texts.

    Order a text's labelled shingles from rarest to most common. A matching text lacks at most one of them per allowed
    edit, so the two share a shingle in a short prefix (Xiao et al., "Efficient Similarity Joins for Near Duplicate
    Detection", 2008). ``room`` is the upper bound on their overlap if that is the first shingle they share.
    """

    def label_shingles(column: pa.Array) -> pa.Array:
        data, offsets = get_bytes_and_offsets(column)
        shingles = Shingles(
            data.view(_SYMBOL_DTYPE).astype(np.uint64) << 32,
            offsets // _SYMBOL_DTYPE().itemsize,
        )
        return to_list_column(shingles.labelled().view(np.int64), shingles.offsets)

    labels = sequences.select(
        "node",
        make_sliced_udf(label_shingles, "array<bigint>")("shingles").alias("labels"),
    )
    # explode_outer stops Spark from evaluating the UDF a second time to filter out empty arrays.
    shared_shingles = _shared(
        labels.select(
            "node",
            F.size("labels").alias("size"),
            F.explode_outer("labels").alias("bucket"),
        )
    )
    max_overlap = F.row_number().over(
        Window.partitionBy("node").orderBy(F.desc("n_members"), F.desc("bucket"))
    )
    size = F.col("size")
    return shared_shingles.select(
        "bucket", "node", size, max_overlap.alias("room")
    ).filter(F.col("room") >= size - _max_edits(size, config))


def _with_shingles(pairs: DataFrame, sequences: DataFrame) -> DataFrame:
    """Add a ``{name}_shingles`` column for each of the two node columns in ``pairs``."""
    for side in pairs.columns:
        pairs = lookup_join(pairs, sequences.toDF(side, f"{side}_shingles"), [side])
    return pairs


def _unpack_shingles(shingles: pa.Array) -> Iterator[list[int]]:
    return (
        np.frombuffer(value.as_buffer(), _SYMBOL_DTYPE).tolist() for value in shingles
    )


def _verify_candidate_pairs(
    pairs: DataFrame, sequences: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return the (``left``, ``right``) pairs whose texts meet the similarity threshold."""
    max_edit_ratio = config.slack()

    def filter_matches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            is_match = [
                is_within_edit_distance(
                    left, right, int(max(len(left), len(right)) * max_edit_ratio)
                )
                for left, right in zip(
                    _unpack_shingles(batch["left_shingles"]),
                    _unpack_shingles(batch["right_shingles"]),
                )
            ]
            yield batch.select(["left", "right"]).filter(pa.array(is_match, pa.bool_()))

    return _with_shingles(pairs, sequences).mapInArrow(
        filter_matches, "left bigint, right bigint"
    )


def _with_vantage_distances(
    members: DataFrame, sequences: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Add each member's ``distance`` from its bucket's vantage point. Buckets of the same texts share that point."""
    cap_ratio = _HORIZON * config.slack()

    def compute_distances(texts: pa.Array, vantages: pa.Array) -> pa.Array:
        pairs = zip(_unpack_shingles(texts), _unpack_shingles(vantages))
        return pa.array(
            [
                capped_edit_distance(text, vantage, int(len(vantage) * cap_ratio))
                for text, vantage in pairs
            ]
        )

    with_vantage = lookup_join(
        members,
        members.groupBy("bucket").agg(F.min("node").alias("vantage")),
        ["bucket"],
    )
    pairs = _with_shingles(with_vantage.select("node", "vantage").distinct(), sequences)
    distance = make_sliced_udf(compute_distances, "bigint")(
        "node_shingles", "vantage_shingles"
    ).alias("distance")
    distances = Counted.of(pairs.select("node", "vantage", distance))
    return Counted.of(
        lookup_join(with_vantage, distances.for_join(), ["node", "vantage"])
    ).rows


def _split_buckets(
    members: DataFrame, sequences: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Split buckets without separating any matching pair.

    By the triangle inequality, two matching texts' distances from a third differ by at most the edits between them.
    A bucket can thus be split at any wider gap in distances. The window runs on one row per distance, not per member.
    """
    with_distances = _with_vantage_distances(members, sequences, config)
    distance = F.col("distance")
    # The edit budget is largest against the longest text that a member can match.
    edit_ratio = config.slack() / (1 - config.slack())
    upper_bound = distance + F.floor(
        F.col("size").cast("long") * edit_ratio.numerator / edit_ratio.denominator
    )
    intervals = with_distances.groupBy("bucket", "distance").agg(
        F.max(upper_bound).alias("reach")
    )
    window = Window.partitionBy("bucket").orderBy("distance")
    follows_gap = distance > F.max("reach").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    intervals = intervals.withColumn("follows_gap", follows_gap).withColumn(
        "part", F.count_if("follows_gap").over(window)
    )
    split_members = lookup_join(
        with_distances,
        intervals.select("bucket", "distance", "part"),
        ["bucket", "distance"],
    )
    return split_members.select(
        F.xxhash64("bucket", "part").alias("bucket"), "node", "size", "room"
    )


def _with_roots(df: DataFrame, roots: Counted) -> DataFrame:
    return lookup_join(df, roots.for_join(), ["node"], "left").withColumn(
        "root", F.coalesce("root", "node")
    )


def _select_pivots(members: DataFrame, n_pivots: int) -> DataFrame:
    """Select up to ``n_pivots`` members per bucket from outside its largest class, highest overlap ratio first."""
    window = Window.partitionBy("bucket").orderBy(
        (F.col("room") / F.col("size")).desc(), "node"
    )
    ranked = members.filter("is_outsider").withColumn(
        "rank", F.row_number().over(window)
    )
    pivot = F.struct("node", "size", "room", "root").alias("pivot")
    return (
        ranked.filter(F.col("rank") <= n_pivots)
        .groupBy("bucket")
        .agg(F.collect_list(pivot).alias("pivots"))
    )


def _get_unresolved_members(members: DataFrame, roots: Counted) -> DataFrame:
    """Return the members of buckets that still contain multiple classes, flagging those outside the largest class."""
    members = _with_roots(members, roots)
    class_sizes = members.groupBy("bucket", "root").count()
    largest_class = F.max(F.struct("count", "root"))["root"].alias("largest")
    unresolved_buckets = (
        class_sizes.groupBy("bucket")
        .agg(largest_class, F.count("*").alias("n_classes"))
        .filter("n_classes > 1")
    )
    flagged = lookup_join(members, unresolved_buckets, ["bucket"]).withColumn(
        "is_outsider", F.col("root") != F.col("largest")
    )
    return flagged.drop("largest", "n_classes")


def _has_large_minority(members: DataFrame) -> bool:
    """Return whether any bucket has more than ``_MAX_MINORITY_MEMBERS`` members outside its largest class."""
    return (
        members.filter("is_outsider")
        .groupBy("bucket")
        .count()
        .filter(F.col("count") > _MAX_MINORITY_MEMBERS)
        .count()
        > 0
    )


def _prune_by_splitting(
    unresolved: Counted, roots: Counted, sequences: DataFrame, config: SimilarityConfig
) -> Counted:
    """Split buckets while each pass prunes enough members, and return the members that remain unresolved."""
    previous_count = float("inf")
    while (
        0 < unresolved.n_rows <= previous_count * _SPLIT_PAYOFF_RATIO
        and _has_large_minority(unresolved.rows)
    ):
        previous_count = unresolved.n_rows
        unresolved = Counted.of(
            _get_unresolved_members(
                _split_buckets(unresolved.rows, sequences, config), roots
            )
        )
    return unresolved


def _resolve_components(
    members: DataFrame, sequences: DataFrame, config: SimilarityConfig
) -> Counted:
    """Compute the connected component ``root`` of each ``node`` from all matches within buckets."""

    def is_candidate(pivot: Column) -> Column:
        max_size = F.greatest("size", pivot["size"])
        meets_overlap_bound = F.least("room", pivot["room"]) >= max_size - _max_edits(
            max_size, config
        )
        return meets_overlap_bound & (pivot["root"] != F.col("root"))

    unresolved = Counted.of(
        members.withColumns({"root": F.col("node"), "is_outsider": F.lit(True)})
    )
    roots = Counted(unresolved.rows.select("node", "root").limit(0), 0)
    n_pivots = 1
    while unresolved.n_rows:
        with_pivots = lookup_join(
            unresolved.rows, _select_pivots(unresolved.rows, n_pivots), ["bucket"]
        )
        is_pivot = F.array_contains("pivots.node", F.col("node")).alias("is_pivot")
        candidates = F.filter("pivots", is_candidate)["node"].alias("partners")
        with_pivots = Counted.of(
            with_pivots.select("bucket", "node", "size", "room", is_pivot, candidates)
        ).rows
        pairs = with_pivots.select("node", F.explode("partners").alias("partner"))
        pairs = pairs.select(
            F.greatest("node", "partner").alias("left"),
            F.least("node", "partner").alias("right"),
        )
        edges = Counted.of(_verify_candidate_pairs(pairs.distinct(), sequences, config))
        if edges.n_rows:
            roots = connected_components(edges.rows.union(roots.rows))
        unresolved = Counted.of(
            _get_unresolved_members(
                with_pivots.filter("not is_pivot").drop("is_pivot", "partners"), roots
            )
        )
        unresolved = _prune_by_splitting(unresolved, roots, sequences, config)
        n_pivots = min(n_pivots * _PIVOT_GROWTH, _MAX_PIVOTS)
    return roots


def _assign_duplicate_classes(
    documents: DataFrame, config: SimilarityConfig, large_bucket_size: int
) -> DataFrame:
    """Return each row's ``identity``, its class's minimum identity as ``keeper``, and the ``class_size`` in rows."""
    sketches = _compute_sketches(documents, config)
    fingerprint_nodes = Counted.of(
        sketches.groupBy("fingerprint").agg(F.min("row").alias("node"))
    )
    unique_sketches = sketches.withColumnRenamed("row", "node").join(
        fingerprint_nodes.for_join(), "node", "left_semi"
    )
    members = Counted.of(
        _shared(
            unique_sketches.select("node", "size", F.explode("keys").alias("bucket"))
        )
    ).rows
    in_large_bucket = F.col("n_members") > large_bucket_size
    candidates = (
        members.groupBy(F.col("node").alias("row"))
        .agg(F.max(in_large_bucket).alias("in_crowd"))
        .join(sketches, "row")
    )
    sequences = _build_shingle_sequences(
        documents, candidates.selectExpr("row AS node", "identity", "in_crowd"), config
    )
    sequences, large_bucket_sequences = sequences.drop("in_crowd"), sequences.filter(
        "in_crowd"
    )

    small_bucket_members = members.filter(~in_large_bucket).select(
        "bucket", "node", "size", F.col("size").alias("room")
    )
    roots = _resolve_components(
        small_bucket_members.unionByName(
            _bucket_by_rare_shingles(large_bucket_sequences, config)
        ),
        sequences,
        config,
    )

    assignments = _with_roots(
        lookup_join(sketches, fingerprint_nodes.for_join(), ["fingerprint"]), roots
    )
    assignments = Counted.of(assignments.select("identity", "root")).rows
    nulls_last = F.struct(F.col("identity.doc_id").isNull(), "identity")
    representatives = assignments.groupBy("root").agg(
        F.min(nulls_last)["identity"].alias("keeper"), F.count("*").alias("class_size")
    )
    return lookup_join(assignments, representatives, ["root"]).drop("root")


def near_duplicate_classes(
    documents: DataFrame,
    config: SimilarityConfig = SimilarityConfig(),
    large_bucket_size: int = LARGE_BUCKET_SIZE,
) -> DataFrame:
    """Return each document's ``doc_id``, its class's minimum id as ``class_id``, and the ``class_size`` in rows.

    Case, ASCII punctuation and whitespace are ignored. A text shorter than a shingle matches only texts with the same
    words, and a text with no words matches only its exact duplicates. Buckets with more than ``large_bucket_size``
    texts are rebucketed by rare shingles; this setting shifts work between two exact methods.

    Every input row produces one output row, even with a null or duplicate id. ``class_id`` is null only if all ids in
    the class are null. Null and empty texts form one class, texts are never truncated, and other columns are
    ignored.
    """
    assignments = _assign_duplicate_classes(documents, config, large_bucket_size)
    return assignments.select(
        "identity.doc_id", F.col("keeper.doc_id").alias("class_id"), "class_size"
    )


def drop_near_duplicates(
    documents: DataFrame,
    config: SimilarityConfig = SimilarityConfig(),
    large_bucket_size: int = LARGE_BUCKET_SIZE,
) -> DataFrame:
    """Keep the row with the minimum id in each of the ``near_duplicate_classes``, preserving all columns.

    Ties between rows with the same id and text are broken by the lowest hash of all columns.
    """
    duplicates = _assign_duplicate_classes(documents, config, large_bucket_size).filter(
        "class_size > 1"
    )
    keep_flags = duplicates.groupBy(
        "identity", (F.col("identity") == F.col("keeper")).alias("stays")
    ).count()
    # Include only dropped rows and repeated representatives in the lookup, which usually avoids shuffling the text.
    lookup = Counted.of(keep_flags.filter("not stays or count > 1").drop("count"))
    flagged = lookup.attach_to(
        documents.select(document_key(), F.struct("*").alias("document")),
        "identity",
        keep_all=True,
    )
    row_number = F.row_number().over(
        Window.partitionBy("identity").orderBy(
            F.xxhash64(F.col("document").cast("string"))
        )
    )
    deduplicated = (
        flagged.filter("stays").withColumn("turn", row_number).filter("turn = 1")
    )
    return (
        flagged.filter("stays is null")
        .select("document.*")
        .union(deduplicated.select("document.*"))
    )
