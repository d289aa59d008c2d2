"""Mix sources in target proportions using Pareto order sampling (Rosén, 1997).

Each source is replicated as many times as it fits in full into its target. The remainder of the target is filled by
a fixed-size sample, measured in words. Each document has an inclusion probability proportional to its preference and
is ranked by its random odds divided by its inclusion odds; the lowest ranks are selected. Like Poisson sampling,
this supports unequal inclusion probabilities, but the total sample size is not random.

The sampling plan has one row per source and is computed on a narrow projection. Given the plan, a document's copy
count depends only on its own row. Everything is implemented with DataFrame operations.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pictrawl.llm.corpus import whole_text
from pictrawl.operators.joins import broadcast_if_small, lookup_join
from pictrawl.operators.ordered import OrderedGroups, with_row_number
from pictrawl.workspace import materialize

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_RANDOM_BITS = 52


@dataclass(frozen=True)
class Recipe:
    """Settings for a source mix. The output has as many words as the input, as far as ``max_copies`` allows.

    ``weights`` maps each source to its weight; unlisted sources get zero. A sequence is instead assigned round-robin
    to the sources in code point order, nulls last. Each target is capped at ``max_copies`` times its source's
    size, and the excess is redistributed to the other sources by weight. ``preference`` maps a document's word count
    to its relative sampling probability; the default favors longer documents.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    max_copies: int = 3
    preference: Callable[[Column], Column] = F.log1p
    seed: int = 0

    def __post_init__(self) -> None:
        weights = list(
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if not weights or min(weights) < 0 or self.max_copies < 1:
            raise ValueError(
                "a mix needs weights, none of them negative, and at least one copy per document"
            )


def _sampling_columns(config: Recipe) -> list[Column]:
    """Return ``origin`` (the source in a struct, as a null-safe join key), ``size`` and the uniform ``draw``."""
    random_bits = F.shiftrightunsigned(
        F.xxhash64(F.lit(config.seed), "doc_id", whole_text()), 64 - _RANDOM_BITS
    )
    return [
        F.struct(F.col("source").cast("string").alias("source")).alias("origin"),
        F.regexp_count(whole_text(), F.lit(WORD_PATTERN)).cast("long").alias("size"),
        ((random_bits + 0.5) / float(1 << _RANDOM_BITS)).alias("draw"),
    ]


def _solve_allocation_levels(bins: DataFrame, key: str) -> DataFrame:
    """For each ``key``, find the water-filling ``level`` where ``least(capacity, level * weight)`` sums to ``amount``.

    Bins with the lowest capacity-to-weight ratio saturate first, and the others share the remainder. Assuming the
    wrong number of saturated bins underestimates the level, so the solution is the maximum over all candidates.
    """
    bins = bins.filter("weight > 0")
    reverse_saturation_order = [(F.col("capacity") / F.col("weight")).desc(), "name"]
    ordered = OrderedGroups.of(bins, [key], reverse_saturation_order)
    sums = (
        ordered.running_sum("open_weight", F.col("weight"))
        .running_sum("open_capacity", F.col("capacity"))
        .rows()
    )
    sums = lookup_join(
        sums, bins.groupBy(key).agg(F.sum("capacity").alias("all_capacity")), [key]
    )
    remaining_amount = F.col("amount") - (
        F.col("all_capacity") - F.col("open_capacity")
    )
    return sums.groupBy(key).agg(
        F.max(remaining_amount / F.col("open_weight")).alias("level")
    )


def _with_weights(
    sources: DataFrame, weights: Mapping[str | None, float] | Sequence[float]
) -> DataFrame:
    source = F.col("origin.source")
    if isinstance(weights, Mapping):
        weight_cases = (
            F.when(source.eqNullSafe(name), float(weight))
            for name, weight in weights.items()
        )
        return sources.withColumn("weight", F.coalesce(*weight_cases, F.lit(0.0)))
    weight_index = ((F.col("place") - 1) % len(weights)).cast("int")
    numbered = with_row_number(sources, ["amount"], [source.asc_nulls_last()], "place")
    return numbered.withColumn(
        "weight", F.lit([float(weight) for weight in weights])[weight_index]
    ).drop("place")


def _compute_source_targets(doc_sizes: DataFrame, config: Recipe) -> DataFrame:
    """Compute each source's ``source_size``, ``target`` and number of full copies within the target (``whole``)."""
    total_words = doc_sizes.agg(F.zeroifnull(F.sum("size"))).first()[0]
    sources = doc_sizes.groupBy("origin").agg(
        F.sum("size").alias("source_size"), F.lit(total_words).alias("amount")
    )
    bin_columns = {
        "name": F.col("origin"),
        "capacity": F.col("source_size") * config.max_copies,
    }
    sources = materialize(
        _with_weights(materialize(sources), config.weights).withColumns(bin_columns)
    )
    level = (
        _solve_allocation_levels(sources, "amount")
        .agg(F.zeroifnull(F.max("level")))
        .first()[0]
    )
    targets = sources.select(
        "origin",
        "source_size",
        F.least("capacity", F.col("weight") * level).alias("target"),
    )
    return materialize(
        targets.withColumn(
            "whole", F.zeroifnull(F.floor(F.try_divide("target", "source_size")))
        )
    )


def _sampling_rank(config: Recipe) -> Column:
    """Return random odds divided by inclusion odds: 0 if inclusion is certain, null if it is impossible."""
    probability = F.col("level") * config.preference(F.col("size"))
    draw = F.col("draw")
    return F.when(probability >= 1, 0.0).when(
        probability > 0, (draw / (1 - draw)) / (probability / (1 - probability))
    )


def _build_sampling_plan(doc_sizes: DataFrame, config: Recipe) -> DataFrame:
    """Return the targets with the ``level`` that scales preferences to probabilities and the ``last_rank`` cutoff."""
    targets = _compute_source_targets(doc_sizes, config)
    remainders = targets.select(
        "origin",
        (F.col("target") - F.col("whole") * F.col("source_size")).alias("amount"),
    )
    remainders = remainders.filter("amount > 0")
    size_bins = doc_sizes.groupBy("origin", F.col("size").alias("name")).agg(
        F.sum("size").alias("capacity")
    )
    size_bins = size_bins.withColumn(
        "weight", F.col("capacity") * config.preference(F.col("name"))
    )
    levels = _solve_allocation_levels(
        materialize(lookup_join(size_bins, remainders, ["origin"])), "origin"
    )
    sampling_params = broadcast_if_small(levels.join(remainders, "origin"))

    ranked = (
        lookup_join(doc_sizes, sampling_params, ["origin"])
        .withColumn("rank", _sampling_rank(config))
        .filter("rank is not null")
    )
    rank_sizes = materialize(
        ranked.groupBy("origin", "level", "amount", "rank").agg(
            F.sum("size").alias("size")
        )
    )
    cumulative = (
        OrderedGroups.in_blocks(rank_sizes, ["origin"], ["rank"])
        .running_sum("filled", F.col("size"))
        .rows()
    )
    # Select a document if including it brings the sample closer to its target size.
    selected = cumulative.filter(
        (F.col("filled") - F.col("size") / 2 <= F.col("amount")) | (F.col("rank") == 0)
    )
    cutoffs = selected.groupBy("origin", "level").agg(F.max("rank").alias("last_rank"))
    return broadcast_if_small(targets.join(cutoffs, "origin", "left"))


def _with_copy_counts(df: DataFrame, plan: DataFrame, config: Recipe) -> DataFrame:
    extra_copy = F.when(_sampling_rank(config) <= F.col("last_rank"), 1).otherwise(0)
    return lookup_join(df, plan, ["origin"]).withColumn(
        "copies", (F.col("whole") + extra_copy).cast("int")
    )


def plan_mix(documents: DataFrame, config: Recipe) -> DataFrame:
    """Return each document's ``doc_id``, ``source``, ``size``, ``source_size``, source ``target`` and ``copies``.

    Sizes count words delimited by ASCII whitespace. A source misses its target by at most half a document. The
    result depends only on the rows and the seed, not on row order or partitioning.

    Every input row produces one output row. Rows with the same id and text get the same random draw and are sampled
    together as one document. A null source is a separate source, and null ids are not treated specially. Null and
    empty texts have size 0, texts are never truncated, and other columns are ignored.
    """
    doc_sizes = materialize(documents.select("doc_id", *_sampling_columns(config)))
    copy_counts = _with_copy_counts(
        doc_sizes, _build_sampling_plan(doc_sizes, config), config
    )
    return copy_counts.select(
        "doc_id", "origin.source", "size", "source_size", "target", "copies"
    )


def mix_sources(documents: DataFrame, config: Recipe) -> DataFrame:
    """Replicate each row according to its ``plan_mix`` copy count, preserving all columns."""
    plan = _build_sampling_plan(
        materialize(documents.select(*_sampling_columns(config))), config
    )
    df = _with_copy_counts(
        documents.select(F.struct("*").alias("document"), *_sampling_columns(config)),
        plan,
        config,
    )
    return df.select("document", F.explode(F.array_repeat(F.lit(0), "copies"))).select(
        "document.*"
    )
