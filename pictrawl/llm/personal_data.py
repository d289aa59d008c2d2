"""PII detection using strict rules plus context patterns bootstrapped from their matches.

Strict rule matches are the seeds. Every identifier-like token is an instance, and its surrounding words form its
patterns. Confidence is propagated iteratively over the bipartite pattern-instance graph (Agichtein and Gravano,
"Snowball", 2000): a pattern is scored by the fraction of its instances known to be of one kind, and an instance is
scored by the trusted patterns that extract it. For example, "call me on" is learned from phone numbers in
international format and then detects local ones. The implementation uses only DataFrame operations.
"""

from math import isclose

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pictrawl.functions.text import evaluate_once as let
from pictrawl.llm.corpus import whole_text
from pictrawl.llm.spans import SpanFinder, find_matches, empty_spans, running_totals
from pictrawl.operators.joins import lookup_join
from pictrawl.workspace import materialize

# Smoothing: each pattern is scored with this many extra false positives, so a few chance matches cannot promote it.
PRIOR_MISSES = 2
# Discovered instances are weighted below seeds, so confidence decays with each propagation step.
DAMPING = 0.9
CONTEXT_CHARS = 48
MIN_IDENTIFIER_CHARS = 6


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _is_ipv4_address(value: Column) -> Column:
    return F.forall(
        F.split(value, r"\."),
        lambda octet: F.coalesce(octet.try_cast("int") <= 255, F.lit(False)),
    )


def _is_card_number(value: Column) -> Column:
    def luhn_term(digit: Column, index: Column) -> Column:
        product = digit.cast("int") * (1 + index % 2)
        return F.when(product > 9, product - 9).otherwise(product)

    terms = F.transform(F.split(F.reverse(_extract_digits(value)), ""), luhn_term)
    checksum = F.aggregate(terms, F.lit(0), lambda acc, term: acc + term)
    return F.length(_extract_digits(value)).between(13, 19) & (checksum % 10 == 0)


def _is_phone_number(value: Column) -> Column:
    return F.length(_extract_digits(value)).between(9, 15)


# Possessive quantifiers and lookbehinds do not affect matches. They keep time linear and stack depth flat on long runs.
SEED_FINDERS = (
    SpanFinder(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        needs=("@",),
    ),
    SpanFinder("ip", r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}", _is_ipv4_address),
    SpanFinder("card", r"[0-9](?:[ -]?[0-9])++", _is_card_number),
    SpanFinder("phone", r"\+[0-9][ ().0-9-]+[0-9]", _is_phone_number, needs=("+",)),
)
KINDS = tuple(finder.kind for finder in SEED_FINDERS)

_DIGIT_OR_AT = "[0-9@]"
_DIGIT_GROUP = r"[0-9]++(?![\w@:])"
_NUMBER = rf"[+(]{{0,2}}{_DIGIT_GROUP}(?:[ ().-]{{1,2}}{_DIGIT_GROUP})++"
_TOKEN = rf"(?=[\w.:%+-]*?{_DIGIT_OR_AT})[@+]?\w++(?:[.:%+@-]++\w++)*+"
# Candidate identifiers: grouped digits, or a single token containing a digit or an at sign.
IDENTIFIER_PATTERN = rf"(?<![\w.:%+@-])(?:{_NUMBER}|{_TOKEN})"


def _build_instance(
    value: Column, end: Column, before: Column, after: Column
) -> Column:
    """Build an instance struct with its patterns: the previous word, the previous two, and the word on each side."""
    left_words, right_words = (
        F.regexp_extract_all(F.lower(context), F.lit(r"\p{L}+"), 0)
        for context in (
            F.right(before, F.lit(CONTEXT_CHARS)),
            F.left(after, F.lit(CONTEXT_CHARS)),
        )
    )

    def build_patterns(words: Column) -> Column:
        unigram = F.concat(F.try_element_at(words, F.lit(-1)), F.lit(" _"))
        bigram = F.concat(F.try_element_at(words, F.lit(-2)), F.lit(" "), unigram)
        return F.filter(
            F.array(
                unigram, bigram, F.concat(unigram, F.lit(" "), F.get(right_words, 0))
            ),
            lambda x: x.isNotNull(),
        )

    start = end - F.length(value)
    return F.struct(
        start.alias("start"),
        end.alias("end"),
        value.alias("value"),
        let(left_words, build_patterns).alias("patterns"),
    )


def _with_seed_kinds(instances: Column, seeds: Column) -> Column:
    """Label each instance with the ``kind`` of an overlapping seed, or null, in one sweep ordered by start offset."""

    def to_events(spans: Column, is_seed: int) -> Column:
        return F.transform(
            spans,
            lambda span, index: F.struct(
                span["start"].alias("at"),
                F.lit(is_seed).alias("seed"),
                index.alias("place"),
            ),
        )

    def sweep(events: Column, seed_events: Column) -> Column:
        def label_instance(event: Column, n_seeds_before: Column) -> Column:
            instance = instances[event["place"]]
            # Seeds of the same kind never overlap each other, so only the nearest few can overlap the instance.
            nearest = F.slice(
                seed_events,
                F.greatest(n_seeds_before - len(KINDS) + 1, F.lit(1)),
                len(KINDS) + 1,
            )
            overlapping = F.filter(
                F.transform(nearest, lambda seed_event: seeds[seed_event["place"]]),
                lambda seed: (seed["start"] < instance["end"])
                & (seed["end"] > instance["start"]),
            )
            return F.when(
                event["seed"] == 0,
                instance.withField("kind", F.get(overlapping, 0)["kind"]),
            )

        return F.filter(
            F.zip_with(events, running_totals(events["seed"]), label_instance),
            lambda x: x.isNotNull(),
        )

    return let(
        F.sort_array(F.concat(to_events(instances, 0), to_events(seeds, 1))),
        lambda events: let(
            F.sort_array(to_events(seeds, 1)),
            lambda seed_events: sweep(events, seed_events),
        ),
    )


def _scan_documents(documents: DataFrame) -> DataFrame:
    """Extract each document's seeds and instances. This is the only step that reads the text."""
    text = F.col("text")
    # Every seed and instance contains a digit or an at sign, so texts with neither can be skipped.
    candidate_text = let(
        whole_text(),
        lambda full_text: F.when(full_text.rlike(_DIGIT_OR_AT), full_text).otherwise(
            ""
        ),
    )
    instances = F.filter(
        find_matches(text, IDENTIFIER_PATTERN, _build_instance),
        lambda x: F.length(x["value"]) >= MIN_IDENTIFIER_CHARS,
    )
    matches = documents.select("doc_id", candidate_text.alias("text")).select(
        "doc_id",
        F.concat(*(finder.spans(text) for finder in SEED_FINDERS)).alias("seeds"),
        instances.alias("instances"),
        F.monotonically_increasing_id().alias("row"),
    )
    return materialize(
        matches.withColumn(
            "instances", _with_seed_kinds(F.col("instances"), F.col("seeds"))
        )
    )


def _discover_instances(
    mentions: DataFrame, min_confidence: float, iterations: int
) -> DataFrame:
    """Return each ``instance`` and ``kind`` extracted by trusted patterns after at most ``iterations`` rounds."""
    edges = mentions.select("instance", "kind", F.explode("patterns").alias("pattern"))
    edges = materialize(
        edges.groupBy("pattern", "instance").agg(F.min("kind").alias("kind"))
    )
    seeds = edges.filter("kind is not null").select(
        "instance", "kind", F.lit(1.0).alias("confidence")
    )
    edges = edges.drop("kind")
    extracted = seeds.limit(0)

    def select_best_kind(candidates: DataFrame) -> DataFrame:
        most_confident = F.max(F.struct("confidence", "kind")).alias("best")
        return (
            candidates.groupBy("instance")
            .agg(most_confident)
            .select("instance", "best.kind", "best.confidence")
        )

    def score_kind(kind: str) -> Column:
        support = F.sum(
            F.when(F.col("kind") == kind, F.col("confidence")).otherwise(0.0)
        )
        # Round so that floating-point summation order cannot move a pattern across the threshold.
        confidence = F.round(support / (F.count("*") + PRIOR_MISSES), 9)
        return F.struct(confidence.alias("confidence"), F.lit(kind).alias("kind"))

    total_confidence = 0.0
    for _ in range(iterations):
        labelled_edges = lookup_join(
            edges, select_best_kind(seeds.unionByName(extracted)), ["instance"], "left"
        )
        pattern_scores = labelled_edges.groupBy("pattern").agg(
            F.greatest(*map(score_kind, KINDS)).alias("best")
        )
        trusted_patterns = pattern_scores.select("pattern", "best.*").filter(
            F.col("confidence") >= min_confidence
        )
        propagated = lookup_join(edges, trusted_patterns, ["pattern"]).withColumn(
            "confidence", F.col("confidence") * DAMPING
        )
        extracted = materialize(select_best_kind(propagated))
        previous_total = total_confidence
        total_confidence = extracted.agg(F.zeroifnull(F.sum("confidence"))).first()[0]
        if isclose(total_confidence, previous_total):
            break
    return extracted.select("instance", "kind")


def find_personal_data(
    documents: DataFrame, min_confidence: float = 0.7, iterations: int = 3
) -> DataFrame:
    """Return one row per document: ``doc_id``, ``seeds`` (strict matches) and ``spans`` (seeds plus discovered spans).

    Both are arrays of spans, sorted by kind in ``KINDS`` order and then by start offset. A pattern is trusted once
    its confidence reaches ``min_confidence``, and every occurrence of an instance it extracts is tagged. Patterns
    are scored on distinct instances, so duplicate documents add no weight.

    Each input row produces one output row, even with a null or duplicate id. Null and empty texts have no spans,
    texts are never truncated, and other columns are ignored.
    """
    scanned = _scan_documents(documents)
    mentions = scanned.select("row", F.inline("instances")).withColumn(
        "instance", F.lower("value")
    )
    discovered = _discover_instances(mentions, min_confidence, iterations)
    new_mentions = lookup_join(
        mentions.filter("kind is null").drop("kind", "patterns"),
        discovered,
        ["instance"],
    )
    added_spans = new_mentions.groupBy("row").agg(
        F.collect_list(F.struct("kind", "start", "end", "value")).alias("added")
    )

    def with_sort_key(span: Column) -> Column:
        return F.struct(
            F.array_position(F.lit(list(KINDS)), span["kind"]).alias("rank"),
            span.alias("span"),
        )

    spans = F.sort_array(
        F.transform(
            F.concat("seeds", F.coalesce("added", empty_spans())), with_sort_key
        )
    )["span"]
    return (
        scanned.drop("instances")
        .join(added_spans, "row", "left")
        .select("doc_id", "seeds", spans.alias("spans"))
    )
