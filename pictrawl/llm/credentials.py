"""Detect leaked credentials, including multi-part credentials whose parts are inconclusive on their own.

A credential has up to three parts: an identifier, a secret and an endpoint. Strong matches are always reported.
Weak matches (user names, hosts, random-looking strings) are too common for that, so they are reported only if an
interval join links them to a nearby complementary part in the same scope: a secret to an identifier or an endpoint,
and vice versa. Implemented entirely with DataFrame operations.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pictrawl.functions.text import evaluate_once as let
from pictrawl.llm.corpus import whole_text
from pictrawl.llm.spans import (
    SpanFinder,
    sort_by_start,
    empty_spans,
    running_totals,
    span,
)
from pictrawl.workspace import materialize

_ASSIGNMENT_OPERATORS = (":", "=")
_ASSIGNMENT = r"""["']?\x20*+[:=]\x20*+["']?"""
_ASSIGNED_SECRET = (
    rf"(?i)(password|passwd|secret|token|api_?key){_ASSIGNMENT}([A-Za-z0-9+/_.=-]+)"
)
_SERVICES = "postgres(?:ql)?|mysql|mongodb|redis|amqps?|s?ftp|ssh|smtp|ldaps?"
_HOST = r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)*+(?::[0-9]{2,5})?"


def _make_setting_finder(kind: str, key_pattern: str) -> SpanFinder:
    return SpanFinder(
        kind,
        rf"""(?i)(?<![a-z])(?:{key_pattern}){_ASSIGNMENT}[^\s"',;&]++""",
        needs=_ASSIGNMENT_OPERATORS,
    )


def _has_long_value(assignment: Column) -> Column:
    return F.length(F.regexp_extract(assignment, _ASSIGNED_SECRET, 2)) >= 6


def _looks_random(value: Column) -> Column:
    is_mixed = value.rlike("[a-z]") & value.rlike("[A-Z]") & value.rlike("[0-9]")
    return is_mixed & (F.size(F.array_distinct(F.split(value, ""))) >= 16)


STRONG_FINDERS = (
    SpanFinder("assign", _ASSIGNED_SECRET, _has_long_value, _ASSIGNMENT_OPERATORS),
    SpanFinder("access", "AKIA[A-Z0-9]{16,}+", needs=("AKIA",)),
    SpanFinder("hex", "[0-9a-f]{24,}+"),
)
WEAK_FINDERS = (
    _make_setting_finder(
        "account",
        "user(?:_?name|_?id)?|login|account(?:_?name|_?sid)?|(?:client|app|key)_?id",
    ),
    _make_setting_finder("passphrase", "pass(?:word|wd|phrase)?|pwd|pin|key|auth"),
    SpanFinder("random", "[A-Za-z0-9+/_-]{24,}+={0,2}", _looks_random),
    _make_setting_finder("host", "host(?:name)?|server|endpoint"),
    SpanFinder(
        "service",
        rf"(?:(?:{_SERVICES})://|https?://(?=api\.))(?![^\s/@]*+@){_HOST}",
        needs=("://",),
    ),
    # The user and password in scheme://user:password@host.
    SpanFinder("url_user", r"(?<=://)[^\s:/@]++(?=:[^\s:/@]++@)", needs=("://",)),
    SpanFinder("url_password", r"(?<=:)(?<!mailto:)[^\s:/@]++(?=@)", needs=("://",)),
)
STRONG_KINDS = tuple(finder.kind for finder in STRONG_FINDERS)
ROLES = {
    "identifier": ("access", "account", "url_user"),
    "secret": ("assign", "hex", "passphrase", "random", "url_password"),
    "endpoint": ("host", "service"),
}
# A scope ends at a blank line, a config section header or a line of dashes.
_SCOPE_END_FINDER = SpanFinder(
    "scope", r"\n[ \t\r]*+(?:\[[^\[\]\n]*+\]|-{3,}+)?[ \t\r]*+(?=\n)"
)


def _get_role(kind: Column) -> Column:
    return F.coalesce(
        *(F.when(kind.isin(*kinds), role) for role, kinds in ROLES.items())
    )


def _assign_scopes(parts: Column, text: Column) -> Column:
    """Add a ``scope`` field to each part, holding the index of the scope it starts in."""

    def add_scope_ids(spans: Column) -> Column:
        end_flags = F.transform(
            spans, lambda x: (x["kind"] == _SCOPE_END_FINDER.kind).cast("int")
        )
        return F.zip_with(
            spans,
            running_totals(end_flags),
            lambda x, scope: x.withField("scope", scope),
        )

    scoped_spans = let(
        sort_by_start(F.concat(parts, _SCOPE_END_FINDER.spans(text))), add_scope_ids
    )
    return F.filter(scoped_spans, lambda x: x["kind"] != _SCOPE_END_FINDER.kind)


def _scan_documents(documents: DataFrame) -> DataFrame:
    """Extract each document's ``strong`` matches, and all ``parts`` if it has several. Only this step reads text."""
    text = F.col("text")
    matches = documents.select("doc_id", whole_text().alias("text")).select(
        "doc_id",
        "text",
        sort_by_start(
            F.concat(*(finder.spans(text) for finder in STRONG_FINDERS))
        ).alias("strong"),
        F.concat(*(finder.spans(text) for finder in WEAK_FINDERS)).alias("weak"),
        F.monotonically_increasing_id().alias("row"),
    )
    parts = F.concat("strong", "weak")
    scoped_parts = F.when(F.size(parts) > 1, _assign_scopes(parts, text))
    return materialize(
        matches.select("row", "doc_id", "strong", scoped_parts.alias("parts"))
    )


def _join_nearby_parts(parts: DataFrame, max_gap: int) -> DataFrame:
    """Pair each ``part`` with every ``other`` part in the same scope that is at most ``max_gap`` characters away.

    This is a binned range join with a bin size of ``max_gap``. Matches of the same kind do not overlap, so the number
    of matches per bin is bounded regardless of document length.
    """
    part, other = F.col("part"), F.col("other")

    def explode_bins(alias: str, margin: int) -> DataFrame:
        bins = F.sequence(
            F.floor((part["start"] - margin) / max_gap),
            F.floor((part["end"] + margin) / max_gap),
        )
        return parts.select(
            "row",
            part["scope"].alias("scope"),
            F.explode(bins).alias("cell"),
            part.alias(alias),
        )

    gap = F.greatest(other["start"] - part["end"], part["start"] - other["end"])
    pairs = explode_bins("part", max_gap).join(
        explode_bins("other", 0), ["row", "scope", "cell"]
    )
    return pairs.withColumn("gap", gap).filter(
        (F.col("gap") <= max_gap) & (part != other)
    )


def _link_nearest_partners(parts: DataFrame, max_gap: int) -> DataFrame:
    """Link each ``part`` to its nearest complementary ``partner``, dropping parts that have none."""
    part = F.col("part")
    other = F.col("other")
    overlaps = F.col("gap") < 0
    is_complementary = (
        (_get_role(part["kind"]) == "secret") != (_get_role(other["kind"]) == "secret")
    ) & ~overlaps
    duplicates_strong = (
        overlaps & other["kind"].isin(*STRONG_KINDS) & ~part["kind"].isin(*STRONG_KINDS)
    )
    candidates = (
        _join_nearby_parts(parts, max_gap)
        .groupBy("row", "part")
        .agg(
            F.min(F.when(is_complementary, F.struct("gap", "other")))["other"].alias(
                "partner"
            ),
            F.bool_or(duplicates_strong).alias("repeats_strong"),
        )
    )
    return candidates.filter("partner is not null and not repeats_strong")


def find_credentials(documents: DataFrame, max_gap: int = 200) -> DataFrame:
    """Return each document's ``doc_id``, ``strong`` matches, ``spans`` (strong plus linked weak matches) and ``links``.

    Spans are sorted by start offset, with strong kinds first, in ``STRONG_KINDS`` order. The span of a setting covers
    both its key and its value. ``links`` pairs each linked ``part`` with its nearest complementary ``partner``, at
    most ``max_gap`` characters away.

    Each input row produces one output row, even with a null or duplicate id, and parts are never linked across rows.
    Null and empty texts have no spans, texts are never truncated, and other columns are ignored.
    """
    if max_gap < 1:
        raise ValueError(f"the reach must be at least 1, not {max_gap}")

    def drop_scope(name: str) -> Column:
        return span(
            *(F.col(name)[field] for field in ("kind", "start", "end", "value"))
        ).alias(name)

    scanned = _scan_documents(documents)
    links = _link_nearest_partners(
        scanned.select("row", F.explode("parts").alias("part")), max_gap
    )
    links = links.groupBy("row").agg(
        F.collect_list(F.struct(drop_scope("part"), drop_scope("partner"))).alias(
            "links"
        )
    )
    joined = scanned.drop("parts").join(links, "row", "left")
    joined = joined.withColumn("links", F.sort_array(F.coalesce("links", F.array())))
    weak_spans = F.filter(F.col("links.part"), lambda x: ~x["kind"].isin(*STRONG_KINDS))
    spans = sort_by_start(F.concat("strong", F.coalesce(weak_spans, empty_spans())))
    return joined.select("doc_id", "strong", spans.alias("spans"), "links")
