"""Plain Python reference implementations of the operators, processing one document at a time."""

import re
import struct
import zlib
from collections import Counter
from functools import cache
from hashlib import sha256
from itertools import combinations

from tokenizers import Tokenizer

from pictrawl.llm.corpus import read_tokenizer


def _extract_digits(match: re.Match) -> list[int]:
    return [int(digit) for digit in re.findall("[0-9]", match[0])]


def _passes_luhn(digits: list[int]) -> bool:
    return (
        sum(digits[::-2]) + sum(sum(divmod(2 * digit, 10)) for digit in digits[-2::-2])
    ) % 10 == 0


PII_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda match: max(map(float, match[0].split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda match: 13 <= len(_extract_digits(match)) <= 19
        and _passes_luhn(_extract_digits(match)),
    ),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda match: 9 <= len(_extract_digits(match)) <= 15,
    ),
}
SECRET_RULES = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        lambda match: len(match[2]) >= 6,
    ),
    "access": ("AKIA[A-Z0-9]+", lambda match: len(match[0]) >= 20),
    "hex": ("[0-9a-f]+", lambda match: len(match[0]) >= 24),
}


def digest(parts: list[str]) -> str:
    return sha256(",".join(parts).encode()).hexdigest()


def spans(text: str | None, rules: dict) -> list[tuple[str, int, int]]:
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in rules.items()
        if text and (kind != "email" or "@" in text)
        for match in re.finditer(pattern, text)
        if is_valid(match)
    ]


def build_span_reports(rows: list[tuple], rules: dict, by_start: bool) -> list[tuple]:
    """Return each document's ID, match count per kind and span digest."""
    reports = []
    for doc_id, text, *_ in rows:
        matches = sorted(spans(text, rules), key=lambda span: by_start and span[1])
        counts = Counter(kind for kind, _, _ in matches)
        serialized_spans = [":".join(map(str, span)) for span in matches]
        reports.append(
            (doc_id, *(counts[kind] for kind in rules), digest(serialized_spans))
        )
    return reports


@cache
def _tokenizer() -> Tokenizer:
    return Tokenizer.from_str(read_tokenizer())


def encode_text(text: str | None) -> list[int]:
    return _tokenizer().encode(text or "", add_special_tokens=False).ids


def build_token_stream(rows: list[tuple]) -> list[tuple]:
    """Return each document's ID, offset in the token stream, token count and checksum."""
    stream, offset = [], 0
    for doc_id, text, *_ in sorted(rows, key=lambda row: row[0]):
        ids = [*encode_text(text), 2]
        stream.append(
            (doc_id, offset, len(ids), zlib.crc32(struct.pack(f"<{len(ids)}I", *ids)))
        )
        offset += len(ids)
    return stream


def split_normalized_words(text: str | None) -> list[str]:
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )


def compute_benchmark_overlap(
    rows: list[tuple], items: list[tuple], ngram_size: int = 10
) -> list[tuple]:
    """Return each document's ID, total and matched word counts, matched item count and digest, and contamination flag."""
    ngram_index = {}
    for item_id, text in items:
        words = split_normalized_words(text)
        for start in range(max(len(words) - ngram_size + 1, bool(words))):
            ngram_index.setdefault(tuple(words[start : start + ngram_size]), set()).add(
                item_id
            )
    lengths, reports = set(map(len, ngram_index)), []
    for doc_id, text, *_ in rows:
        words = split_normalized_words(text)
        hit_positions = set()
        item_ids = set()
        for length in lengths:
            for start in range(len(words) - length + 1):
                if ids := ngram_index.get(tuple(words[start : start + length])):
                    hit_positions.update(range(start, start + length))
                    item_ids |= ids - {None}
        reports.append(
            (
                doc_id,
                len(words),
                len(hit_positions),
                len(item_ids),
                digest(sorted(map(str, item_ids))),
                bool(hit_positions),
            )
        )
    return reports


def compute_mix_targets(
    rows: list[tuple], weights: tuple = (5, 2, 1), max_copies: int = 3
) -> dict:
    """Return each source's current and target word counts."""
    sizes = Counter()
    for _, text, source in rows:
        sizes[source] += len((text or "").encode().split())
    sources = sorted(sizes, key=lambda source: (source is None, source))
    remaining_weights, targets = {
        source: weights[index % len(weights)] for index, source in enumerate(sources)
    }, {}
    while remaining_weights:
        scale = (sizes.total() - sum(targets.values())) / sum(
            remaining_weights.values()
        )
        caps = {source: max_copies * sizes[source] for source in remaining_weights}
        capped_targets = {
            source: cap
            for source, cap in caps.items()
            if scale * remaining_weights[source] > cap
        }
        targets |= capped_targets or {
            source: scale * weight for source, weight in remaining_weights.items()
        }
        remaining_weights = {
            source: weight
            for source, weight in remaining_weights.items()
            if source not in targets
        }
    return {source: (sizes[source], targets[source]) for source in sizes}


def edit_distance(left: list, right: list) -> int:
    previous = list(range(len(right) + 1))
    for row, left_item in enumerate(left, 1):
        current = [row]
        for column, right_item in enumerate(right):
            current.append(
                min(
                    previous[column] + (left_item != right_item),
                    previous[column + 1] + 1,
                    current[-1] + 1,
                )
            )
        previous = current
    return previous[-1]


def find_connected_components(nodes: list, edges: list[tuple]) -> dict:
    """Map each node to the smallest node in its connected component."""
    components = {node: {node} for node in nodes}
    for left, right in edges:
        if components[left] is not components[right]:
            components |= dict.fromkeys(
                merged := components[left] | components[right], merged
            )
    return {node: min(component) for node, component in components.items()}


def find_duplicate_clusters(rows: list[tuple]) -> dict:
    """Map each document to its cluster, using the exact edit distance of all pairs that share enough shingles."""
    shingles = {}
    for doc_id, text, *_ in rows:
        words = split_normalized_words((text or "").lower())
        starts = range(max(len(words) - 4, 1))
        shingles[doc_id] = [
            hash(tuple(words[start : start + 5]) or text or "") for start in starts
        ]
    shingle_sets = {doc_id: set(sequence) for doc_id, sequence in shingles.items()}

    def is_near_duplicate(left_id: int, right_id: int) -> bool:
        left = shingles[left_id]
        right = shingles[right_id]
        max_len = max(len(left), len(right))
        if (
            shingle_sets[left_id].isdisjoint(shingle_sets[right_id])
            or (Counter(left) & Counter(right)).total() * 5 < max_len * 4
        ):
            return False
        return left == right or edit_distance(left, right) * 5 <= max_len

    return find_connected_components(
        list(shingles),
        [pair for pair in combinations(shingles, 2) if is_near_duplicate(*pair)],
    )
