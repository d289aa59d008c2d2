"""Detect license notices with a paragraph classifier and confirm the predictions against templates.

A multinomial logistic regression on sparse word n-grams labels each paragraph with a license family or ``unknown``.
Families are trained on reworded, truncated and embedded notices, and ``unknown`` on paragraphs from the corpus itself.
Probabilities are calibrated with a temperature and a bias for ``unknown``, both fitted on held-out examples. A
predicted family is confirmed if the paragraph also contains most of one of that family's notices.
"""

import random
import re
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pictrawl.llm.arrays import (
    Words,
    to_binary_column,
    get_bytes_and_offsets,
    distinct,
    to_list_column,
    offsets_to_parent_indices,
    make_sliced_udf,
)
from pictrawl.llm.corpus import bounded_sample, document_key, whole_text
from pictrawl.llm.license_notices import (
    HARD_NEGATIVES,
    NOTICES,
    NOTICE_PREFIX,
    ALTERNATIVE_PREFIXES,
    FAMILIES_BY_TERMS,
)
from pictrawl.llm.linear import SparseRows, fit_logistic, softmax

UNKNOWN = "unknown"
MAX_NGRAM_WORDS = 3
MAX_BACKGROUND_LINES = 2000
EXAMPLES_PER_FAMILY = 250
MIN_PROBABILITY = 0.5
MIN_COVERAGE = 0.7

_BACKGROUND_CHARS = 2000
_HOLDOUT_INTERVAL = 5
_FINDING_FIELDS = {
    "start": pa.int32(),
    "end": pa.int32(),
    "family": pa.string(),
    "probability": pa.float64(),
    "coverage": pa.float64(),
}
_FINDINGS_SCHEMA = "array<struct<start: int, end: int, family: string, probability: double, coverage: double>>"
# A mid-sentence newline followed by lowercase text (optionally after a comment marker) is a line wrap, not a break.
_PARAGRAPH_END = re.compile(
    rb"\n(?:(?<=[.!?:\n]\n)|(?<=[.!?:\n]\r\n)|(?![ \t#*/;%>-]*+[a-z(\"]))"
)


def _tokenize_words(texts: Sequence[str]) -> list[list[bytes]]:
    words = Words.of(pa.array(texts, pa.string()))
    return to_list_column(words.column(), words.offsets).to_pylist()


@dataclass(frozen=True)
class Templates:
    """Word bigram sets for each license family's notices."""

    pairs: Mapping[str, list[frozenset]]

    @classmethod
    def of(cls, notices: Mapping[str, Sequence[str]]) -> "Templates":
        def build_bigram_sets(texts: Sequence[str]) -> list[frozenset]:
            variants = {
                text.replace(NOTICE_PREFIX, prefix)
                for text in texts
                for prefix in (NOTICE_PREFIX, *ALTERNATIVE_PREFIXES)
            }
            return [
                frozenset(pairwise(words))
                for words in _tokenize_words(sorted(variants))
                if len(words) > 1
            ]

        return cls(
            {family: build_bigram_sets(texts) for family, texts in notices.items()}
        )

    def coverage(self, family: str, words: Sequence[bytes]) -> float:
        """Return the fraction of a notice's bigrams found in ``words``, for the family's best-matching notice."""
        bigrams = set(pairwise(words))
        return max(
            (len(notice & bigrams) / len(notice) for notice in self.pairs[family]),
            default=0.0,
        )


@dataclass(frozen=True)
class WordGrams:
    """N-gram featurizer over ``vocabulary``. ``codes`` lists the known n-grams, each encoded from its word ids."""

    vocabulary: pa.Array
    codes: np.ndarray

    @classmethod
    def learn(cls, texts: Sequence[str]) -> "WordGrams":
        words = Words.of(pa.array(texts, pa.string()))
        featurizer = cls(pc.unique(words.column()), np.zeros(0, np.int64))
        return replace(
            featurizer,
            codes=distinct(
                np.concatenate([codes for _, codes in featurizer._occurrences(words)])
            ),
        )

    def _occurrences(self, words: Words) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the row indices and codes of all n-grams of in-vocabulary words, one n-gram length at a time."""
        word_ids = (
            pc.index_in(words.column(), self.vocabulary)
            .fill_null(-1)
            .to_numpy()
            .astype(np.int64)
            + 1
        )
        continuation_ids = np.append(word_ids, 0)
        continuation_ids[words.offsets] = 0
        positions = np.flatnonzero(word_ids)
        rows = offsets_to_parent_indices(words.offsets)[positions]
        codes = word_ids[positions]
        for _ in range(MAX_NGRAM_WORDS):
            yield rows, codes
            can_extend = continuation_ids[positions + 1] > 0
            positions = positions[can_extend] + 1
            rows = rows[can_extend]
            codes = codes[can_extend] * (len(self.vocabulary) + 1) + word_ids[positions]

    def of(self, texts: pa.Array) -> SparseRows:
        """Return binary n-gram presence features, so that surrounding text does not dilute a notice."""
        rows, codes = map(np.concatenate, zip(*self._occurrences(Words.of(texts))))
        columns = np.searchsorted(self.codes, codes)
        flat_indices = distinct(
            (rows * len(self.codes) + columns)[
                self.codes.take(columns, mode="clip") == codes
            ]
        )
        offsets = np.searchsorted(
            flat_indices, np.arange(len(texts) + 1) * len(self.codes)
        )
        return SparseRows(
            offsets,
            flat_indices % len(self.codes),
            np.ones(len(flat_indices)),
            len(self.codes),
        )


@dataclass(frozen=True)
class LicenseModel:
    """A fitted and calibrated classifier with its templates. ``classes[0]`` is ``unknown``."""

    classes: tuple[str, ...]
    grams: WordGrams
    weights: np.ndarray
    intercepts: np.ndarray
    templates: Templates

    def logits(self, paragraphs: pa.Array) -> np.ndarray:
        """Return logits with one row per paragraph and one column per class."""
        return self.grams.of(paragraphs).times(self.weights) + self.intercepts

    def calibrated(self, paragraphs: pa.Array, labels: np.ndarray) -> "LicenseModel":
        """Return a copy with the temperature and ``unknown`` bias that minimize log loss on these examples."""
        logits = self.logits(paragraphs)
        is_unknown = np.arange(len(self.classes)) == 0

        def log_loss(params: tuple[float, float]) -> float:
            scale, bias = params
            return -np.log(
                softmax(logits * scale + is_unknown * bias)[
                    np.arange(len(labels)), labels
                ]
            ).mean()

        scale, bias = min(
            product(np.geomspace(0.5, 4, 13), np.linspace(-3, 3, 13)), key=log_loss
        )
        intercepts = self.intercepts * scale + is_unknown * bias
        return replace(self, weights=self.weights * scale, intercepts=intercepts)

    def findings(self, texts: pa.Array) -> pa.Array:
        """Return, for each text, the paragraphs whose predicted class is a license family."""
        data, text_offsets = get_bytes_and_offsets(texts)
        paragraph_ends = (
            start + match.end()
            for start, end in pairwise(text_offsets.tolist())
            for match in _PARAGRAPH_END.finditer(data[start:end])
        )
        boundaries = distinct(
            np.append(text_offsets, np.fromiter(paragraph_ends, np.int64))
        )
        probabilities = softmax(self.logits(to_binary_column(data, boundaries)))
        positive_indices = np.flatnonzero(probabilities.argmax(axis=1))
        offsets = np.searchsorted(boundaries[positive_indices], text_offsets)
        findings = []
        for row in np.flatnonzero(np.diff(offsets)):
            byte_offset, end = text_offsets[row], 0
            for index in positive_indices[offsets[row] : offsets[row + 1]]:
                start = end + len(str(data[byte_offset : boundaries[index]], "utf-8"))
                paragraph = str(
                    data[boundaries[index] : boundaries[index + 1]], "utf-8"
                ).rstrip()
                byte_offset, end = boundaries[index] + len(
                    paragraph.encode()
                ), start + len(paragraph)
                family = self.classes[probabilities[index].argmax()]
                coverage = self.templates.coverage(
                    family, _tokenize_words([paragraph])[0]
                )
                findings.append(
                    (start, end, family, probabilities[index].max(), coverage)
                )
        return to_list_column(pa.array(findings, pa.struct(_FINDING_FIELDS)), offsets)


def _sample_background_lines(
    documents: DataFrame, templates: Templates, max_background: int
) -> list[str]:
    """Take one line per document from a bounded sample, excluding lines that contain a notice."""
    lines = F.split(whole_text(), "\n")
    line = F.get(
        lines, F.pmod(F.xxhash64(whole_text()), F.size(lines)).cast("int")
    ).substr(1, _BACKGROUND_CHARS)
    sample = bounded_sample(
        documents.select(document_key(), line.alias("line")),
        ["identity"],
        max_background,
    )
    sample = sorted(set(sample.toArrow()["line"].to_pylist()))
    return [
        line
        for line, words in zip(sample, _tokenize_words(sample))
        if all(
            templates.coverage(family, words) < MIN_COVERAGE
            for family in templates.pairs
        )
    ]


def _augment_notice(notice: str, background: Sequence[str], rng: random.Random) -> str:
    """Return a realistic variant of a notice by randomly changing its prefix, dropping words or adding context."""
    words = notice.replace(
        NOTICE_PREFIX, rng.choice((NOTICE_PREFIX, NOTICE_PREFIX, *ALTERNATIVE_PREFIXES))
    ).split()
    if len(words) > 12:
        words = [
            word
            for word in words[: rng.randint(len(words) * 2 // 3, len(words))]
            if rng.random() > 0.02
        ]
    before, after = (
        rng.choice(background) if rng.random() < 0.25 else "" for _ in range(2)
    )
    return " ".join([before, *words, after])


def fit_licenses(
    documents: DataFrame,
    notices: Mapping[str, Sequence[str]] = NOTICES,
    max_background: int = MAX_BACKGROUND_LINES,
) -> LicenseModel:
    """Train a classifier for the families in ``notices``, with up to ``max_background`` corpus lines as ``unknown``.

    Lines are sampled by hash and truncated to 2,000 characters.
    If ``documents`` is empty, ``unknown`` is trained on the built-in hard negatives only.
    """
    templates = Templates.of(notices)
    rng = random.Random(0)
    background = ["", *_sample_background_lines(documents, templates, max_background)]
    texts_by_class = [HARD_NEGATIVES, *notices.values()]
    examples = [(0, line) for line in background] + [
        (label, _augment_notice(texts[i % len(texts)], background, rng))
        for label, texts in enumerate(texts_by_class)
        for i in range(EXAMPLES_PER_FAMILY)
    ]
    rng.shuffle(examples)
    table = pa.table(dict(zip(("label", "text"), zip(*examples))))
    is_holdout = np.arange(len(table)) % _HOLDOUT_INTERVAL == 0

    prefixes = NOTICE_PREFIX, *ALTERNATIVE_PREFIXES
    featurizer = WordGrams.learn(
        [
            text.replace(NOTICE_PREFIX, prefix)
            for texts in texts_by_class
            for text in texts
            for prefix in prefixes
        ]
    )
    train_df = documents.sparkSession.createDataFrame(table.filter(~is_holdout))
    weights, intercepts = fit_logistic(
        train_df, featurizer.of, "multinomial", penalty=1e-3, steps=40
    )
    model = LicenseModel(
        (UNKNOWN, *notices), featurizer, weights, intercepts, templates
    )
    return model.calibrated(
        table["text"].filter(is_holdout).combine_chunks(),
        table["label"].to_numpy()[is_holdout],
    )


def find_licenses(
    documents: DataFrame,
    model: LicenseModel,
    min_probability: float = MIN_PROBABILITY,
    min_coverage: float = MIN_COVERAGE,
) -> DataFrame:
    """Return each document's ``doc_id``, ``findings``, confirmed ``families`` and their strictest ``terms``.

    A finding is a paragraph (``start`` and exclusive ``end`` in code points) with its ``family``, the calibrated
    ``probability``, the ``coverage`` of the best-matching notice, and a ``confirmed`` flag set if both meet their
    thresholds. ``terms`` is a key of ``FAMILIES_BY_TERMS``, or ``unknown`` if no confirmed family is listed there.
    Each paragraph gets one family, with ties broken by the model's class order.

    Every input row produces one output row, even with a null or duplicate id. Null and empty texts have no findings,
    all paragraphs are classified regardless of text length, and other columns are ignored.
    """
    findings = F.transform(
        make_sliced_udf(model.findings, _FINDINGS_SCHEMA)(whole_text()),
        lambda finding: finding.withField(
            "confirmed",
            (finding["probability"] >= min_probability)
            & (finding["coverage"] >= min_coverage),
        ),
    )
    families = F.sort_array(
        F.array_distinct(
            F.filter("findings", lambda finding: finding["confirmed"])["family"]
        )
    )
    terms_strictest_first = (
        F.when(F.arrays_overlap("families", F.lit(list(members))), name)
        for name, members in reversed(FAMILIES_BY_TERMS.items())
    )
    findings_df = documents.select("doc_id", findings.alias("findings")).withColumn(
        "families", families
    )
    return findings_df.withColumn(
        "terms", F.coalesce(*terms_strictest_first, F.lit(UNKNOWN))
    )
