"""License notice detection using a positional inverted index of each template's rarest words.

Each indexed word in a text votes for candidate template start positions. A candidate with at least
two votes matches if the surrounding region contains the template's key phrases and most of its
word weight. The index is a literal in the query plan, so a scan is a single pass with no shuffle or
Python UDF.
"""

import math
import re
from collections import Counter, defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logtimeline.llm.frames import nested_literal, unpack_row, pack_row
from logtimeline.llm.license_templates import TEMPLATES, LicenseTemplate

# All non-alphanumeric ASCII characters. Java matches an explicit list much faster than ranges.
_SEPARATOR_CHARS = "".join(
    rf"\x{code:02X}" for code in range(128) if not chr(code).isalnum()
)
_SEPARATOR_PATTERN = f"[{_SEPARATOR_CHARS}]+"
_TEMPLATES_TYPE = """array<struct<
    label: string, words: array<string>, weights: array<double>, key_phrases: array<string>>>"""
_POSTINGS_TYPE = "map<string, array<struct<template: long, offset: long>>>"
# Cap the index size because it is serialized with every task.
MAX_TEMPLATE_WORDS = 200_000


@dataclass(frozen=True)
class LicenseIndex:
    """Templates with their word weights, and positional postings for their rare words."""

    templates: list[dict]
    postings: dict[str, list[dict]]


def build_license_index(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    rare_words: int = 4,
) -> LicenseIndex:
    """Build the index, weighting template words by their IDF across all documents and templates.

    Each template is indexed by its `rare_words` rarest words and by the two rarest words of each
    key phrase, so a text that contains the key phrases always gets enough votes to be a candidate.
    """
    template_words = [_tokenize_string(template.text) for template in templates]
    if not 0 < sum(map(len, template_words)) <= MAX_TEMPLATE_WORDS:
        raise ValueError(
            f"The templates must have 1 to {MAX_TEMPLATE_WORDS} words in all"
        )
    idf = _compute_idf(docs, template_words)

    entries, postings = [], defaultdict(list)
    for template_id, (template, words) in enumerate(zip(templates, template_words)):
        phrases = [_tokenize_string(phrase) for phrase in template.key_phrases] or [
            words
        ]
        offsets_by_idf = sorted(
            range(len(words)), key=lambda offset: -idf[words[offset]]
        )
        indexed_offsets = set(offsets_by_idf[:rare_words])
        for phrase in phrases:
            span = _phrase_offsets(phrase, words)
            indexed_offsets.update(
                [offset for offset in offsets_by_idf if offset in span][:2]
            )
        for offset in sorted(indexed_offsets):
            postings[words[offset]].append({"template": template_id, "offset": offset})
        entries.append(
            {
                "label": template.label,
                "words": words,
                "weights": [idf[word] for word in words],
                "key_phrases": [f" {' '.join(phrase)} " for phrase in phrases],
            }
        )
    return LicenseIndex(entries, dict(postings))


def scan_licenses(
    docs: DataFrame, index: LicenseIndex, min_score: float = 0.5, slop: int = 4
) -> DataFrame:
    """Add `n_words` and the license `notices` found anywhere in each text.

    Matching is case-insensitive, and text is tokenized on non-alphanumeric ASCII characters.

    Args:
        min_score: the minimum fraction of a template's word weight that a notice must match.
        slop: how far, in words, insertions and deletions may shift the parts of a notice.

    Returns:
        One row per input row, including duplicates. Null text has no words, and empty input
        produces empty output. Each notice has a `template` index, a `label`, a zero-based `start`
        word offset, a `score`, and a `verbatim` flag. Notices are sorted by start and template and
        may overlap. A notice with insertions or deletions can match at several start offsets.
    """
    templates = nested_literal(index.templates, _TEMPLATES_TYPE)
    words = F.col("words")

    def build_candidate(alignment: Column) -> Column:
        template_id = F.pmod(alignment, F.lit(len(index.templates))).cast("int")
        start = ((alignment - template_id) / len(index.templates)).cast("int")
        offsets = F.sequence(
            start - slop, start + F.size(templates[template_id].words) + slop - 1
        )
        return F.struct(
            template_id.alias("number"),
            start.alias("start"),
            templates[template_id].alias("template"),
            F.transform(offsets, lambda offset: F.get(words, offset)).alias("region"),
        )

    def has_key_phrases(candidate: Column) -> Column:
        region = F.concat(F.lit(" "), F.array_join(candidate.region, " "), F.lit(" "))
        return F.forall(
            candidate.template.key_phrases, lambda phrase: region.contains(phrase)
        )

    def build_notice(match: Column) -> Column:
        template = match.template
        aligned_words = F.slice(match.region, slop + 1, F.size(template.words))
        matched_weights = F.zip_with(
            template.words,
            template.weights,
            lambda word, weight: F.when(
                F.array_contains(match.region, word), weight
            ).otherwise(0),
        )
        return F.struct(
            match.number.alias("template"),
            template.label.alias("label"),
            F.greatest(match.start, F.lit(0)).cast("long").alias("start"),
            (_array_sum(matched_weights) / _array_sum(template.weights)).alias("score"),
            (aligned_words == template.words).alias("verbatim"),
        )

    candidates = F.transform(_candidate_alignments(words, index), build_candidate)
    notices = F.transform(F.filter(candidates, has_key_phrases), build_notice)
    return unpack_row(
        docs.select(pack_row(), _tokenize_column(F.col("text")).alias("words")),
        n_words=F.size(words).cast("long"),
        notices=F.filter(notices, lambda notice: notice.score >= min_score),
    )


def _candidate_alignments(words: Column, index: LicenseIndex) -> Column:
    """Return alignments with at least two votes, encoded as start * num_templates + template."""
    postings = nested_literal(index.postings, _POSTINGS_TYPE)

    def get_word_votes(word: Column, position: Column) -> Column:
        def encode_alignment(posting: Column) -> Column:
            return (position - posting.offset) * len(index.templates) + posting.template

        return F.when(
            word.isin(*index.postings), F.transform(postings[word], encode_alignment)
        )

    def find_repeated_votes(votes: Column) -> Column:
        return F.array_distinct(
            F.filter(votes, lambda vote, i: vote == F.get(votes, i + 1))
        )

    votes = F.sort_array(F.flatten(F.array_compact(F.transform(words, get_word_votes))))
    # Bind the votes to a lambda argument so they are evaluated once rather than per comparison.
    return F.transform(F.array(votes), find_repeated_votes)[0]


def _compute_idf(
    docs: DataFrame, template_words: list[list[str]]
) -> Mapping[str, float]:
    doc_freqs = Counter(word for words in template_words for word in set(words))
    in_vocab = F.filter(
        _tokenize_column(F.col("text")), lambda word: word.isin(*doc_freqs)
    )
    # Words are never empty, so an empty-string sentinel counts the documents in the same pass.
    terms = docs.select(
        F.explode(F.array_append(F.array_distinct(in_vocab), "")).alias("word")
    )
    doc_freqs.update(dict(terms.groupBy("word").count().collect()))
    num_docs = doc_freqs.pop("", 0) + len(template_words)
    return {word: math.log(1 + num_docs / count) for word, count in doc_freqs.items()}


def _phrase_offsets(phrase: list[str], words: list[str]) -> range:
    for start in range(len(words)):
        if len(phrase) > 1 and words[start : start + len(phrase)] == phrase:
            return range(start, start + len(phrase))
    raise ValueError(
        f"A key phrase must be two or more words of its template: {' '.join(phrase)}"
    )


def _tokenize_column(text: Column) -> Column:
    return F.array_remove(
        F.split(F.lower(F.coalesce(text, F.lit(""))), _SEPARATOR_PATTERN), ""
    )


def _tokenize_string(text: str) -> list[str]:
    return [word for word in re.split(_SEPARATOR_PATTERN, text.lower()) if word]


def _array_sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)
