"""Licence detection using a positional index of the rarest words in each notice.

For each notice's first key phrase, the index stores the offsets of the two words with the highest
inverse document frequency (IDF). Each occurrence of an indexed word in a file implies a candidate
start position for the phrase, and the notice is verified only where both words imply the same
position. The phrase is required for a match, so the index has no false negatives.

The index scales with the number of notices and is a literal in the plan, so a scan needs no shuffle.
"""

from __future__ import annotations

import json
import math
import re
from collections import defaultdict
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.expressions import (
    ascii_lower,
    bind,
    or_empty,
    integer_divide,
    total,
    words,
)
from tillhouse.llm.notices import NOTICES, Notice
from tillhouse.llm.rows import with_derived_columns

# A word is a run of digits, lowercase ASCII letters and non-ASCII characters.
WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

# Position tolerance, in words, for the rest of a notice relative to its first key phrase.
SLACK = 3

_TEMPLATE_TYPE = (
    "array<struct<label: string, words: array<string>, weights: array<double>,"
    " lead: array<string>, lead_at: int, phrases: array<string>>>"
)


def _tokenize_file() -> Column:
    return words(ascii_lower(or_empty("text")), WORD_PATTERN)


def _tokenize_notice(text: str) -> list[str]:
    return re.findall(WORD_PATTERN, text.encode().lower().decode())


def _typed_literal(value: object, schema: str) -> Column:
    return F.from_json(F.lit(json.dumps(value)), schema)


def compute_idf(
    docs: DataFrame, notices: Sequence[Notice] = NOTICES
) -> dict[str, float]:
    """Compute the inverse document frequency over `docs` of each word in the notices."""
    vocabulary = sorted(
        {word for notice in notices for word in _tokenize_notice(notice.wording)}
    )
    doc_words = F.array_distinct(
        F.filter(_tokenize_file(), lambda word: word.isin(vocabulary))
    )
    # Words are never empty, so an empty-string sentinel counts the documents in the same pass.
    by_word = docs.select(
        F.explode(F.array_append(doc_words, "")).alias("word")
    ).groupBy("word")
    doc_freqs = dict(by_word.count().collect())
    n_docs = doc_freqs.get("", 0)
    return {
        word: math.log((n_docs + 2) / (doc_freqs.get(word, 0) + 1))
        for word in vocabulary
    }


def with_licences(
    docs: DataFrame,
    notices: Sequence[Notice] = NOTICES,
    idf: Mapping[str, float] | None = None,
) -> DataFrame:
    """Add each text's `n_words`, licence notice `matches`, their `labels` and the highest `score`.

    A notice matches wherever its first key phrase occurs verbatim with its other key phrases
    nearby. Each match has `notice` (the notice's index), `label`, `start` (the phrase's zero-based
    word offset) and `score` (the `idf`-weighted fraction of the notice's words found near their
    expected positions). `idf` defaults to `compute_idf` over `docs` and only affects the scores.

    Matches may overlap and are ordered by start, then notice; labels are distinct and sorted. Null
    text is treated as empty, and a text with no matches scores 0. Rows are scanned independently.
    """
    idf = idf or compute_idf(docs, notices)
    templates = [_build_template(notice, idf) for notice in notices]

    def scan(tokens: Column) -> Column:
        matches = _find_matches(tokens, templates, idf)
        return F.struct(
            F.size(tokens).cast("long").alias("n_words"), matches.alias("matches")
        )

    return with_derived_columns(
        docs,
        bind(_tokenize_file(), scan),
        lambda result: {
            "n_words": result.n_words,
            "matches": result.matches,
            "labels": F.sort_array(F.array_distinct(result.matches.label)),
            "score": F.coalesce(F.array_max(result.matches.score), F.lit(0.0)),
        },
    )


def _build_template(notice: Notice, idf: Mapping[str, float]) -> dict:
    phrases = [
        _tokenize_notice(phrase) for phrase in re.findall(r"\[(.*?)\]", notice.wording)
    ]
    if not phrases or not all(phrases):
        raise ValueError(
            f"The notice for {notice.label} needs a key phrase in brackets"
        )
    tokens = _tokenize_notice(notice.wording)
    return {
        "label": notice.label,
        "words": tokens,
        "weights": [idf[word] for word in tokens],
        "lead": phrases[0],
        "lead_at": len(_tokenize_notice(notice.wording.partition("[")[0])),
        "phrases": [f" {' '.join(phrase)} " for phrase in phrases[1:]],
    }


def _build_postings(
    templates: list[dict], idf: Mapping[str, float], rank: int
) -> dict[str, list]:
    """Index the offset of the word with the given IDF `rank` in each template's first key phrase."""
    postings = defaultdict(list)
    for notice_id, template in enumerate(templates):
        ranked_words = sorted(
            enumerate(template["lead"]), key=lambda entry: -idf[entry[1]]
        )
        offset, word = ranked_words[min(rank, len(ranked_words) - 1)]
        postings[word].append({"notice": notice_id, "offset": offset})
    return postings


def _find_matches(
    tokens: Column, templates: list[dict], idf: Mapping[str, float]
) -> Column:
    """Find matches, encoding each (start, notice) as one integer so Spark intersects by hashing."""
    rarest, second_rarest = (_build_postings(templates, idf, rank) for rank in (0, 1))
    indexed_words = sorted({*rarest, *second_rarest})
    n_notices = len(templates)

    def get_candidates(positions: Column, postings: dict[str, list]) -> Column:
        index = _typed_literal(
            postings, "map<string, array<struct<notice: long, offset: long>>>"
        )

        def encode_candidates(position: Column) -> Column:
            entries = F.try_element_at(index, tokens[position])
            return F.transform(
                entries, lambda p: (position - p.offset) * n_notices + p.notice
            )

        return F.flatten(F.array_compact(F.transform(positions, encode_candidates)))

    def verify_candidate(candidate: Column) -> Column:
        notice_id = (candidate % n_notices).cast("int")
        start = integer_divide(candidate, n_notices).cast("int")
        template = _typed_literal(templates, _TEMPLATE_TYPE)[notice_id]
        return bind(
            template,
            lambda bound_template: _verify_match(
                tokens, bound_template, notice_id, start
            ),
        )

    positions = F.array_compact(
        F.transform(tokens, lambda word, i: F.when(word.isin(indexed_words), i))
    )
    intersection = bind(
        positions,
        lambda pos: F.array_intersect(
            get_candidates(pos, rarest), get_candidates(pos, second_rarest)
        ),
    )
    candidates = F.sort_array(F.filter(intersection, lambda candidate: candidate >= 0))
    return F.array_compact(F.transform(candidates, verify_candidate))


def _verify_match(
    tokens: Column, template: Column, notice_id: Column, start: Column
) -> Column:
    """Return a match struct if the template matches with its first key phrase at `start`, or null."""
    notice_start = start - template.lead_at

    def slice_with_slack(offset: Column, length: Column | int) -> Column:
        slice_start = F.greatest(offset - SLACK, F.lit(0))
        return F.slice(
            tokens,
            slice_start + 1,
            F.greatest(offset + length + SLACK - slice_start, F.lit(0)),
        )

    def score_word(weight: Column, i: Column) -> Column:
        is_matched = F.array_contains(
            slice_with_slack(notice_start + i, 1), template.words[i]
        )
        return F.when(is_matched, weight).otherwise(0.0)

    region = F.concat_ws(
        " ",
        F.lit(""),
        slice_with_slack(notice_start, F.size(template.words)),
        F.lit(""),
    )
    has_first_phrase = (
        F.slice(tokens, start + 1, F.size(template.lead)) == template.lead
    )
    has_other_phrases = F.forall(
        template.phrases, lambda phrase: F.contains(region, phrase)
    )
    matched_weight = total(F.transform(template.weights, score_word), "double")
    match = F.struct(
        notice_id.alias("notice"),
        template.label.alias("label"),
        start.cast("long").alias("start"),
        (matched_weight / total(template.weights, "double")).alias("score"),
    )
    return F.when(has_first_phrase & has_other_phrases, match)
