"""Detect license texts and notices using the Dice coefficient over word bigrams.

A license is usually a small part of a document, so each template is compared with *passages*: every
sequence of whole sentences or lines, and every sequence of words that spans the template. A word
sequence spans a template if it starts and ends with template bigrams, and either those are the
template's first and last bigrams or it has at least as many bigrams as the template. This prevents
a fragment such as "released under the" from matching as a notice.

Candidates are pruned by size: a Dice coefficient of ``t`` requires set sizes within a factor of
``t / (2 - t)``. The scan runs in a single pass over the rows, with no shuffle.
"""

import tomllib
from collections.abc import Sequence
from importlib.resources import files

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_contains,
    array_distinct,
    array_intersect,
    ceil,
    coalesce,
    col,
    concat,
    concat_ws,
    element_at,
    exists,
    flatten,
    floor,
    get,
    greatest,
    least,
    lit,
    lower,
    regexp_extract_all,
    replace,
    reverse,
    sequence,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from tablewright.llm.expressions import nested_literal, let

Template = tuple[str, str]

MAX_TEMPLATE_CHARACTERS = 4_000_000

_SENTENCE_END = r"[.!?]\s|\n"
# Spelling variants that are treated as equivalent in license texts.
_SPELLING_REPLACEMENTS = {
    "licenc": "licens",
    "https": "http",
    "non-commercial": "noncommercial",
}
# Runs of sentences with at least this ratio of known bigrams are rescanned with their gaps removed.
_MIN_KNOWN_BIGRAM_RATIO = 0.5
# Maximum number of consecutive unrelated sentences, such as author names, that a run may skip.
_MAX_SENTENCE_GAP = 2
_POSITION_TYPE = "struct<sentence int, word int>"
_FINDINGS_TYPE = f"array<struct<shared_bigrams int, dice double, license string, first {_POSITION_TYPE}, last {_POSITION_TYPE}>>"
_PASSAGES_TYPE = "array<struct<first int, last int, dice double>>"
_OCCURRENCES_TYPE = "array<struct<bigram string, index int, shared boolean>>"


def standard_templates() -> list[Template]:
    """Return (SPDX id, text) pairs for common licenses, file headers and one-line notices."""
    config = tomllib.loads(
        (files(__package__) / "license_templates.toml").read_text("utf-8")
    )
    templates = []
    for identifier, entry in config["licenses"].items():
        names = entry.get("names", [])
        notices = [
            phrase.format(name=name) for name in names for phrase in config["phrases"]
        ]
        texts = [
            *entry.get("texts", []),
            *notices,
            f"SPDX-License-Identifier: {identifier}",
        ]
        templates += [(identifier, text) for text in texts]
    return templates


def scan_licenses(
    docs: DataFrame, templates: Sequence[Template] | None = None, threshold: float = 0.8
) -> DataFrame:
    """Add or overwrite ``licenses`` with the findings in ``text``, most shared bigrams first.

    Each finding contains the ``license``, the ``dice`` coefficient and ``shared_bigrams`` count
    against a template, and the passage's zero-based ``first_sentence`` and ``last_sentence``. Case,
    punctuation, comment markers and line breaks are ignored. Each passage is matched to the most
    similar template, with ties going to the one listed first. When passages overlap, the one with
    the most shared bigrams is kept. Licenses may be adjacent, and may start or end mid-sentence.

    Texts are never truncated. Null and empty texts produce an empty array. All rows, including
    duplicates, and all other columns are preserved; empty input produces empty output. Templates
    are embedded in the query plan and are limited to ``MAX_TEMPLATE_CHARACTERS`` in total.
    """
    templates = standard_templates() if templates is None else templates
    if not 0 < threshold <= 1:
        raise ValueError("threshold must lie between 0 and 1")
    if sum(len(text) for _, text in templates) > MAX_TEMPLATE_CHARACTERS:
        raise ValueError(
            f"the templates have more than {MAX_TEMPLATE_CHARACTERS} characters"
        )

    texts = nested_literal([text for _, text in templates], "array<string>")
    sets_expr = transform(
        texts, lambda text: array_distinct(let(_extract_words(text), _bigrams))
    )
    bigram_sets = docs.sparkSession.sql("SELECT 1").select(sets_expr).first()[0]
    template_array = nested_literal(
        [
            {"license": name, "bigrams": bigrams}
            for (name, _), bigrams in zip(templates, bigram_sets)
        ],
        "array<struct<license string, bigrams array<string>>>",
    )
    known_bigrams = sorted({bigram for bigrams in bigram_sets for bigram in bigrams})

    def has_gaps(run: Column) -> Column:
        return element_at(run, -1)["number"] - run[0]["number"] >= F.size(run)

    def format_finding(finding: Column) -> Column:
        return struct(
            *(
                finding[field].alias(field)
                for field in ("shared_bigrams", "dice", "license")
            ),
            *(
                finding[field]["sentence"].alias(f"{field}_sentence")
                for field in ("first", "last")
            ),
        )

    def find_licenses(sentences: Column) -> Column:
        runs = let(
            _filter_candidate_sentences(sentences, known_bigrams), _group_sentence_runs
        )
        sequences = concat(array(_rank_sentences(sentences)), F.filter(runs, has_gaps))
        matches = transform(
            sequences,
            lambda seq: _match_templates(seq, template_array, known_bigrams, threshold),
        )
        return transform(_remove_overlaps(flatten(matches)), format_finding)

    return docs.withColumn(
        "licenses", let(_split_sentences(col("text")), find_licenses)
    )


def _extract_words(text: Column) -> Column:
    return regexp_extract_all(_normalise_text(text), lit(r"[\p{L}\p{N}]+"), 0)


def _normalise_text(text: Column) -> Column:
    text = lower(text)
    for variant, canonical in _SPELLING_REPLACEMENTS.items():
        text = replace(text, lit(variant), lit(canonical))
    return text


def _bigrams(words: Column) -> Column:
    next_words = F.slice(words, 2, F.size(words))
    return transform(next_words, lambda word, index: concat_ws(" ", words[index], word))


def _split_sentences(text: Column) -> Column:
    return transform(
        split(coalesce(text, lit("")), _SENTENCE_END),
        lambda sentence, index: struct(
            index.alias("number"), _extract_words(sentence).alias("words")
        ),
    )


def _rank_sentences(sentences: Column) -> Column:
    return transform(
        sentences, lambda sentence, index: sentence.withField("rank", index)
    )


def _filter_candidate_sentences(
    sentences: Column, known_bigrams: Sequence[str]
) -> Column:
    """Return the sentences that consist mostly of ``known_bigrams``.

    The added ``rank`` field is the index among all sentences with at least one bigram.
    """

    def is_candidate(sentence: Column) -> Column:
        n_known = F.size(
            F.filter(_bigrams(sentence["words"]), lambda x: x.isin(*known_bigrams))
        )
        return n_known >= _MIN_KNOWN_BIGRAM_RATIO * (F.size(sentence["words"]) - 1)

    ranked = _rank_sentences(
        F.filter(sentences, lambda sentence: F.size(sentence["words"]) > 1)
    )
    return F.filter(ranked, is_candidate)


def _group_sentence_runs(sentences: Column) -> Column:
    """Group sentences into maximal runs with gaps of at most ``_MAX_SENTENCE_GAP`` sentences."""

    def mark_run_start(sentence: Column, index: Column) -> Column:
        gap = sentence["rank"] - get(sentences, index - 1)["rank"] - 1
        return when(coalesce(gap > _MAX_SENTENCE_GAP, lit(True)), index)

    def split_runs(starts: Column) -> Column:
        def slice_run(start: Column, index: Column) -> Column:
            end = coalesce(get(starts, index + 1), F.size(sentences))
            return F.slice(sentences, start + 1, end - start)

        return transform(starts, slice_run)

    return let(
        F.filter(transform(sentences, mark_run_start), lambda x: x.isNotNull()),
        split_runs,
    )


def _min_overlap_ratio(threshold: float) -> float:
    """Return the minimum fraction of each bigram set that must be shared to reach ``threshold``."""
    return threshold / (2 - threshold) * (1 - 1e-9)


def _match_templates(
    sentences: Column, templates: Column, known_bigrams: Sequence[str], threshold: float
) -> Column:
    """Return the findings for the passages in ``sentences``, including overlapping ones."""

    def get_word_positions(sentence: Column) -> Column:
        number = sentence["number"].alias("sentence")
        return transform(
            sentence["words"], lambda _, i: struct(number, i.alias("word"))
        )

    def filter_candidates(hit_bigrams: Column) -> Column:
        def has_min_overlap(template: Column) -> Column:
            min_overlap = _min_overlap_ratio(threshold) * greatest(
                F.size(template), lit(1)
            )
            n_shared = F.size(array_intersect(template, hit_bigrams))
            return (F.size(hit_bigrams) >= min_overlap) & (n_shared >= min_overlap)

        return F.filter(templates["bigrams"], has_min_overlap)

    def search(
        bigrams: Column, hits: Column, candidates: Column, positions: Column
    ) -> Column:
        def find_passages(template: Column) -> Column:
            def search_region(region: Column) -> Column:
                return _find_matching_passages(
                    bigrams, positions, region, template, threshold
                )

            return flatten(
                transform(
                    _find_candidate_regions(bigrams, hits, template, threshold),
                    search_region,
                )
            )

        def match_passage(passage: Column) -> Column:
            first, last = passage["first"], passage["last"]
            passage_bigrams = F.slice(bigrams, first + 1, last - first + 1)
            return _match_closest_template(
                passage_bigrams,
                positions[first],
                positions[last + 1],
                templates,
                threshold,
            )

        return flatten(
            transform(flatten(transform(candidates, find_passages)), match_passage)
        )

    def match_hits(bigrams: Column, hits: Column) -> Column:
        def search_candidates(candidates: Column) -> Column:
            positions = flatten(transform(sentences, get_word_positions))
            findings = let(positions, lambda x: search(bigrams, hits, candidates, x))
            return when(F.size(candidates) > 0, findings).otherwise(
                array().cast(_FINDINGS_TYPE)
            )

        hit_bigrams = array_distinct(transform(hits, lambda index: bigrams[index]))
        return let(let(hit_bigrams, filter_candidates), search_candidates)

    def match_bigrams(bigrams: Column) -> Column:
        hit_indices = transform(
            bigrams, lambda x, index: when(x.isin(*known_bigrams), index)
        )
        return let(array_compact(hit_indices), lambda hits: match_hits(bigrams, hits))

    return let(let(flatten(sentences["words"]), _bigrams), match_bigrams)


def _find_candidate_regions(
    bigrams: Column, hits: Column, template: Column, threshold: float
) -> Column:
    """Return all index ranges that could contain a passage matching ``template``.

    A match can contain only a limited number of distinct non-template bigrams, so it never crosses
    a gap that exceeds that limit.
    """
    min_ratio = _min_overlap_ratio(threshold)
    max_unmatched = least(
        floor(F.size(template) * (1 / min_ratio - 1)), F.size(bigrams)
    ).cast("int")

    def find_regions(padded_hits: Column) -> Column:
        def mark_boundary(next_hit: Column, index: Column) -> Column:
            prev_hit = padded_hits[index]
            width = least(next_hit - prev_hit - 1, 2 * max_unmatched + 2)
            left_exceeds, right_exceeds = (
                F.size(array_distinct(F.slice(bigrams, start + 1, width)))
                > max_unmatched
                for start in (prev_hit + 1, next_hit - width)
            )
            edges = (prev_hit + width).alias("left"), (next_hit - width).alias("right")
            return when(
                (width > max_unmatched) & left_exceeds & right_exceeds,
                struct(index.alias("number"), *edges),
            )

        def split_regions(boundaries: Column) -> Column:
            def build_region(index: Column) -> Column:
                before = get(boundaries, index - 1)
                after = get(boundaries, index)
                last_hit = coalesce(after["number"], F.size(padded_hits) - 2)
                n_hits = last_hit - coalesce(before["number"], lit(0))
                first = coalesce(before["right"], lit(0))
                last = coalesce(after["left"], F.size(bigrams) - 1)
                return when(
                    n_hits >= min_ratio * F.size(template), sequence(first, last)
                )

            return array_compact(
                transform(sequence(lit(0), F.size(boundaries)), build_region)
            )

        return let(
            array_compact(
                transform(F.slice(padded_hits, 2, F.size(padded_hits)), mark_boundary)
            ),
            split_regions,
        )

    template_hits = F.filter(
        hits, lambda index: array_contains(template, bigrams[index])
    )
    return let(
        concat(array(lit(-1)), template_hits, array(F.size(bigrams))), find_regions
    )


def _find_matching_passages(
    bigrams: Column,
    positions: Column,
    region: Column,
    template: Column,
    threshold: float,
) -> Column:
    """Return the minimal passages in ``region`` that match ``template``.

    A passage is minimal if it contains no shorter passage with an equal or higher Dice coefficient.

    The text is scanned in reverse. The accumulator's ``ahead`` field lists the next occurrence of
    each distinct bigram, up to the size bound. A passage's bigram set grows only at those indices,
    so no other end positions need to be checked.
    """
    max_size = least(
        ceil(F.size(template) / _min_overlap_ratio(threshold)), F.size(bigrams)
    ).cast("int")

    def build_occurrence(index: Column) -> Column:
        bigram = bigrams[index]
        is_shared = array_contains(template, bigram)
        return struct(
            bigram.alias("bigram"), index.alias("index"), is_shared.alias("shared")
        )

    def build_state(lookahead: Column, by_start: Column) -> Column:
        return struct(lookahead.alias("ahead"), by_start.alias("by_start"))

    def update_state(acc: Column, first: Column) -> Column:
        by_start = acc["by_start"]

        def is_minimal(passage: Column) -> Column:
            later_passages = flatten(
                F.slice(by_start, 1, passage["last"] - passage["first"])
            )
            return ~exists(
                later_passages,
                lambda x: (x["last"] <= passage["last"])
                & (x["dice"] >= passage["dice"]),
            )

        def prepend_passages(passages: Column) -> Column:
            return when(
                F.size(passages) > 0, concat(array(passages), by_start)
            ).otherwise(by_start)

        def build_next_state(lookahead: Column) -> Column:
            passages = F.filter(
                _find_passages_from(lookahead, positions, template, threshold),
                is_minimal,
            )
            return build_state(lookahead, let(passages, prepend_passages))

        others = F.filter(acc["ahead"], lambda x: x["bigram"] != first["bigram"])
        return let(concat(array(first), F.slice(others, 1, max_size)), build_next_state)

    return aggregate(
        reverse(transform(region, build_occurrence)),
        build_state(
            array().cast(_OCCURRENCES_TYPE), array().cast(f"array<{_PASSAGES_TYPE}>")
        ),
        update_state,
        lambda acc: flatten(acc["by_start"]),
    )


def _find_passages_from(
    lookahead: Column, positions: Column, template: Column, threshold: float
) -> Column:
    """Return the matching passages that start at ``lookahead[0]`` and outscore all shorter ones."""
    first = lookahead[0]
    empty = array().cast(_PASSAGES_TYPE)

    def in_different_sentences(left: Column, right: Column) -> Column:
        return ~get(positions, left)["sentence"].eqNullSafe(
            get(positions, right)["sentence"]
        )

    def build_state(size: Column, n_shared: Column, matches: Column) -> Column:
        return struct(
            size.alias("size"), n_shared.alias("shared"), matches.alias("found")
        )

    starts_sentence = in_different_sentences(first["index"] - 1, first["index"])

    def update_state(acc: Column, last: Column) -> Column:
        size = acc["size"] + 1
        n_shared = acc["shared"] + last["shared"].cast("int")
        matches = acc["found"]
        dice = 2 * n_shared / (size + F.size(template))
        is_better = (dice >= threshold) & coalesce(
            dice > get(matches, 0)["dice"], lit(True)
        )
        ends_sentence = in_different_sentences(
            last["index"] + 1, get(lookahead, size)["index"] + 1
        )
        endpoints_match = (first["bigram"] == template[0]) & (
            last["bigram"] == element_at(template, -1)
        )
        spans_template = (
            first["shared"]
            & last["shared"]
            & ((size >= F.size(template)) | endpoints_match)
        )
        passage = array(struct(first["index"], last["index"], dice)).cast(
            _PASSAGES_TYPE
        )
        updated = when(
            is_better & (starts_sentence & ends_sentence | spans_template),
            concat(passage, matches),
        )
        return build_state(size, n_shared, updated.otherwise(matches))

    passages = aggregate(
        lookahead,
        build_state(lit(0), lit(0), empty),
        update_state,
        lambda acc: acc["found"],
    )
    return when(starts_sentence | first["shared"], passages).otherwise(empty)


def _match_closest_template(
    passage: Column, first: Column, last: Column, templates: Column, threshold: float
) -> Column:
    """Return an array with the finding for the most similar template, empty if none matches."""
    min_ratio = _min_overlap_ratio(threshold)

    def find_best_match(bigrams: Column) -> Column:
        def within_size_bounds(template: Column) -> Column:
            sizes = F.size(bigrams), F.size(template["bigrams"])
            return least(*sizes) >= min_ratio * greatest(*sizes)

        def build_finding(template: Column, n_shared: Column) -> Column:
            dice = 2 * n_shared / (F.size(bigrams) + F.size(template["bigrams"]))
            return struct(n_shared, dice, template["license"], first, last)

        def score_template(template: Column) -> Column:
            n_shared = F.size(array_intersect(bigrams, template["bigrams"]))
            return let(n_shared, lambda count: build_finding(template, count))

        def update_best(best: Column, other: Column) -> Column:
            is_better = coalesce(
                other["dice"] > get(best, 0)["dice"], other["dice"] >= threshold
            )
            return when(is_better, array(other)).otherwise(best)

        scored = transform(
            F.filter(templates, within_size_bounds), score_template
        ).cast(_FINDINGS_TYPE)
        return aggregate(scored, array().cast(_FINDINGS_TYPE), update_best)

    return let(array_distinct(passage), find_best_match)


def _remove_overlaps(findings: Column) -> Column:
    def append_if_disjoint(acc: Column, finding: Column) -> Column:
        def overlaps(existing: Column) -> Column:
            overlap_start = greatest(existing["first"], finding["first"])
            return overlap_start <= least(existing["last"], finding["last"])

        return when(exists(acc, overlaps), acc).otherwise(concat(acc, array(finding)))

    empty = array().cast(_FINDINGS_TYPE)
    return aggregate(sort_array(findings, asc=False), empty, append_if_disjoint)
