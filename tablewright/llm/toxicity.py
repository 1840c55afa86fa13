"""Score texts for toxicity with a string-kernel support vector machine (SVM).

A sentence is toxic if any of its words is, and a text is toxic if any of its sentences is. The SVM
is therefore trained on labelled sentences as bags of words (Andrews et al., "Support Vector
Machines for Multiple-Instance Learning", 2002): every word in a clean sentence must be classified
as clean, and one word in each toxic sentence, the witness, as toxic. A toxic word gets the same
score regardless of text length.

Obfuscation is handled in two ways. Preprocessing strips punctuation inside words and joins
spaced-out letters, and the kernel itself tolerates inserted and missing letters.
"""

import math
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, broadcast, col, octet_length, xxhash64

from tablewright.llm.batches import (
    StringIdCache,
    to_binary_array,
    find_words,
    slice_batches,
    sizes_to_offsets,
    repeat_indices,
    run_start_mask,
)
from tablewright.llm.string_kernel import SubsequenceKernel, WordMachine
from tablewright.plans.workspace import materialize

_SENTENCE_END = r"[.!?]+\s+|\n"
_SCORE_BATCH_BYTES = 4 << 20
# Longer words are scored in overlapping windows of this many characters.
_MAX_WORD_LENGTH = 48
# score = sigmoid(slope * margin), so margins of -1 and 1 give 2% and 98%.
_SCORE_SLOPE = 4.0
_CUE_LENGTH = 4
# When scoring a cue, each clean text that contains it offsets this many toxic texts.
_CLEAN_WEIGHT = 4
_COST = 10.0
_MINING_PASSES = 3
_MINED_WORDS = 2_000


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted classifier whose size depends on the number of landmarks, not on corpus size."""

    machine: WordMachine

    def verdict(self, text: Column) -> Column:
        """Return a struct of ``score`` (0 to 1) and ``evidence``, the highest-scoring word.

        Every word is scored, and ties go to the first. A text that is null or has no letters or
        digits gets a score of 0 and null evidence.
        """
        svm = self.machine

        @arrow_udf("score double, evidence string")
        def score_toxicity(text_batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            scorer = _CachedScorer(svm)
            for texts in text_batches:
                slices = slice_batches(
                    [pa.record_batch({"text": texts})], "text", _SCORE_BATCH_BYTES
                )
                yield pa.concat_arrays(
                    [scorer.verdicts(batch["text"]) for batch in slices]
                )

        return score_toxicity(text)

    def score(self, docs: DataFrame) -> DataFrame:
        """Add or replace the ``score``, ``predicted`` (1 if score >= 0.5) and ``evidence`` columns.

        Only ``text`` is read. All rows are kept, including duplicates, and empty input is allowed.
        """
        result = self.verdict(col("text"))
        predicted = (result["score"] >= 0.5).cast("int")
        return docs.withColumns(
            {
                "score": result["score"],
                "predicted": predicted,
                "evidence": result["evidence"],
            }
        )

    def drop_toxic(self, docs: DataFrame) -> DataFrame:
        """Filter out the rows that ``score`` would predict as toxic, preserving the schema."""
        return docs.filter(self.verdict(col("text"))["score"] < 0.5)


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    n_landmarks: int = 768,
    rows_per_class: int = 5_000,
    bytes_per_class: int = 16 << 20,
    kernel: SubsequenceKernel = SubsequenceKernel(),
) -> ToxicityModel:
    """Train on the ``docs`` (``doc_id``, ``text``) that ``labels`` marks as ``toxic`` 0 or 1.

    Texts may be single sentences or whole documents. All sentences in a clean document are clean.
    In a toxic document, a sentence is toxic if it contains a cue: a word or character n-gram
    typical of toxic documents.

    The model is fitted on a deterministic sample of whole texts, limited to ``rows_per_class`` and
    ``bytes_per_class`` per label. Null ids, labels and texts are skipped, duplicates count once,
    and an id with both labels is toxic. If either class is empty, nothing is predicted as toxic.
    """
    clean, toxic = _sample_by_class(docs, labels, rows_per_class, bytes_per_class)
    if len(clean) and len(toxic):
        words, sentences = _labelled_sentences(clean, toxic)
        if not sentences.empty:
            return ToxicityModel(_fit(words, sentences, kernel, n_landmarks))
    return ToxicityModel(WordMachine.fit(kernel, [], [], np.empty(0), np.empty(0)))


def _sample_by_class(
    docs: DataFrame, labels: DataFrame, max_rows: int, max_bytes: int
) -> list[pa.Table]:
    """Sample distinct clean and toxic texts, taking the ids with the lowest hashes per class."""
    labelled = materialize(
        labels.select("doc_id", col("toxic").cast("int"))
        .filter("toxic IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
        .join(docs.select("doc_id"), "doc_id", "left_semi")
        .withColumn("draw", xxhash64("doc_id") / 2.0**64 + 0.5)
    )
    class_counts = dict(labelled.groupBy("toxic").count().collect())
    clean_ids, toxic_ids = (
        labelled.filter(col("toxic") == label)
        .filter(col("draw") * class_counts.get(label, 0) <= 2 * max_rows)
        .orderBy("draw", "doc_id")
        .limit(max_rows)
        for label in (0, 1)
    )
    text_bytes = octet_length("text")
    texts = materialize(
        docs.select("doc_id", "text")
        .filter(text_bytes.between(1, max_bytes))
        .join(broadcast(clean_ids.union(toxic_ids)), "doc_id")
        .groupBy("text")
        .agg(F.max("toxic").alias("toxic"), F.min("draw").alias("draw"))
    )
    return [
        texts.filter(col("toxic") == label)
        .orderBy("draw", "text")
        .limit(max_rows)
        .withColumn("filled", F.sum(text_bytes).over(Window.orderBy("draw", "text")))
        .filter(col("filled") <= max_bytes)
        .select("text")
        .toArrow()
        for label in (0, 1)
    ]


def _iter_word_occurrences(
    texts: pa.Table, vocab: dict[str, int]
) -> Iterator[pd.DataFrame]:
    """Yield batches of (text, sentence, word) ids, adding new words to ``vocab`` in place."""
    text_offset = sentence_offset = 0
    for batch in slice_batches(texts.to_batches(), "text"):
        sentences = pc.split_pattern_regex(batch["text"], _SENTENCE_END)
        spans, offsets = _extract_word_spans(sentences.flatten())
        encoded = spans.dictionary_encode()
        normalised = _normalise_words(encoded.dictionary).to_pylist()
        word_ids = np.array(
            [vocab.setdefault(word, len(vocab)) for word in normalised], int
        )
        sentence_ids, _ = repeat_indices(np.diff(offsets))
        occurrences = {
            "text": text_offset
            + pc.list_parent_indices(sentences).to_numpy()[sentence_ids],
            "sentence": sentence_offset + sentence_ids,
            "word": word_ids[encoded.indices.to_numpy()],
        }
        yield pd.DataFrame(occurrences, dtype=np.int32)
        text_offset = text_offset + len(batch)
        sentence_offset = sentence_offset + len(offsets)


def _document_frequencies(
    batches: Iterable[pd.DataFrame], vocab: dict[str, int]
) -> np.ndarray:
    word_ids = [
        batch.drop_duplicates(["text", "word"]).word.to_numpy() for batch in batches
    ]
    return np.bincount(np.concatenate(word_ids), minlength=len(vocab))


def _labelled_sentences(
    clean: pa.Table, toxic: pa.Table
) -> tuple[pd.DataFrame, pd.DataFrame]:
    """Return the vocabulary with its document frequencies in clean texts, and the toxic sentences.

    Each sentence has one row per candidate witness word.
    """
    vocab: dict[str, int] = {}
    toxic_batches = list(_iter_word_occurrences(toxic, vocab))
    n_clean = _document_frequencies(_iter_word_occurrences(clean, vocab), vocab)
    words = pd.DataFrame(
        {"word": pd.Series(list(vocab), dtype=object), "n_clean": n_clean}
    )
    is_candidate = (
        _document_frequencies(toxic_batches, vocab) > _CLEAN_WEIGHT * n_clean
    ) & (words.word != "")
    candidate_batches = [
        batch[is_candidate.to_numpy()[batch.word]] for batch in toxic_batches
    ]
    occurrences = pd.concat(candidate_batches, ignore_index=True)
    if occurrences.empty:
        return words, occurrences

    occurrences["cue"] = occurrences.word.map(_cue_strengths(words, occurrences))
    # At this document frequency, hardly any vocabulary word appears only in toxic texts by chance.
    threshold = math.log(20 * len(words)) / math.log1p(len(clean) / len(toxic))
    max_cue = occurrences.groupby("text").cue.transform("max")
    return (
        words,
        occurrences[
            occurrences.cue >= np.minimum(max_cue, np.maximum(threshold, max_cue / 4))
        ],
    )


def _cue_strengths(words: pd.DataFrame, occurrences: pd.DataFrame) -> dict[int, int]:
    """Score each candidate word by its strongest cue: the whole word or a character n-gram.

    A cue's strength is its toxic text count minus its weighted clean text count. N-grams let rare
    variants of the same toxic word share their counts.
    """

    def extract_ngrams(word: str) -> set[str]:
        padded = f"<{word}>"
        starts = range(len(padded) - _CUE_LENGTH + 1)
        return {padded, *(padded[start : start + _CUE_LENGTH] for start in starts)}

    id_to_word = words.word.to_numpy()
    texts_by_word = defaultdict(set)
    for word, text_id in zip(occurrences.word.tolist(), occurrences.text.tolist()):
        texts_by_word[word].add(text_id)
    texts_by_ngram = defaultdict(list)
    for word, text_ids in texts_by_word.items():
        for ngram in extract_ngrams(id_to_word[word]):
            texts_by_ngram[ngram] += text_ids
    strengths = Counter(
        {ngram: len(set(text_ids)) for ngram, text_ids in texts_by_ngram.items()}
    )
    for word, n_clean in words[words.n_clean > 0].itertuples(index=False):
        for ngram in strengths.keys() & extract_ngrams(word):
            strengths[ngram] -= _CLEAN_WEIGHT * n_clean
    return {
        word: max(strengths[ngram] for ngram in extract_ngrams(id_to_word[word]))
        for word in texts_by_word
    }


def _fit(
    words: pd.DataFrame,
    sentences: pd.DataFrame,
    kernel: SubsequenceKernel,
    n_landmarks: int,
) -> WordMachine:
    """Alternate between fitting the SVM, selecting witnesses and mining hard negatives."""
    id_to_word = words.word.to_numpy()
    candidates = sentences.word.unique()
    clean = words[(words.n_clean > 0) & ~words.index.isin(candidates)]
    negatives = clean.n_clean.nlargest(_MINED_WORDS).index.to_numpy()
    scores = sentences.cue
    for passes_left in reversed(range(_MINING_PASSES + 1)):
        witnesses = sentences.loc[scores.groupby(sentences.sentence).idxmax()]
        # Each text has a total weight of 1, split evenly among its witnesses.
        weights = (
            (1 / witnesses.groupby("text").word.transform("size"))
            .groupby(witnesses.word)
            .sum()
        )
        weights = weights.nlargest(_MINED_WORDS)
        positives = weights.index.to_numpy()
        landmarks = np.append(positives[: n_landmarks // 2], negatives)[:n_landmarks]
        svm = WordMachine.fit(
            kernel,
            [
                word
                for word in id_to_word[landmarks]
                if 0 < len(word) <= _MAX_WORD_LENGTH
            ],
            id_to_word[np.append(positives, negatives)],
            signs=np.repeat([1.0, -1.0], [len(positives), len(negatives)]),
            costs=_COST * np.log1p(np.append(weights, words.n_clean[negatives])),
        )
        if passes_left:
            margins = pd.Series(_margins(svm, clean.word.tolist()), clean.index)
            negative_pool = np.union1d(negatives, margins.nlargest(_MINED_WORDS).index)
            negatives = (
                margins[negative_pool]
                .sort_values(ascending=False, kind="stable")
                .index.to_numpy()
            )
            scores = sentences.word.map(
                dict(zip(candidates, _margins(svm, id_to_word[candidates])))
            )
    return svm


class _CachedScorer:
    """Caches margins so that each distinct word is scored once per task."""

    def __init__(self, svm: WordMachine):
        self._machine = svm
        self._seen = StringIdCache()
        self._margins = np.empty(0)

    def verdicts(self, texts: pa.Array) -> pa.StructArray:
        spans, offsets = _extract_word_spans(texts)
        word_ids, n_cached, new_words = self._seen.number(spans)
        normalised = _normalise_words(new_words).dictionary_encode()
        new_margins = _margins(self._machine, normalised.dictionary.to_pylist())[
            normalised.indices.to_numpy()
        ]
        self._margins = np.append(self._margins[:n_cached], new_margins)

        margins, (text_ids, _) = self._margins[word_ids], repeat_indices(
            np.diff(offsets)
        )
        max_margins = np.full(len(texts), -np.inf)
        np.maximum.at(max_margins, text_ids, margins)
        max_indices = np.flatnonzero(margins == max_margins[text_ids])
        max_indices = max_indices[run_start_mask(text_ids[max_indices])]
        evidence_indices = np.zeros(len(texts), np.int64)
        evidence_indices[text_ids[max_indices]] = max_indices
        scores = (1 + np.tanh(_SCORE_SLOPE * max_margins / 2)) / 2
        evidence = spans.take(
            pa.array(evidence_indices, mask=np.isinf(max_margins))
        ).view(pa.string())
        return pa.StructArray.from_arrays([scores, evidence], ["score", "evidence"])


def _extract_word_spans(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the words and per-text offsets, merging runs of three or more single letters."""
    data, starts, ends, offsets = find_words(texts)
    lengths = ends - starts
    is_single_char = (lengths == 1) | (lengths == 2) & (data[starts] >= 0xC2)
    continues_run = np.zeros(len(starts) + 1, bool)
    continues_run[1:-1] = (
        is_single_char[1:] & is_single_char[:-1] & (starts[1:] - ends[:-1] == 1)
    )
    continues_run[offsets] = False
    merge_mask = continues_run & (
        np.roll(continues_run, 1) | np.roll(continues_run, -1)
    )
    boundaries = np.column_stack(
        [starts[~merge_mask[:-1]], ends[~merge_mask[1:]]]
    ).ravel()
    words_and_gaps = to_binary_array(data, np.append(boundaries, len(data)))
    return (
        words_and_gaps.take(np.arange(0, len(boundaries), 2)),
        sizes_to_offsets(~merge_mask[:-1])[offsets],
    )


def _normalise_words(spans: pa.Array) -> pa.Array:
    """Lowercase each word, keeping only letters, combining marks and digits."""
    decoded = pa.array(
        [span.decode(errors="ignore") for span in spans.to_pylist()], pa.string()
    )
    return pc.replace_substring_regex(pc.utf8_lower(decoded), r"[^\pL\pM\pN]+", "")


def _margins(svm: WordMachine, words: list[str]) -> np.ndarray:
    """Return each word's maximum margin over its sliding windows, or ``-inf`` if it is empty."""
    stride = _MAX_WORD_LENGTH // 2
    lengths = np.fromiter(map(len, words), int)
    word_indices, window_indices = repeat_indices(
        np.minimum(lengths, np.maximum((lengths - 1) // stride, 1))
    )
    windows = [
        words[index][start : start + _MAX_WORD_LENGTH]
        for index, start in zip(
            word_indices.tolist(), (window_indices * stride).tolist()
        )
    ]
    margins = np.full(len(words), -np.inf)
    np.maximum.at(margins, word_indices, svm.margins(windows))
    return margins
