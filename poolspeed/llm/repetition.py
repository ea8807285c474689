"""Rule-based quality filters that reject short or highly repetitive texts.

Repetition is measured as *coverage*: the fraction of a text's word characters that fall inside a
repeated word n-gram, for several n, or inside a duplicate line. Metrics are computed in a single
pass with no shuffle, and memory usage scales with the longest text.
"""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field
from functools import partial, reduce
from operator import and_

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from poolspeed.llm.kernels.ragged import RaggedArray, lengths_to_offsets, from_binary
from poolspeed.llm.kernels.words import (
    ODD_MULTIPLIER,
    WordSpans,
    hash_spans,
    mix64,
    split_words,
)
from poolspeed.llm.tasks import apply_text_kernel

SYMBOLS = b"#*$%&|<>"
_REPEAT_WINDOW = 3
_COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


@dataclass(frozen=True)
class RepetitionRules:
    """Thresholds that a text must satisfy. All thresholds are inclusive.

    The base rules are ``min_words`` and ``max_repeat_percent``, the percentage of words in repeated
    trigrams. ``max_ngram_coverage`` maps each n-gram length to its threshold. Longer n-grams are
    less likely to repeat by chance, so their thresholds are lower.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    max_line_coverage: float = 0.2
    max_ngram_coverage: Mapping[int, float] = field(
        default_factory=lambda: {3: 0.5, 5: 0.4, 7: 0.35, 10: 0.3}
    )

    def __post_init__(self):
        if any(length < 1 for length in self.max_ngram_coverage):
            raise ValueError("an n-gram needs at least one word")


def measure_repetition(
    documents: DataFrame, rules: RepetitionRules | None = None, text_col: str = "text"
) -> DataFrame:
    """Add count and coverage metrics for each text, plus the ``base_failed`` and ``kept`` flags.

    The counts are ``n_words``, ``word_chars`` (code points in words), ``n_symbols``,
    ``n_dup_lines`` (lines that contain a word and duplicate an earlier line) and
    ``n_repeat_words``. The coverage columns are ``line_coverage`` and one ``ngram<n>_coverage`` per
    length in the rules; n-gram coverage includes the first occurrence.

    A null or blank text gets zero for every metric and fails the word count rule. Rows are measured
    independently and without truncation, so duplicate rows get identical results. Other columns
    pass through, null or not, except that those with the same name as an output are overwritten.
    """
    return documents.withColumns(
        _build_result_columns(rules or RepetitionRules(), text_col)
    )


def drop_repetitive(
    documents: DataFrame, rules: RepetitionRules | None = None, text_col: str = "text"
) -> DataFrame:
    """Return the rows that :func:`measure_repetition` marks as kept, with their original columns."""
    return documents.where(
        _build_result_columns(rules or RepetitionRules(), text_col)["kept"]
    )


def _build_result_columns(rules: RepetitionRules, text_col: str) -> dict[str, Column]:
    lengths = sorted(rules.max_ngram_coverage)
    limits = {"line": rules.max_line_coverage}
    limits |= {f"ngram{length}": rules.max_ngram_coverage[length] for length in lengths}
    names = [*_COUNT_COLUMNS, *limits]
    schema = ", ".join(f"{name} bigint" for name in names)
    metrics = apply_text_kernel(
        partial(_compute_metrics, lengths, names), f"struct<{schema}>", text_col
    )

    coverage = {
        name: metrics[name] / F.greatest(metrics.word_chars, F.lit(1))
        for name in limits
    }
    base_failed = (metrics.n_words < rules.min_words) | (
        100 * metrics.n_repeat_words > rules.max_repeat_percent * metrics.n_words
    )
    within_limits = (coverage[name] <= limit for name, limit in limits.items())
    return {
        **{name: metrics[name] for name in _COUNT_COLUMNS},
        "base_failed": base_failed,
        "kept": reduce(and_, within_limits, ~base_failed),
        **{f"{name}_coverage": fraction for name, fraction in coverage.items()},
    }


def _compute_metrics(lengths: list[int], names: list[str], batch: pa.Array) -> pa.Array:
    texts = from_binary(batch)
    words = split_words(texts)
    row_indices = words.hashes.owners()
    char_offsets = lengths_to_offsets(_count_code_points(texts, words))

    def sum_by_row(
        word_indices: np.ndarray, weights: np.ndarray | None = None
    ) -> np.ndarray:
        return np.bincount(row_indices[word_indices], weights, len(batch)).astype(
            np.int64
        )

    symbol_positions = np.flatnonzero(
        reduce(np.logical_or, (texts.values == byte for byte in SYMBOLS))
    )
    starts, ends = _find_repeated_lines(texts, words, row_indices)
    metrics = {
        "n_words": words.hashes.lengths,
        "word_chars": np.diff(char_offsets[words.hashes.bounds]),
        "n_symbols": np.diff(np.searchsorted(symbol_positions, texts.bounds)),
        "n_dup_lines": sum_by_row(starts),
        "line": sum_by_row(starts, char_offsets[ends] - char_offsets[starts]),
    }
    for length, starts in _find_repeated_ngrams(
        words.hashes, row_indices, {*lengths, _REPEAT_WINDOW}
    ):
        # Clip each n-gram at the start of the next so that overlapping words are counted once.
        ends = np.minimum(starts + length, np.append(starts[1:], len(row_indices)))
        metrics[f"ngram{length}"] = sum_by_row(
            starts, char_offsets[ends] - char_offsets[starts]
        )
        if length == _REPEAT_WINDOW:
            metrics["n_repeat_words"] = sum_by_row(starts, ends - starts)
    return pa.StructArray.from_arrays([metrics[name] for name in names], names)


def _count_code_points(texts: RaggedArray, words: WordSpans) -> np.ndarray:
    continuation_positions = np.flatnonzero(texts.values & 0xC0 == 0x80)
    word_indices = np.searchsorted(words.ends, continuation_positions, side="right")
    return (
        words.ends - words.starts - np.bincount(word_indices, minlength=len(words.ends))
    )


def _find_repeated_lines(
    texts: RaggedArray, words: WordSpans, row_indices: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the word index range of each line that duplicates an earlier line in the same text."""
    newlines = np.flatnonzero(texts.values == 0x0A)
    starts = np.sort(np.concatenate([texts.bounds[:-1], newlines + 1]))
    ends = np.sort(np.concatenate([texts.bounds[1:], newlines]))
    first_word = np.searchsorted(words.starts, starts)
    end_word = np.searchsorted(words.starts, ends)
    lines = np.flatnonzero(end_word > first_word)
    hashes = hash_spans(texts.values, starts[lines], ends[lines]) + mix64(
        row_indices[first_word[lines]]
    )
    duplicates = np.delete(lines, np.unique(hashes, return_index=True)[1])
    return first_word[duplicates], end_word[duplicates]


def _find_repeated_ngrams(
    word_hashes: RaggedArray, row_indices: np.ndarray, lengths: set[int]
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each length with the start indices of the n-grams that repeat within their text.

    A rolling hash is extended one word at a time. An n-gram can repeat only if its prefix does, so
    each length sorts only the candidates left from the previous length.
    """
    starts = np.arange(len(row_indices))
    words_left = word_hashes.bounds[1:][row_indices] - starts
    hashes = mix64(np.arange(len(word_hashes.bounds)))[row_indices]
    for length in range(1, max(lengths) + 1):
        hashes = hashes * ODD_MULTIPLIER + word_hashes.values.take(
            starts + (length - 1), mode="clip"
        )
        if length in lengths:
            in_bounds = np.flatnonzero(words_left >= length)
            repeated = in_bounds[_duplicate_mask(hashes[in_bounds])]
            starts = starts[repeated]
            words_left = words_left[repeated]
            hashes = hashes[repeated]
            yield length, starts


def _duplicate_mask(hashes: np.ndarray) -> np.ndarray:
    order = np.argsort(hashes)
    adjacent_matches = np.flatnonzero(np.diff(hashes[order]) == 0)
    is_duplicate = np.zeros(len(hashes), bool)
    is_duplicate[order[adjacent_matches]] = is_duplicate[
        order[adjacent_matches + 1]
    ] = True
    return is_duplicate
