from collections import Counter

import pytest
from pyspark.sql import functions as F

from poolspeed.llm import queries
from poolspeed.llm.repetition import (
    RepetitionRules,
    drop_repetitive,
    measure_repetition,
)
from tests.llm.samples import make_random_text, split_words
from tests.support.compare import assert_results_equal, run_sql


def compute_reference_metrics(text):
    words = split_words(text)
    word_chars = sum(map(len, words))

    def find_repeated_positions(n):
        ngrams = [tuple(words[i : i + n]) for i in range(len(words) - n + 1)]
        counts = Counter(ngrams)
        return {
            i + k
            for i, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for k in range(n)
        }

    line_counts = Counter(
        line for line in (text or "").split("\n") if split_words(line)
    )
    dup_line_chars = sum(
        (n - 1) * len("".join(split_words(line))) for line, n in line_counts.items()
    )
    return {
        "n_words": len(words),
        "word_chars": word_chars,
        "n_symbols": sum(char in "#*$%&|<>" for char in text or ""),
        "n_dup_lines": line_counts.total() - len(line_counts),
        "n_repeat_words": len(find_repeated_positions(3)),
        "line_coverage": dup_line_chars / max(word_chars, 1),
        **{
            f"ngram{n}_coverage": sum(len(words[i]) for i in find_repeated_positions(n))
            / max(word_chars, 1)
            for n in (3, 5, 7, 10)
        },
    }


def test_metrics_match_reference_on_edge_case_rows(odd):
    rows = measure_repetition(odd).collect()
    assert len(rows) == odd.count()
    for row in rows:
        expected = compute_reference_metrics(row.text)
        assert {name: row[name] for name in expected} == expected


def test_query_matches_reference_sql(spark, larger_dir):
    expected = run_sql(larger_dir, queries.get_reference_sql("repetition_verdicts"))
    assert_results_equal(queries.repetition_verdicts(spark, larger_dir), expected)


def test_repetition_is_not_counted_across_documents(documents_of):
    documents = documents_of(["a b", "c a b", "c", "a b c", "a b c"]).coalesce(1)
    metrics_df = measure_repetition(documents).select("n_repeat_words", "n_dup_lines")
    assert set(metrics_df.collect()) == {(0, 0)}


def test_each_rule_applies_independently(documents_of):
    passage = make_random_text("passage", 20)
    cases = [
        (make_random_text(1, 49), True, False),
        (make_random_text(2, 50), False, True),
        ("again and " * 40, True, False),
        (f"{passage} {make_random_text(3, 60)} {passage}", False, False),
        (f"{passage}\n{make_random_text(4, 400)}\n{passage}", False, True),
        (
            "\n".join(f"{make_random_text(i, 3)}\nadvertisement" for i in range(30)),
            False,
            False,
        ),
    ]
    metrics_df = measure_repetition(documents_of([case[0] for case in cases])).orderBy(
        "doc_id"
    )
    assert metrics_df.select("text", "base_failed", "kept").collect() == cases


def test_custom_ngram_lengths(documents_of):
    rules = RepetitionRules(min_words=1, max_ngram_coverage={1: 0.9, 2: 0.5})
    row = measure_repetition(documents_of(["a b c a b b"]), rules).first()
    assert (row.ngram1_coverage, row.ngram2_coverage, row.kept) == (5 / 6, 4 / 6, False)
    with pytest.raises(ValueError):
        RepetitionRules(max_ngram_coverage={0: 0.5})


def test_column_conflicts_and_empty_input(documents_of, no_documents):
    documents = documents_of([make_random_text(1, 80), "short"]).withColumn(
        "kept", F.lit("mine")
    )
    assert [row.kept for row in measure_repetition(documents).collect()] == [
        True,
        False,
    ]
    assert drop_repetitive(documents).collect() == [
        (0, make_random_text(1, 80), "mine")
    ]
    assert measure_repetition(no_documents).collect() == []


def test_metrics_are_computed_once_without_shuffle(odd, plan_of):
    for result_df in (measure_repetition(odd), drop_repetitive(odd)):
        plan = plan_of(result_df)
        assert plan.count("in_slices(") == 1 and "Exchange" not in plan
