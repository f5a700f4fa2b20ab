import random
import re
import zlib
from collections import Counter

from pyspark.sql import functions as F

from dipstick.llm.quality import (
    QualityRule,
    CascadeStep,
    drop_low_quality,
    first_failed_rule,
    evaluate_quality,
    compute_text_metrics,
    order_rules,
)
from tests.llm.corpora import (
    collect_row_counts,
    make_edge_case_rows,
    generate_text,
    create_documents_df,
)
from tests.support import get_physical_plan

COUNT_COLUMNS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def compute_reference_counts(text: str) -> tuple:
    words = re.findall(r"[^ \t-\r]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^ \t-\r]", line)]
    windows = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    window_counts = Counter(windows)
    repeated_positions = {
        start + offset
        for start, window in enumerate(windows)
        if window_counts[window] > 1
        for offset in range(8)
    }
    num_symbols = sum(character in "#*$%&|<>" for character in text)
    return (
        len(words),
        sum(map(len, words)),
        num_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_counts_match_reference_without_python_udfs_or_shuffle(spark):
    rng = random.Random(1)
    fragments = ["a ", "a ", "a ", "a ", "b\t", "#|", "\n", "é\r\n", "\xa0"]
    rows = make_edge_case_rows() + [
        (100 + n, "".join(rng.choices(fragments, k=n))) for n in range(150)
    ]
    rows += [(300, "a " * 8), (301, "a " * 9)]
    quality_df = evaluate_quality(
        create_documents_df(spark, rows), report=COUNT_COLUMNS
    )
    assert collect_row_counts(quality_df, "doc_id", *COUNT_COLUMNS) == Counter(
        (doc_id, *compute_reference_counts(text or "")) for doc_id, text in rows
    )
    assert not re.search(
        "Python|Arrow|Pandas|hashpartitioning", get_physical_plan(quality_df)
    )


def test_window_hash_collisions_are_not_counted_as_repeats(spark):
    assert zlib.crc32(b"plumless") == zlib.crc32(b"buckeroo")
    suffix = "b c d e f g h"
    docs = create_documents_df(
        spark,
        [
            (1, f"plumless {suffix} buckeroo {suffix}"),
            (2, f"plumless {suffix} x buckeroo {suffix} y " * 2),
        ],
    )
    repeat_counts_df = docs.select(
        "doc_id", compute_text_metrics(F.col("text"))["n_repeat_words"].alias("repeats")
    )
    assert collect_row_counts(repeat_counts_df) == {(1, 0): 1, (2, 36): 1}


def test_each_rule_rejects_low_quality_text_and_keeps_prose(spark):
    rng = random.Random(2)
    clean_text = generate_text(rng, 200)
    line = generate_text(rng, 2)
    failing_text_by_rule = {
        "too_short": generate_text(rng, 19),
        "repeated_windows": f"{clean_text} {clean_text}",
        "symbols": clean_text.replace(" ", " | "),
        "shouting": clean_text.upper(),
        "few_letters": " ".join(str(rng.randrange(10**6)) for _ in range(50)),
        "word_length": " ".join(
            generate_text(rng, 9).replace(" ", "") for _ in range(30)
        ),
        "duplicate_lines": clean_text + f"\n{line}" * 4,
        "placeholder_text": f"{clean_text} Lorem ipsum dolor",
    }
    docs = create_documents_df(
        spark,
        [
            *enumerate(failing_text_by_rule.values()),
            (20, clean_text),
            (20, clean_text),
            (None, generate_text(rng, 20)),
            (21, None),
        ],
    )
    expected = [
        *enumerate(failing_text_by_rule),
        (20, None),
        (20, None),
        (None, None),
        (21, "too_short"),
    ]
    assert collect_row_counts(
        evaluate_quality(docs), "doc_id", "failed_rule"
    ) == Counter(expected)
    filtered_df = drop_low_quality(docs)
    assert filtered_df.columns == docs.columns
    assert collect_row_counts(filtered_df, "doc_id") == {(20,): 2, (None,): 1}


def test_rules_are_ordered_by_marginal_rejections_per_cost():
    rules = [
        QualityRule(name, None) for name in ("dear", "cheap", "same_as_cheap", "idle")
    ]
    failure_patterns = Counter(
        {
            (True, True, True, False): 30,
            (True, False, False, False): 20,
            (False,) * 4: 50,
        }
    )
    steps = order_rules(rules, [10, 1, 2, 0.5], failure_patterns)
    assert [(step.rule.name, step.rejected_share) for step in steps] == [
        ("cheap", 0.3),
        ("dear", 20 / 70),
        ("idle", 0),
        ("same_as_cheap", 0),
    ]


def test_cascade_short_circuits_after_first_failed_rule(spark):
    short_rule = QualityRule("short", lambda metrics: metrics["n_words"] < 1)
    division_rule = QualityRule(
        "dividing", lambda metrics: metrics["word_chars"] / metrics["n_words"] > 3
    )
    cascade = first_failed_rule(
        [CascadeStep(short_rule, 0, 0), CascadeStep(division_rule, 0, 0)],
        compute_text_metrics(F.col("text")),
    )
    docs = create_documents_df(spark, [(1, ""), (2, "long"), (3, "a")])
    assert collect_row_counts(docs.select(cascade)) == {
        ("short",): 1,
        ("dividing",): 1,
        (None,): 1,
    }


def test_empty_table(spark):
    assert evaluate_quality(create_documents_df(spark, [])).count() == 0
