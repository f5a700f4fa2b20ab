"""Quality rules evaluated as a short-circuit cascade, using only built-in Spark functions.

Rules are profiled on a sample and then chained into one CASE expression, in descending order of
rejections per second. Evaluation stops at the first rule that rejects a document.
The order affects the cost and which rule is reported, but never whether a document is kept.
"""

import time
from collections import Counter
from collections.abc import Callable, Mapping, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dipstick.llm.corpus import wrap_row_in_struct, store, select_texts, sanitized_text

_OTHER_WHITE_SPACE = "\t\n\x0b\x0c\r"
_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_WINDOW_WORDS = 8

# A window's fingerprint XORs the CRC-32 of its words, each shifted left this many bits more than the next.
_BITS_PER_WORD = 3

# Timings below this are noise.
_MIN_SECONDS = 0.005

TextMetrics = Mapping[str, Column]


class QualityRule(NamedTuple):
    """A named rule. ``rejects`` takes the output of ``compute_text_metrics``; a null result does not reject."""

    name: str
    rejects: Callable[[TextMetrics], Column]


class CascadeStep(NamedTuple):
    """A rule with its cost on the sample and its rejection rate among rows that pass the earlier steps."""

    rule: QualityRule
    seconds: float
    rejected_share: float


BASE_RULES = (
    QualityRule("too_short", lambda metrics: metrics["n_words"] < 20),
    QualityRule(
        "repeated_windows",
        lambda metrics: 100 * metrics["n_repeat_words"] > 30 * metrics["n_words"],
    ),
)

RULES = (
    *BASE_RULES,
    QualityRule(
        "symbols",
        lambda metrics: 100 * metrics["n_symbols"] > 3 * metrics["word_chars"],
    ),
    QualityRule(
        "shouting",
        lambda metrics: 100 * metrics["n_capitals"] > 40 * metrics["word_chars"],
    ),
    QualityRule(
        "few_letters",
        lambda metrics: 100 * metrics["n_non_letters"] > 50 * metrics["word_chars"],
    ),
    QualityRule(
        "word_length",
        lambda metrics: ~F.try_divide(
            metrics["word_chars"], metrics["n_words"]
        ).between(2.5, 12),
    ),
    QualityRule(
        "duplicate_lines",
        lambda metrics: 100 * metrics["n_dup_lines"] > 50 * metrics["n_lines"],
    ),
    QualityRule(
        "placeholder_text", lambda metrics: metrics["text"].rlike("(?i)lorem ipsum")
    ),
)


def compute_text_metrics(text: Column, words: Column | None = None) -> TextMetrics:
    """Return the columns available to rules, keyed by name: the ``text`` itself and its count metrics.

    Pass a precomputed ``words`` column to avoid splitting the text more than once.
    """
    words = _words(text) if words is None else words
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(_WORD_PATTERN))

    def count_chars(pattern: str) -> Column:
        return F.length(text) - F.length(F.regexp_replace(text, f"{pattern}+", ""))

    counts = {
        "n_words": F.size(words),
        "word_chars": F.length(F.concat_ws("", words)),
        "n_symbols": count_chars("[#*$%&|<>]"),
        "n_capitals": count_chars(r"\p{Lu}"),
        "n_non_letters": count_chars(r"[^\p{L}\p{M}\x20\x09-\x0D]"),
        "n_lines": F.size(lines),
        "n_dup_lines": _let(
            lines,
            lambda bound_lines: F.size(bound_lines)
            - F.size(F.array_distinct(bound_lines)),
        ),
        "n_repeat_words": _let(words, _words_in_repeated_windows),
    }
    return {"text": text} | {name: count.cast("long") for name, count in counts.items()}


def evaluate_quality(
    docs: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    report: Sequence[str] = (),
    sample_rows: int = 1000,
) -> DataFrame:
    """Return each row's ``doc_id``, the metrics named in ``report``, the first ``failed_rule`` and ``kept``.

    A null or empty text has no words and fails as too short. The words and the reported metrics are
    computed once for all rows, and the rules reuse them during both profiling and evaluation.
    """
    word_columns = {"words": _words(F.col("text"))}
    metric_exprs = compute_text_metrics(F.col("text"), F.col("words"))
    report_columns = {name: metric_exprs[name] for name in report}
    metrics = metric_exprs | {name: F.col(name) for name in report}
    steps = plan_cascade(
        _sample(select_texts(docs), sample_rows)
        .withColumns(word_columns)
        .withColumns(report_columns),
        rules,
        metrics,
    )
    evaluated_df = (
        select_texts(docs)
        .withColumns(word_columns)
        .withColumns(report_columns)
        .withColumn("failed_rule", first_failed_rule(steps, metrics))
    )
    return evaluated_df.select(
        "doc_id", *report, "failed_rule", F.col("failed_rule").isNull().alias("kept")
    )


def drop_low_quality(
    docs: DataFrame, rules: Sequence[QualityRule] = RULES, sample_rows: int = 1000
) -> DataFrame:
    """Return the rows that ``evaluate_quality`` marks as kept, with all their columns."""
    metrics = compute_text_metrics(F.col("text"))
    steps = plan_cascade(_sample(select_texts(docs), sample_rows), rules, metrics)
    return (
        wrap_row_in_struct(docs, sanitized_text().alias("text"))
        .where(first_failed_rule(steps, metrics).isNull())
        .select("row.*")
    )


def plan_cascade(
    sample_df: DataFrame, rules: Sequence[QualityRule], metrics: TextMetrics
) -> list[CascadeStep]:
    """Profile each rule's cost and rejections on a bounded sample, and order the rules accordingly."""
    sample_df = store(sample_df)
    predicates = [F.coalesce(rule.rejects(metrics), F.lit(False)) for rule in rules]
    outcome_counts = (
        sample_df.select(F.array(*predicates).alias("verdicts"))
        .groupBy("verdicts")
        .count()
        .collect()
    )

    def time_expression(column: Column) -> float:
        start_time = time.perf_counter()
        sample_df.select(column).write.format("noop").mode("append").save()
        return time.perf_counter() - start_time

    overhead = time_expression(F.octet_length("text"))
    costs = [
        max(time_expression(predicate) - overhead, _MIN_SECONDS)
        for predicate in predicates
    ]
    return order_rules(
        rules,
        costs,
        Counter({tuple(outcome): count for outcome, count in outcome_counts}),
    )


def order_rules(
    rules: Sequence[QualityRule], costs: Sequence[float], outcome_counts: Counter
) -> list[CascadeStep]:
    """Greedily order rules by remaining rows rejected per unit cost, breaking ties by lowest cost.

    ``outcome_counts`` maps each tuple of rule results to its row count, which accounts for overlap between rules.
    """
    steps, remaining = [], list(range(len(rules)))
    while remaining:
        rejections = {
            i: sum(count for outcome, count in outcome_counts.items() if outcome[i])
            for i in remaining
        }
        best = max(remaining, key=lambda i: (rejections[i] / costs[i], -costs[i]))
        steps.append(
            CascadeStep(
                rules[best],
                costs[best],
                rejections[best] / max(outcome_counts.total(), 1),
            )
        )
        outcome_counts = Counter(
            {
                outcome: count
                for outcome, count in outcome_counts.items()
                if not outcome[best]
            }
        )
        remaining.remove(best)
    return steps


def first_failed_rule(steps: Sequence[CascadeStep], metrics: TextMetrics) -> Column:
    """Return the name of the first rule that rejects the row, or null. Later rules are not evaluated."""
    empty_case = F.when(F.lit(False), F.lit(""))
    return reduce(
        lambda cascade, step: cascade.when(step.rule.rejects(metrics), step.rule.name),
        steps,
        empty_case,
    )


def _sample(df: DataFrame, size: int) -> DataFrame:
    return df.sample(min(1.0, size / max(df.count(), 1)), seed=0)


def _words(text: Column) -> Column:
    """Split text on whitespace. Splitting on one literal character avoids a regex, which halves the cost."""
    normalized = reduce(
        lambda acc, char: F.replace(acc, F.lit(char), F.lit(" ")),
        _OTHER_WHITE_SPACE,
        text,
    )
    return F.array_remove(F.split(normalized, " "), "")


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. Inside a lambda, Spark would recompute it per element."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def _words_in_repeated_windows(words: Column) -> Column:
    """Count the words covered by a window that occurs more than once.

    Most texts short-circuit because all window fingerprints are distinct. Otherwise, only windows that
    share a fingerprint are compared as strings, so a hash collision affects speed but not correctness.
    """

    def build_window(position: Column) -> Column:
        window = F.concat_ws(" ", F.slice(words, position + 1, _WINDOW_WORDS))
        return F.struct(window.alias("window"), position.alias("place"))

    def count_repeated_words(fingerprints: Column) -> Column:
        all_distinct = F.size(F.array_distinct(fingerprints)) == F.size(fingerprints)
        packed = F.transform(
            fingerprints,
            lambda fingerprint, position: F.shiftleft(fingerprint, 32) + position,
        )
        candidates = _filter_duplicate_entries(
            packed, lambda entry: F.shiftright(entry, 32)
        )
        positions = F.transform(
            candidates, lambda entry: entry.bitwiseAND(0xFFFFFFFF).cast("int")
        )
        repeated = _filter_duplicate_entries(
            F.transform(positions, build_window), lambda entry: entry["window"]
        )
        return F.when(all_distinct, 0).otherwise(
            _count_covered_words(F.sort_array(repeated["place"]))
        )

    return F.when(
        F.size(words) > _WINDOW_WORDS,
        _let(_window_fingerprints(words), count_repeated_words),
    ).otherwise(0)


def _window_fingerprints(words: Column, width: int = _WINDOW_WORDS) -> Column:
    """Hash each window of ``width`` words by combining the hashes of its halves. ``width`` must be a power of two."""
    if width == 1:
        return F.transform(words, lambda word: F.crc32(word))
    half = width // 2

    def combine_hashes(left: Column, right: Column) -> Column:
        return F.shiftleft(left, _BITS_PER_WORD * half).bitwiseXOR(right)

    def combine_halves(hashes: Column) -> Column:
        n_windows = F.size(hashes) - half
        return F.zip_with(
            F.slice(hashes, 1, n_windows),
            F.slice(hashes, half + 1, n_windows),
            combine_hashes,
        )

    return _let(_window_fingerprints(words, half), combine_halves)


def _filter_duplicate_entries(
    entries: Column, key: Callable[[Column], Column]
) -> Column:
    """Return the entries whose ``key`` occurs more than once. Sorting the entries must make equal keys adjacent."""

    def keep_duplicates(sorted_entries: Column) -> Column:
        def is_duplicate(entry: Column, index: Column) -> Column:
            prev_entry = F.get(sorted_entries, index - 1)
            next_entry = F.get(sorted_entries, index + 1)
            return key(entry).eqNullSafe(key(prev_entry)) | key(entry).eqNullSafe(
                key(next_entry)
            )

        return F.filter(sorted_entries, is_duplicate)

    return _let(F.sort_array(entries), keep_duplicates)


def _count_covered_words(positions: Column) -> Column:
    def add_window(acc: Column, position: Column) -> Column:
        n_new_words = F.least(position - acc["last"], F.lit(_WINDOW_WORDS))
        return F.struct(
            (acc["words"] + n_new_words).alias("words"), position.alias("last")
        )

    return F.aggregate(
        positions,
        F.struct(F.lit(0).alias("words"), F.lit(-_WINDOW_WORDS).alias("last")),
        add_window,
    )["words"]
