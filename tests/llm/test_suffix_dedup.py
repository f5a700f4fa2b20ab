import os
import random
from collections import Counter
from itertools import groupby

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from dipstick.llm.suffix_arrays import longest_previous_factors, suffix_array
from dipstick.llm.suffix_dedup import remove_repeated_substrings
from dipstick.session import settings as session_settings
from tests.llm.corpora import (
    id_order,
    make_edge_case_rows,
    generate_text,
    create_documents_df,
)


def brute_force(rows, min_bytes: int, keep_first: bool) -> Counter:
    documents = [
        (doc_id, (text or "").encode()) for doc_id, text in sorted(rows, key=id_order)
    ]
    window_counts = Counter(
        data[start : start + min_bytes]
        for _, data in documents
        for start in range(len(data) - min_bytes + 1)
    )
    seen, results = set(), Counter()
    for doc_id, data in documents:
        removed_mask = np.zeros(len(data), bool)
        for start in range(len(data) - min_bytes + 1):
            window = data[start : start + min_bytes]
            if window in seen if keep_first else window_counts[window] > 1:
                removed_mask[start : start + min_bytes] = True
            seen.add(window)
        removed_spans = [
            list(span)
            for is_removed, span in groupby(range(len(data)), removed_mask.__getitem__)
            if is_removed
        ]
        deduplicated = np.frombuffer(data, np.uint8)[~removed_mask].tobytes()
        results[
            doc_id,
            len(data),
            int(removed_mask.sum()),
            tuple((span[0], span[-1] + 1) for span in removed_spans),
            deduplicated,
        ] += 1
    return results


def run(spark, rows, **options) -> Counter:
    result_rows = remove_repeated_substrings(
        create_documents_df(spark, rows), **options
    ).collect()
    return Counter(
        (*row[:3], tuple(map(tuple, row.removed)), bytes(row.kept))
        for row in result_rows
    )


def make_overlapping_rows():
    """Return documents containing overlapping excerpts of one source, with lengths near the match threshold."""
    rng = random.Random(3)
    source = generate_text(rng, 220)
    excerpts = [
        source[(start := rng.randrange(500)) : start + rng.randint(330, 460)]
        for _ in range(60)
    ]
    return list(
        enumerate(
            generate_text(rng, rng.randrange(40))
            + excerpt
            + generate_text(rng, rng.randrange(40))
            for excerpt in excerpts
        )
    )


@settings(deadline=None, database=None)
@given(st.lists(st.integers(0, 2), min_size=1, max_size=60))
def test_suffix_array_and_longest_previous_factors_match_brute_force(symbols):
    suffix_order, lcp = suffix_array(np.array(symbols), np.ones(len(symbols), bool), 64)
    assert suffix_order.tolist() == sorted(
        range(len(symbols)), key=lambda start: symbols[start:]
    )
    expected = [
        max(
            [
                0,
                *(
                    len(os.path.commonprefix([symbols[start:], symbols[n:]]))
                    for n in range(start)
                ),
            ]
        )
        for start in suffix_order
    ]
    assert longest_previous_factors(suffix_order, lcp).tolist() == expected


@pytest.mark.parametrize(
    ("keep_first", "bucket_pieces"), [(True, 512), (False, 512), (True, 3), (False, 3)]
)
def test_deduplicates_overlapping_excerpts_with_and_without_bucket_splitting(
    spark, keep_first, bucket_pieces
):
    actual = run(
        spark,
        make_overlapping_rows(),
        keep_first=keep_first,
        bucket_pieces=bucket_pieces,
    )
    assert actual == brute_force(make_overlapping_rows(), 400, keep_first)


def test_buckets_that_span_arrow_batches(spark):
    with session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        assert run(spark, make_overlapping_rows(), keep_first=False) == brute_force(
            make_overlapping_rows(), 400, keep_first=False
        )


@pytest.mark.parametrize(
    ("min_bytes", "keep_first"), [(1, True), (9, False), (13, True)]
)
def test_short_windows_over_binary_alphabet(spark, min_bytes, keep_first):
    rng = random.Random(min_bytes)
    rows = [(n, "".join(rng.choices("ab", k=rng.randrange(60)))) for n in range(25)]
    actual = run(
        spark, rows, min_bytes=min_bytes, keep_first=keep_first, bucket_pieces=20
    )
    assert actual == brute_force(rows, min_bytes, keep_first)


def test_threshold_is_exact_and_matches_do_not_cross_documents(spark):
    rng = random.Random(5)
    at_threshold, below_threshold, split_text = (
        "".join(rng.choices("abcdefgh", k=size)) for size in (400, 399, 600)
    )
    rows = [
        (1, f"1{at_threshold}2{below_threshold}3"),
        (2, f"4{below_threshold}5{at_threshold}6"),
        (3, split_text[:300]),
        (4, split_text[300:]),
        (5, split_text),
    ]
    assert {row[0]: row[3] for row in run(spark, rows)} == {
        1: (),
        2: ((401, 801),),
        3: (),
        4: (),
        5: (),
    }


def test_edge_case_rows_match_brute_force(spark):
    assert run(spark, make_edge_case_rows(), keep_first=False) == brute_force(
        make_edge_case_rows(), 400, keep_first=False
    )


def test_duplicate_rows_both_count_as_first_occurrence(spark):
    text = generate_text(random.Random(1), 200)
    actual = run(spark, [(1, text), (1, text), (None, text)])
    assert {row[0]: row[2] for row in actual} == {1: 0, None: len(text.encode())}


def test_empty_table(spark):
    assert not run(spark, [])
