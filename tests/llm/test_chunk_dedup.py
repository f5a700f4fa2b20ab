import random
from collections import Counter
from itertools import groupby, pairwise

import numpy as np

from dipstick.llm.chunk_dedup import (
    GEAR,
    GEAR_SHIFT,
    chunk_offsets,
    gear_hashes,
    remove_repeated_chunks,
)
from tests.llm.corpora import (
    collect_row_counts,
    id_order,
    make_edge_case_rows,
    generate_text,
    create_documents_df,
)


def split_into_chunks(text: str) -> list[bytes]:
    data = text.encode()
    return [
        data[start:end]
        for start, end in pairwise(chunk_offsets(np.frombuffer(data, np.uint8), 48))
    ]


def brute_force(rows) -> Counter:
    seen, results = set(), {}
    for doc_id, text in sorted(set(rows), key=id_order):
        flagged_chunks = []
        for chunk in split_into_chunks(text or ""):
            flagged_chunks.append((chunk in seen, chunk))
            seen.add(chunk)
        runs = [
            (is_duplicate, b"".join(chunk for _, chunk in run))
            for is_duplicate, run in groupby(flagged_chunks, lambda pair: pair[0])
        ]
        deduplicated = b"".join(
            run for is_duplicate, run in runs if not is_duplicate or len(run) < 100
        )
        results[doc_id, text] = (
            doc_id,
            len((text or "").encode()) - len(deduplicated),
            deduplicated.decode(),
        )
    return Counter(results[row] for row in rows)


def test_gear_hashes_match_rolling_recurrence():
    data = random.Random(1).randbytes(300)
    rolling_hash = 0
    expected = []
    for value in data:
        rolling_hash = ((rolling_hash << GEAR_SHIFT) + int(GEAR[value])) % 2**32
        expected.append(rolling_hash)
    assert gear_hashes(np.frombuffer(data, np.uint8)).tolist() == expected


def test_chunks_cover_text_on_character_boundaries_with_bounded_size():
    for text in [
        "",
        "é",
        "🙂" * 500,
        "x" + "漢" * 500,
        "ab" * 700,
        generate_text(random.Random(2), 3000),
    ]:
        chunks = split_into_chunks(text)
        assert "".join(chunk.decode() for chunk in chunks) == text
        assert all(0 < len(chunk) < 4 * 48 + 4 for chunk in chunks)


def test_insertion_changes_only_adjacent_chunks():
    text = generate_text(random.Random(3), 2000)
    before = split_into_chunks(text)
    after = split_into_chunks(text[:500] + "inserted" + text[500:])
    assert len(before) > 200
    assert len(set(before) - set(after)) <= 3


def test_removes_repeated_fifty_word_passages_and_preserves_clean_documents(spark):
    rng = random.Random(4)
    passages = [generate_text(rng, 51) for _ in range(40)]
    phrase = generate_text(rng, 10)
    rows = [
        (
            n,
            f"{generate_text(rng, rng.randrange(90))} {passages[n % 40]} {generate_text(rng, 30)}",
        )
        for n in range(120)
    ]
    rows += [(n, f"{phrase}\n{generate_text(rng, 200)}") for n in range(120, 160)]
    actual = collect_row_counts(
        remove_repeated_chunks(create_documents_df(spark, rows)),
        "doc_id",
        "n_removed",
        "text",
    )
    assert actual == brute_force(rows)
    assert {doc_id for doc_id, n_removed, _ in actual if n_removed} == set(
        range(40, 120)
    )


def test_edge_case_rows_match_brute_force(spark):
    rows = [row for row in make_edge_case_rows() if row[0] != 2**63 - 1]
    assert collect_row_counts(
        remove_repeated_chunks(create_documents_df(spark, rows)),
        "doc_id",
        "n_removed",
        "text",
    ) == brute_force(rows)


def test_empty_table(spark):
    assert remove_repeated_chunks(create_documents_df(spark, [])).count() == 0
