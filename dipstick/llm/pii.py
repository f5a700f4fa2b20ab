"""PII detection and redaction using gradient boosting over candidate spans.

Well-formed email addresses, IPv4 addresses, card numbers and international phone numbers are always
flagged. High-recall recognizers generate additional candidate spans, which may overlap. Boosted trees
score each candidate on its format and context, scores are calibrated per PII kind, and the
highest-probability spans that meet the threshold are selected.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cache
from itertools import batched, islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dipstick.llm.arrays import slice_text_batches
from dipstick.llm.boosting import BoostedTrees, Isotonic
from dipstick.llm.corpus import (
    Batches,
    ColumnBatches,
    wrap_row_in_struct,
    map_batches,
    select_texts,
    sanitized_text,
)
from dipstick.llm.pii_candidates import (
    DETERMINISTIC_RECOGNIZERS,
    CANDIDATE_RECOGNIZERS,
    PII_KINDS,
    PatternRecognizer,
    Span,
    candidate_features,
)
from dipstick.llm.pii_examples import Example, generate_synthetic_examples

_CANDIDATES_PER_CALL = 4096


@dataclass(frozen=True)
class PiiDetector:
    """Boosted-tree PII detector with per-kind calibration and a probability threshold for redaction."""

    trees: BoostedTrees
    calibrations: dict[str, Isotonic]
    threshold: float

    def find(self, texts: pa.Array) -> list[list[Span]]:
        """Return the PII spans in each text, ordered by ``PII_KINDS`` and then by start offset."""
        spans_by_row = [[] for _ in range(len(texts))]
        for recognizer in DETERMINISTIC_RECOGNIZERS:
            for row_index, text, span in _find_matches(recognizer, texts):
                if recognizer.well_formed(text[span.start : span.end]):
                    spans_by_row[row_index].append(span)
        for row_index, scored_spans in self._likely_candidates(texts).items():
            spans_by_row[row_index] += _select_non_overlapping_spans(
                scored_spans, spans_by_row[row_index]
            )
        return spans_by_row

    def _likely_candidates(
        self, texts: pa.Array
    ) -> dict[int, list[tuple[float, Span]]]:
        candidates_by_row = defaultdict(list)
        for recognizer in CANDIDATE_RECOGNIZERS:
            for candidates in batched(
                _find_matches(recognizer, texts), _CANDIDATES_PER_CALL
            ):
                features = np.array(
                    [
                        candidate_features(text, span, recognizer)
                        for _, text, span in candidates
                    ]
                )
                probabilities = self.calibrations[recognizer.kind](
                    self.trees.margins(features)
                )
                for (row_index, _, span), probability in zip(candidates, probabilities):
                    if probability >= self.threshold:
                        candidates_by_row[row_index].append((probability, span))
        return candidates_by_row


def fit_detector(
    examples: Iterable[Example],
    false_negative_cost: float = 1.5,
    max_examples: int = 50_000,
) -> PiiDetector:
    """Train a detector on at most ``max_examples`` labeled texts, holding out every third for calibration.

    ``false_negative_cost`` is the cost of missed PII relative to a false positive, and determines the threshold.
    """
    candidates = [
        (
            candidate_features(text, span, recognizer),
            span in true_spans,
            span.kind,
            index % 3 == 2,
        )
        for index, (text, true_spans) in enumerate(islice(examples, max_examples))
        for recognizer in CANDIDATE_RECOGNIZERS
        for span in recognizer.spans(text)
    ]
    if not candidates:
        raise ValueError("The examples hold nothing that looks like personal data.")
    features, labels, kinds, held_out = map(np.array, zip(*candidates))
    trees = BoostedTrees.fit(features[~held_out], labels[~held_out], trees=60, depth=4)
    margins = trees.margins(features)
    holdout_masks = {
        recognizer.kind: held_out & (kinds == recognizer.kind)
        for recognizer in CANDIDATE_RECOGNIZERS
    }
    calibrations = {
        kind: Isotonic.fit(margins[mask], labels[mask])
        for kind, mask in holdout_masks.items()
    }
    return PiiDetector(trees, calibrations, 1 / (1 + false_negative_cost))


@cache
def default_detector() -> PiiDetector:
    """Return a detector trained deterministically on synthetic examples."""
    return fit_detector(generate_synthetic_examples())


def find_personal_data(
    docs: DataFrame, detector: PiiDetector | None = None
) -> DataFrame:
    """Return each row's ``doc_id`` and PII ``spans``, each with a ``kind``, ``start`` and exclusive ``end``.

    Offsets are in code points. Spans are ordered by ``PII_KINDS`` and then by start offset, and spans of
    different kinds may overlap. Null or empty text has no spans.
    """
    detector = detector or default_detector()

    def detect_spans(batches: Batches) -> ColumnBatches:
        for batch in slice_text_batches(batches):
            yield batch["doc_id"], detector.find(batch["text"])

    return map_batches(
        select_texts(docs),
        detect_spans,
        "doc_id long, spans array<struct<kind: string, start: int, end: int>>",
    )


def redact_personal_data(
    docs: DataFrame, detector: PiiDetector | None = None
) -> DataFrame:
    """Replace each PII span in ``text`` with a placeholder such as ``[EMAIL]``, preserving all rows and columns.

    Overlapping spans are merged into one placeholder. Nulls and texts with no detected PII are unchanged.
    """
    detector = detector or default_detector()

    def redact(batches: Batches) -> ColumnBatches:
        for batch in slice_text_batches(batches):
            detections = zip(batch["text"], detector.find(batch["text"]))
            yield batch["row"], [
                _redact_spans(text.as_py(), spans) if spans else None
                for text, spans in detections
            ]

    rows = wrap_row_in_struct(docs, sanitized_text().alias("text"))
    redacted = map_batches(rows, redact, rows.schema.toNullable())
    return redacted.select(
        F.col("row").withField("text", F.coalesce("text", "row.text")).alias("row")
    ).select("row.*")


def _find_matches(
    recognizer: PatternRecognizer, texts: pa.Array
) -> Iterator[tuple[int, str, Span]]:
    """Yield matches, prefiltering with Arrow's linear-time regex so only matching texts become Python strings."""
    for row_index in pc.indices_nonzero(
        pc.match_substring_regex(texts, recognizer.pattern)
    ).to_pylist():
        text = texts[row_index].as_py()
        for span in recognizer.spans(text):
            yield row_index, text, span


def _select_non_overlapping_spans(
    scored_spans: list[tuple[float, Span]], confirmed_spans: list[Span]
) -> list[Span]:
    """Greedily select non-overlapping candidates by highest probability, breaking ties by longest span.

    Candidates fully covered by ``confirmed_spans`` are skipped.
    """
    is_confirmed, is_selected = np.zeros(
        (2, max(span.end for _, span in scored_spans)), bool
    )
    for span in confirmed_spans:
        is_confirmed[span.start : span.end] = True
    selected_spans = []
    for _, span in sorted(
        scored_spans, key=lambda entry: (-entry[0], entry[1].start - entry[1].end)
    ):
        if (
            not is_selected[span.start : span.end].any()
            and not is_confirmed[span.start : span.end].all()
        ):
            is_selected[span.start : span.end] = True
            selected_spans.append(span)
    return sorted(
        selected_spans, key=lambda span: (PII_KINDS.index(span.kind), span.start)
    )


def _redact_spans(text: str, spans: list[Span]) -> str:
    parts, cursor = [], 0
    for span in sorted(spans, key=lambda span: (span.start, -span.end)):
        if span.start >= cursor:
            parts += [text[cursor : span.start], f"[{span.kind.upper()}]"]
        cursor = max(cursor, span.end)
    return "".join([*parts, text[cursor:]])
