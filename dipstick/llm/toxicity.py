"""Toxicity scores from gradient-boosted trees over dense features, with isotonic calibration.

Part of the lexicon is learned from the labels. To avoid target leakage, each training text is
featurized with an out-of-fold lexicon. The calibration is likewise fitted only on out-of-fold
margins.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from dipstick.llm.arrays import slice_text_batches
from dipstick.llm.boosting import BoostedTrees, Isotonic
from dipstick.llm.corpus import (
    Batches,
    ColumnBatches,
    wrap_row_in_struct,
    document_id,
    map_batches,
    store,
    select_texts,
    sanitized_text,
)
from dipstick.llm.toxicity_features import (
    FEATURES,
    STEM_LENGTHS,
    STRENGTH_TIERS,
    Lexicon,
    WordBatch,
)

_NUM_FOLDS = 4
_BOOSTING_PARAMS = {"trees": 40, "depth": 2}

# A stem must be a prefix of this many distinct words in toxic texts; otherwise "moron" alone would flag "more".
_WORDS_PER_STEM = 3


@dataclass(frozen=True)
class ToxicityModel:
    """A self-contained toxicity classifier whose scores depend only on the input text."""

    lexicon: Lexicon
    trees: BoostedTrees
    calibration: Isotonic

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Return the probability that each text is toxic."""
        return self.calibration(
            self.trees.margins(WordBatch(texts).features(self.lexicon))
        )


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    sample_rows: int = 20_000,
    lexicon_terms: int = 20_000,
) -> ToxicityModel:
    """Fit a model on at most ``sample_rows`` labelled documents, sampled by a hash of their id.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1). Null labels are ignored, texts are deduplicated,
    and conflicting labels resolve to toxic. Without labelled documents, every score is 0.
    Only the ``lexicon_terms`` strongest terms are kept, to limit the size of the model shipped with each task.
    """
    sample = store(_labelled_sample(docs, labels, sample_rows))
    *out_of_fold_lexicons, lexicon = _fit_lexicons(sample, lexicon_terms)

    def extract_features(batches: Batches) -> ColumnBatches:
        for batch in slice_text_batches(batches):
            for fold, fold_lexicon in enumerate(out_of_fold_lexicons):
                if len(fold_batch := batch.filter(pc.equal(batch["fold"], fold))):
                    yield fold_batch["fold"], fold_batch["toxic"], *WordBatch(
                        fold_batch["text"]
                    ).features(fold_lexicon).T

    schema = ", ".join(
        ["fold int", "toxic int", *(f"{name} double" for name in FEATURES)]
    )
    feature_table = map_batches(sample, extract_features, schema).toArrow()
    feature_table = feature_table.sort_by(
        [(name, "ascending") for name in feature_table.column_names]
    )
    folds, targets, *columns = (column.to_numpy() for column in feature_table.columns)
    features = np.column_stack(columns)
    margins = np.zeros(len(targets))
    for fold in range(_NUM_FOLDS):
        is_holdout = folds == fold
        margins[is_holdout] = BoostedTrees.fit(
            features[~is_holdout], targets[~is_holdout], **_BOOSTING_PARAMS
        ).margins(features[is_holdout])
    return ToxicityModel(
        lexicon,
        BoostedTrees.fit(features, targets, **_BOOSTING_PARAMS),
        Isotonic.fit(margins, targets),
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return each row's ``doc_id`` and ``score`` (0 to 1). Null or empty texts are scored as having no words."""

    def score_batches(batches: Batches) -> ColumnBatches:
        for batch in slice_text_batches(batches):
            yield batch["doc_id"], model.scores(batch["text"])

    return map_batches(select_texts(docs), score_batches, "doc_id long, score double")


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Keep rows that score below ``threshold``, preserving all columns. Requires no shuffle."""

    def filter_batches(batches: Batches) -> ColumnBatches:
        for batch in slice_text_batches(batches):
            yield [batch["row"].filter(model.scores(batch["text"]) < threshold)]

    rows = wrap_row_in_struct(docs, sanitized_text().alias("text"))
    return map_batches(rows, filter_batches, StructType([rows.schema["row"]])).select(
        "row.*"
    )


def _labelled_sample(docs: DataFrame, labels: DataFrame, sample_rows: int) -> DataFrame:
    valid_labels = labels.select(
        document_id(), (F.col("toxic").cast("int") != 0).cast("int").alias("toxic")
    ).dropna()
    any_toxic = F.max("toxic").alias("toxic")
    doc_labels = valid_labels.groupBy("doc_id").agg(any_toxic)
    sample_key = F.xxhash64("doc_id") / 2.0**64 + 0.5
    # Pre-filter so that the final top-k task does not read a full sample from every partition.
    candidates = doc_labels.where(
        sample_key <= (2 * sample_rows + 100) / max(doc_labels.count(), 1)
    )
    sampled_labels = candidates.orderBy(sample_key, "doc_id").limit(sample_rows)
    labelled_docs = (
        select_texts(docs)
        .join(F.broadcast(sampled_labels), "doc_id")
        .groupBy("doc_id")
        .agg(F.min("text").alias("text"), any_toxic)
    )
    return (
        labelled_docs.groupBy("text")
        .agg(any_toxic)
        .withColumn("fold", F.pmod(F.xxhash64("text"), F.lit(_NUM_FOLDS)).cast("int"))
    )


def _fit_lexicons(sample: DataFrame, max_terms: int) -> list[Lexicon]:
    """Fit one lexicon of toxic terms per held-out fold, followed by one on the full sample."""
    count_columns = [
        f"{label}_{fold}" for label in ("clean", "toxic") for fold in range(_NUM_FOLDS)
    ]

    def count_words(batches: Batches) -> ColumnBatches:
        for batch in slice_text_batches(batches):
            classes = batch["toxic"].to_numpy() * _NUM_FOLDS + batch["fold"].to_numpy()
            words, counts = WordBatch(batch["text"]).counts(classes, len(count_columns))
            yield words, *counts

    def document_frequency(label: str, holdout_fold: int) -> Column:
        return sum(
            F.col(f"{label}_{fold}")
            for fold in range(_NUM_FOLDS)
            if fold != holdout_fold
        )

    def term_strength(holdout_fold: int) -> Column:
        toxic_count = document_frequency("toxic", holdout_fold)
        clean_count = document_frequency("clean", holdout_fold)
        is_eligible = (F.col("stem") == 0) | (
            F.count_if(toxic_count > 0) >= _WORDS_PER_STEM
        )
        return F.when(
            is_eligible,
            _log_likelihood_ratio(F.sum(toxic_count), F.sum(clean_count), prior),
        ).otherwise(0.0)

    prior = sample.agg((F.zeroifnull(F.sum("toxic")) + 1) / (F.count("*") + 2)).first()[
        0
    ]
    strength_columns = [
        f"without_{holdout_fold}" for holdout_fold in range(_NUM_FOLDS + 1)
    ]
    scored_terms = (
        map_batches(
            sample,
            count_words,
            ", ".join(["word string", *(f"{name} int" for name in count_columns)]),
        )
        .groupBy("word")
        .agg(*(F.sum(name).alias(name) for name in count_columns))
        .withColumn("stem", F.explode(F.lit(list(STEM_LENGTHS))))
        .where(F.length("word") >= F.greatest("stem", F.lit(1)))
        .groupBy(
            "stem",
            F.when(F.col("stem") > 0, F.left("word", "stem"))
            .otherwise(F.col("word"))
            .alias("term"),
        )
        .agg(
            *(
                term_strength(holdout_fold).alias(name)
                for holdout_fold, name in enumerate(strength_columns)
            )
        )
        .where(F.greatest(*strength_columns) >= STRENGTH_TIERS[0])
    )
    top_terms = (
        scored_terms.orderBy(F.greatest(*strength_columns).desc(), "stem", "term")
        .limit(max_terms)
        .toArrow()
    )
    return [_build_lexicon(top_terms, name) for name in strength_columns]


def _log_likelihood_ratio(
    toxic_count: Column, clean_count: Column, prior: float
) -> Column:
    """Return the log-likelihood ratio against the prior, or 0 if the smoothed toxic rate is below ``(1 + prior) / 2``."""
    toxic_rate = (toxic_count + prior) / (toxic_count + clean_count + 1)
    ratio = toxic_count * F.log(toxic_rate / prior) + clean_count * F.log(
        (1 - toxic_rate) / (1 - prior)
    )
    return F.when(toxic_rate >= (1 + prior) / 2, ratio).otherwise(0.0)


def _build_lexicon(scored_terms: pa.Table, strength_column: str) -> Lexicon:
    strong_terms = scored_terms.filter(pc.field(strength_column) >= STRENGTH_TIERS[0])
    terms_by_length = {
        length: strong_terms.filter(pc.field("stem") == length)
        for length in STEM_LENGTHS
    }
    return {
        length: (
            terms["term"].combine_chunks().cast(pa.string()),
            terms[strength_column].to_numpy(),
        )
        for length, terms in terms_by_length.items()
        if len(terms)
    }
