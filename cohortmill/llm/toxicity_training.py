"""Train the toxicity model on labelled sentences.

The model is a multiple-instance SVM (Andrews et al., 2002): every word of a clean sentence must lie on the clean
side of the margin, and at least one word of a toxic sentence, its *witness*, on the toxic side. In each pass, Spark
scores all sampled words and collects a bounded working set to the driver: the witnesses and the highest-scoring clean
words (hard negatives). The SVM is fitted on that set, using a Nystroem kernel approximation over a few landmark words.
"""

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortmill.functions.columns import ColumnOrName, as_column
from cohortmill.llm import string_kernel
from cohortmill.llm.batches import (
    map_batches,
    sizes_to_offsets,
    sizes_to_parent_indices,
    run_start_mask,
    slice_batches,
)
from cohortmill.llm.corpus import stored, to_utf8_bytes
from cohortmill.llm.toxicity import (
    BIAS,
    ToxicityModel,
    evidence,
    compute_margins,
    word_pieces,
)
from cohortmill.operators.joins import skew_aware_join
from cohortmill.operators.sizing import coalesce_if_small

# A word is a witness candidate if its suspicion score reaches both this minimum and this fraction of its row's maximum.
MIN_SUSPICION_SCORE = 1.0
MIN_FRACTION_OF_TOP_SCORE = 0.8

_SENTENCE_END = re.compile(rb"\n|(?<=\w\w[.!?]) ")
_FRAGMENT_BYTES = (5, 7)
_NEWTON_STEPS = 30


@dataclass(frozen=True)
class TrainingConfig:
    """Size limits and hyperparameters for training.

    About ``sample_bytes`` of text per label is sampled by hash, or all of it if less is available.
    Each pass adds at most ``words_per_pass`` words per label to the working set, which together with
    ``landmarks`` bounds the solver's memory use. The costs are the per-class penalties for margin violations.
    """

    sample_bytes: int = 32 * 2**20
    words_per_pass: int = 1500
    landmarks: int = 768
    passes: int = 3
    toxic_cost: float = 6.0
    clean_cost: float = 2.0


def is_held_out(doc_id: ColumnOrName) -> Column:
    """Return whether a document is in the 20% holdout set used for evaluation. False for a null id."""
    return F.coalesce(F.crc32(as_column(doc_id).cast("string")) % 5 == 0, F.lit(False))


def select_training_rows(
    docs: DataFrame, labels: DataFrame, max_per_label: int = 20_000
) -> DataFrame:
    """Return ``text, toxic`` for labelled documents outside the holdout set. Conflicting labels resolve to toxic.

    At most ``max_per_label`` ids per label are sampled by hash, so they can be broadcast and no text is shuffled.
    """
    train_labels = (
        labels.where(~is_held_out("doc_id"))
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
    )
    class_dfs = train_labels.where("toxic != 0"), train_labels.where("toxic = 0")
    toxic, clean = (
        df.orderBy(F.xxhash64("doc_id")).limit(max_per_label) for df in class_dfs
    )
    return (
        docs.select("doc_id", "text")
        .join(F.broadcast(stored(toxic.union(clean))), "doc_id")
        .drop("doc_id")
    )


def fit_toxicity(
    labelled: DataFrame,
    config: TrainingConfig = TrainingConfig(),
    text: ColumnOrName = "text",
    label: ColumnOrName = "toxic",
) -> ToxicityModel:
    """Fit the model on sentences labelled 1 (toxic) or 0 (clean).

    A row may contain many sentences. All sentences of a clean row are clean; in a toxic row, those whose words are
    most associated with toxic rows are treated as toxic. Unlabelled rows are dropped and the rest are deduplicated.
    If either label has no words, or no word is associated with toxic rows, the model classifies nothing as toxic.
    """
    sample = stored(_sample_by_label(labelled, text, label, config.sample_bytes))
    words = stored(_sentence_words(sample))
    vocabulary = stored(_document_frequencies(words))
    toxic_count, clean_count = vocabulary.agg(
        F.sum("in_toxic"), F.sum("in_clean")
    ).first()
    if not toxic_count or not clean_count:
        return ToxicityModel()
    candidates = coalesce_if_small(
        stored(
            _select_toxic_sentences(
                words.where("toxic"),
                _score_word_suspicion(vocabulary, toxic_count / clean_count),
            )
        )
    )
    witnesses = _select_witness_words(
        candidates.withColumnRenamed("suspicion", "margin"), config
    )
    if not witnesses:
        return ToxicityModel()

    # No SVM has been fitted yet, so the first hard negatives are the clean words most similar to the witnesses.
    model = ToxicityModel(list(witnesses), [1.0] * len(witnesses))
    negatives = {}
    for pass_index in range(config.passes):
        if pass_index:
            witnesses = _select_witness_words(_with_margins(candidates, model), config)
        ranked_negatives = _with_margins(
            vocabulary.where("in_clean > 0"), model
        ).orderBy(F.desc("margin"), "word")
        negatives = {
            bytes(row.word): row.in_clean
            for row in ranked_negatives.take(config.words_per_pass)
        } | negatives
        model = _fit_kernel_svm(witnesses, negatives, config)
    return _calibrate(model, sample)


def _sample_by_label(
    labelled: DataFrame, text: ColumnOrName, label: ColumnOrName, sample_bytes: int
) -> DataFrame:
    df = labelled.select(
        to_utf8_bytes(text).alias("text"),
        (as_column(label).cast("int") != 0).alias("toxic"),
    )
    df = df.where("toxic IS NOT NULL").withColumn("text_key", F.xxhash64("text"))
    bytes_by_label = dict(
        df.groupBy("toxic").agg(F.sum(F.octet_length("text"))).collect()
    )
    toxic_fraction, clean_fraction = (
        sample_bytes / (bytes_by_label.get(is_toxic) or 1) for is_toxic in (True, False)
    )
    uniform_hash = F.shiftrightunsigned("text_key", 11) / 2.0**53
    return df.where(
        uniform_hash < F.when(F.col("toxic"), toxic_fraction).otherwise(clean_fraction)
    ).distinct()


def _sentence_words(sample: DataFrame) -> DataFrame:
    """Return each word of each toxic row with its ``sentences``, and only partial ``rows`` counts for clean words."""

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Sequence]:
        for batch in slice_batches(batches, "text"):
            sentences = [
                _SENTENCE_END.split(text) for text in batch["text"].to_pylist()
            ]
            words, word_ids, offsets = word_pieces(
                [sentence for row_sentences in sentences for sentence in row_sentences]
            )
            word_ids, sentence_ids = np.divmod(
                np.sort(
                    word_ids.astype(np.int64) << 32
                    | sizes_to_parent_indices(np.diff(offsets))
                ),
                2**32,
            )
            sentence_counts = np.fromiter(map(len, sentences), np.int64)
            row_indices = sizes_to_parent_indices(sentence_counts)[sentence_ids]
            run_starts = np.flatnonzero(
                run_start_mask(word_ids) | run_start_mask(row_indices)
            )
            sentence_lists = pa.ListArray.from_arrays(
                np.append(run_starts, len(sentence_ids)),
                sentence_ids - sizes_to_offsets(sentence_counts)[row_indices],
            )
            word_ids = word_ids[run_starts]
            row_indices = row_indices[run_starts]
            is_toxic = np.asarray(batch["toxic"])[row_indices]
            keys = batch["text_key"].take(row_indices[is_toxic])
            yield is_toxic[is_toxic], words.take(word_ids[is_toxic]), np.ones(
                len(keys), np.int64
            ), keys, sentence_lists.filter(is_toxic)
            clean_word_ids, row_counts = np.unique_counts(word_ids[~is_toxic])
            null_columns = pa.nulls(len(clean_word_ids), keys.type), pa.nulls(
                len(clean_word_ids), sentence_lists.type
            )
            yield np.zeros(len(clean_word_ids), bool), words.take(
                clean_word_ids
            ), row_counts, *null_columns

    return map_batches(
        sample,
        tokenize_batches,
        "toxic boolean, word binary, rows bigint, text_key bigint, sentences array<long>",
    )


def _document_frequencies(words: DataFrame) -> DataFrame:
    return words.groupBy("word").agg(
        F.expr("sum(if(toxic, rows, 0)) AS in_toxic"),
        F.expr("sum(if(toxic, 0, rows)) AS in_clean"),
    )


def _score_word_suspicion(vocabulary: DataFrame, baseline_ratio: float) -> DataFrame:
    """Return ``word, suspicion`` for words that are overrepresented in toxic rows.

    Each byte n-gram (``fragment``) is scored by a Poisson lower confidence bound on the log of its toxic-to-clean
    ratio relative to the baseline. A word takes its highest n-gram score, so variants of an insult pool their counts.
    """
    padded_word = F.concat(F.lit(b" "), "word", F.lit(b" "))

    def extract_ngrams(length: int) -> Column:
        starts = F.sequence(
            F.lit(1), F.greatest(F.octet_length(padded_word) - length + 1, F.lit(1))
        )
        return F.transform(
            starts, lambda start: F.substring(padded_word, start, length)
        )

    ngrams = vocabulary.withColumn(
        "fragment", F.explode(F.array_union(*map(extract_ngrams, _FRAGMENT_BYTES)))
    )
    toxic_lower_bound = (F.sqrt("in_toxic") - 0.9) ** 2
    clean_upper_bound = (F.sqrt("in_clean") + 0.9) ** 2
    ngram_scores = (
        ngrams.groupBy("fragment")
        .agg(F.sum("in_toxic").alias("in_toxic"), F.sum("in_clean").alias("in_clean"))
        .where("in_toxic > 1")
        .select(
            "fragment",
            F.log(toxic_lower_bound / clean_upper_bound / baseline_ratio).alias(
                "suspicion"
            ),
        )
        .where(F.col("suspicion") >= MIN_SUSPICION_SCORE)
    )
    scored_words = skew_aware_join(
        ngrams.where("in_toxic > 0"), stored(ngram_scores), ["fragment"]
    )
    return stored(
        scored_words.groupBy("word").agg(F.max("suspicion").alias("suspicion"))
    )


def _select_toxic_sentences(
    toxic_words: DataFrame, word_scores: DataFrame
) -> DataFrame:
    """Return ``text_key, sentence_no, word, suspicion`` for the sentences containing each row's top-scoring words."""
    max_score = F.max("suspicion").over(Window.partitionBy("text_key"))
    scored_words = skew_aware_join(toxic_words, word_scores, ["word"]).withColumn(
        "worst", max_score
    )
    candidates = scored_words.where(
        F.col("suspicion") >= MIN_FRACTION_OF_TOP_SCORE * F.col("worst")
    )
    return candidates.select(
        "text_key",
        F.explode(F.array_distinct("sentences")).alias("sentence_no"),
        "word",
        "suspicion",
    )


def _with_margins(words: DataFrame, model: ToxicityModel) -> DataFrame:
    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Sequence]:
        table = model.table()
        return (
            [*batch.columns, compute_margins(batch["word"], table)] for batch in batches
        )

    return map_batches(
        words, score_batches, words.withColumn("margin", F.lit(0.0)).schema
    )


def _select_witness_words(
    scored_words: DataFrame, config: TrainingConfig
) -> dict[bytes, int]:
    """Return the words with the highest margin in a toxic sentence and their row counts, most frequent first."""
    witnesses = scored_words.groupBy("text_key", "sentence_no").agg(
        F.max(F.struct("margin", "word"))["word"].alias("word")
    )
    witness_counts = (
        witnesses.groupBy("word")
        .agg(F.count_distinct("text_key").alias("rows"))
        .orderBy(F.desc("rows"), "word")
    )
    return {
        bytes(word): row_count
        for word, row_count in witness_counts.take(config.words_per_pass)
    }


def _fit_kernel_svm(
    witnesses: dict[bytes, int], negatives: dict[bytes, int], config: TrainingConfig
) -> ToxicityModel:
    landmarks = list(
        dict.fromkeys([*list(witnesses)[: config.landmarks // 2], *negatives])
    )[: config.landmarks]
    basis = pa.array(landmarks, pa.binary())
    eigenvalues, eigenvectors = np.linalg.eigh(
        string_kernel.kernel_matrix(basis, basis).astype(np.float64)
    )
    whitening = (
        eigenvectors[:, eigenvalues > 1e-4] / np.sqrt(eigenvalues[eigenvalues > 1e-4])
    ).astype(np.float32)
    features = (
        string_kernel.kernel_matrix(
            pa.array([*witnesses, *negatives], pa.binary()), basis
        )
        @ whitening
    )
    labels = np.repeat([1.0, -1.0], [len(witnesses), len(negatives)])
    costs = np.where(labels > 0, config.toxic_cost, config.clean_cost)
    weights = _minimise_squared_hinge(
        features, labels, costs * np.sqrt([*witnesses.values(), *negatives.values()])
    )
    return ToxicityModel(landmarks, (whitening @ weights).tolist())


def _minimise_squared_hinge(
    features: np.ndarray, labels: np.ndarray, costs: np.ndarray
) -> np.ndarray:
    """Solve the squared hinge loss SVM in the primal (Chapelle, 2007)."""

    def squared_hinge_loss(outputs: np.ndarray) -> tuple[np.ndarray, ...]:
        slack = np.maximum(1 - labels * (outputs + BIAS), 0)
        return costs * slack**2 / 2, -costs * labels * slack, costs * (slack > 0)

    return _minimise_newton(features, squared_hinge_loss, np.zeros(features.shape[1]))


def _calibrate(model: ToxicityModel, sample: DataFrame) -> ToxicityModel:
    """Calibrate the model with Platt scaling, after aggregating the sample by label and rounded evidence in Spark."""

    def bin_evidence(batches: Iterator[pa.RecordBatch]) -> Iterator[Sequence]:
        table = model.table()
        for batch in batches:
            yield batch["toxic"], pa.array(
                evidence(batch["text"], table).round(1).tolist(), pa.list_(pa.float64())
            )

    bins = (
        map_batches(sample, bin_evidence, "toxic boolean, evidence array<double>")
        .groupBy("toxic", "evidence")
        .count()
    )
    labels, features, counts = map(np.array, zip(*sorted(bins.collect())))

    def logistic_loss(log_odds: np.ndarray) -> tuple[np.ndarray, ...]:
        probs = np.exp(-np.logaddexp(0, -log_odds))
        cross_entropy = np.logaddexp(0, log_odds) - labels * log_odds
        return (
            counts * cross_entropy,
            counts * (probs - labels),
            counts * probs * (1 - probs),
        )

    return replace(
        model,
        calibration=_minimise_newton(
            features, logistic_loss, np.array(model.calibration)
        ).tolist(),
    )


def _minimise_newton(features: np.ndarray, loss_fn, prior: np.ndarray) -> np.ndarray:
    """Find the weights minimising the loss of ``features @ weights`` plus half their squared L2 distance to ``prior``.

    ``loss_fn`` returns the per-sample loss and its first and second derivatives.
    """

    def objective(weights: np.ndarray) -> float:
        return ((weights - prior) ** 2).sum() / 2 + loss_fn(
            features @ weights.astype(features.dtype)
        )[0].sum()

    weights = prior
    for _ in range(_NEWTON_STEPS):
        _, gradients, hessian_diag = (
            term.astype(features.dtype)
            for term in loss_fn(features @ weights.astype(features.dtype))
        )
        weighted_features = features[hessian_diag > 0] * np.sqrt(
            hessian_diag[hessian_diag > 0, None]
        )
        step = np.linalg.solve(
            weighted_features.T @ weighted_features + np.eye(len(prior)),
            gradients @ features + weights - prior,
        )
        best_weights = min(
            (weights - step / 2**halvings for halvings in range(10)), key=objective
        )
        if objective(best_weights) > objective(weights) * (1 - 1e-5):
            break
        weights = best_weights
    return weights
