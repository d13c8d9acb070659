"""A toxicity classifier regularized so that it does not learn to treat identity terms as toxic.

The model is a logistic regression on word and word-prefix counts. In each labelled sentence containing an identity
term, that term is swapped for others in the same category, and training penalizes the squared change in the logit
(counterfactual logit pairing, Garg et al., 2019).
"""

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, log, when, xxhash64

from formtally.llm.frames import (
    map_batches,
    cache_per_worker,
    stored,
    text_or_empty,
    with_arrow_columns,
)
from formtally.llm.words import hash_strings, split_words, replace_punctuation
from formtally.runtime import scratch_scope, pickle_module_by_value

pickle_module_by_value(__name__)

# Neutral terms for demographic groups. Terms on the same line are interchangeable in a sentence.
IDENTITY_TERMS = (
    "atheist buddhist catholic christian hindu jewish muslim protestant sikh",
    "atheists buddhists catholics christians hindus jews muslims protestants sikhs",
    "bisexual gay heterosexual homosexual lesbian nonbinary queer straight trans transgender",
    "african american arab asian black chinese european hispanic indian latino mexican white",
    "africans americans arabs asians europeans hispanics immigrants indians latinos mexicans refugees",
    "boy female girl male man woman",
    "boys females girls males men women",
    "autistic blind deaf disabled elderly young",
)

# Word prefixes of these lengths are also features, so that words with the same stem share weights.
STEM_LENGTHS = (3, 4, 5, 6, 7)

# Feature selection thresholds: the minimum toxic-to-clean rate ratio and the minimum G-test statistic.
MIN_RATE_RATIO = 4.0
MIN_EVIDENCE = 12.0

# Counts are divided by sqrt(word count + LENGTH_OFFSET), so a single word does not dominate a short text's score.
LENGTH_OFFSET = 100

WEIGHT_DECAY = 0.02
FIT_STEPS = 600


@dataclass(frozen=True)
class ToxicityModel:
    """Logistic regression parameters: a ``bias`` and the ``weights`` of words and stems (keyed as 'stem*')."""

    weights: dict[str, float]
    bias: float


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = 40_000,
    max_features: int = 5_000,
    counterfactual_weight: float = 5.0,
    identity_terms: Sequence[str] = IDENTITY_TERMS,
) -> ToxicityModel:
    """Train a toxicity model on the documents listed in ``labels`` (``doc_id``, ``toxic`` 0 or 1).

    Labelled texts and counterfactual pairs are each sampled by hash, up to ``max_rows``. Executors count words and
    select at most ``max_features``; only those counts are collected to the driver for fitting. Label rows with nulls
    are ignored, an ID with conflicting labels is treated as toxic, and duplicate examples are dropped. With no toxic
    labels, the model classifies nothing as toxic.
    """
    deduped_labels_df = (
        labels.dropna(subset=["doc_id", "toxic"])
        .groupBy("doc_id")
        .agg((F.max("toxic") > 0).alias("toxic"))
    )
    with scratch_scope():
        sampled_labels_df = stored(
            deduped_labels_df.orderBy(xxhash64("doc_id")).limit(max_rows)
        )
        labelled_df = docs.select("doc_id", text_or_empty().alias("text")).join(
            broadcast(sampled_labels_df), "doc_id"
        )
        sample_df = stored(labelled_df.select("text", "toxic"))
        features, log_ratios = _select_features(sample_df, max_features)
        sparse_schema = "draw bigint, features array<int>, values array<double>"
        examples_df = with_arrow_columns(
            sample_df,
            partial(_featurize_examples, features),
            sparse_schema,
            col("text"),
        ).drop("text")
        counterfactuals_df = map_batches(
            sample_df.select("text"),
            partial(_featurize_counterfactuals, features, identity_terms),
            sparse_schema,
        )
        tables = [
            df.distinct().orderBy(df.columns).limit(max_rows).toArrow()
            for df in (examples_df, counterfactuals_df)
        ]
    weights, bias = _fit_logistic_regression(*tables, log_ratios, counterfactual_weight)
    return ToxicityModel(
        {
            name: float(weight)
            for name, weight in zip(features, weights, strict=True)
            if weight
        },
        bias,
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``toxicity``, the probability that the text as a whole is toxic.

    Null or empty text gets the model's lowest score. Rows are scored independently, using only the text. An existing
    ``toxicity`` column is replaced.
    """
    get_scorer = cache_per_worker(
        docs.sparkSession, _build_scorer, model.weights, model.bias
    )
    return with_arrow_columns(
        docs, lambda texts: [get_scorer()(texts)], "toxicity double", text_or_empty()
    )


def _select_features(
    sample_df: DataFrame, max_features: int
) -> tuple[list[str], np.ndarray]:
    """Return the features most significantly associated with toxicity and their log toxic-to-clean rate ratios."""
    partial_counts_df = map_batches(
        sample_df, _count_features, "feature string, toxic bigint, clean bigint"
    )
    counts_df = stored(
        partial_counts_df.groupBy("feature").agg(
            F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")
        )
    )
    total_toxic, total_clean = counts_df.agg(F.sum("toxic"), F.sum("clean")).first()
    if not total_toxic or not total_clean:
        return [], np.zeros(0)
    toxic = col("toxic")
    clean = col("clean")
    toxic_fraction = total_toxic / (total_toxic + total_clean)
    g_statistic = 2 * sum(
        when(
            observed > 0,
            observed * log(observed / ((toxic + clean) * expected_fraction)),
        ).otherwise(0)
        for observed, expected_fraction in (
            (toxic, toxic_fraction),
            (clean, 1 - toxic_fraction),
        )
    )
    rate_ratio = (toxic / toxic_fraction + 1) / (clean / (1 - toxic_fraction) + 1)
    significant_df = counts_df.where(
        (rate_ratio >= MIN_RATE_RATIO) & (g_statistic >= MIN_EVIDENCE)
    )
    top_features = (
        significant_df.orderBy(g_statistic.desc(), "feature")
        .limit(max_features)
        .select("feature", log(rate_ratio))
        .toArrow()
    )
    return top_features[0].to_pylist(), top_features[1].to_numpy()


class _FeatureBatch:
    """A batch of texts tokenized into ``words``, with feature ``names`` and each one's source word ID in ``owners``."""

    def __init__(self, texts: pa.Array):
        self.words = split_words(replace_punctuation(pc.utf8_lower(texts)))
        distinct_words = self.words.distinct.cast(pa.string())
        lengths = pc.utf8_length(distinct_words).to_numpy()
        names = [distinct_words]
        word_ids = [np.arange(len(distinct_words))]
        for length in STEM_LENGTHS:
            word_ids.append(np.flatnonzero(lengths >= length))
            stems = pc.utf8_slice_codeunits(
                distinct_words.take(word_ids[-1]), 0, length
            )
            names.append(pc.binary_join_element_wise(stems, "*", ""))
        self.names = pa.concat_arrays(names)
        self.owners = np.concatenate(word_ids)

    def values(
        self, features: Sequence[str] | pa.Array
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return length-normalized counts as COO arrays (row, feature index, value), sorted by row and then feature."""
        feature_ids = pc.index_in(self.names, pa.array(features, pa.string()))
        word_features = pa.table(
            {"word": self.owners, "feature": feature_ids}
        ).drop_null()
        has_feature = np.isin(self.words.ids, word_features["word"].to_numpy())
        occurrences = pa.table(
            {
                "row": self.words.rows[has_feature],
                "word": self.words.ids[has_feature].astype(np.int64),
            }
        )
        pairs = occurrences.join(word_features, "word", use_threads=False)
        n_columns = max(len(features), 1)
        flat_indices, counts = np.unique(
            pairs["row"].to_numpy() * n_columns + pairs["feature"].to_numpy(),
            return_counts=True,
        )
        return (
            flat_indices // n_columns,
            flat_indices % n_columns,
            counts
            / np.sqrt(self.words.counts[flat_indices // n_columns] + LENGTH_OFFSET),
        )


def _build_scorer(weights: dict[str, float], bias: float):
    features = pa.array(list(weights), pa.string())
    coefficients = np.array(list(weights.values()))

    def score(texts: pa.Array) -> np.ndarray:
        rows, columns, values = _FeatureBatch(texts).values(features)
        return _sigmoid(
            bias + np.bincount(rows, coefficients[columns] * values, len(texts))
        )

    return score


def _count_features(texts: pa.Array, toxic: pa.Array) -> list[pa.Array]:
    """Count features by class. Each word counts once per text, so repetition within a text cannot inflate counts."""
    batch = _FeatureBatch(texts)
    vocab_size = max(len(batch.words.distinct), 1)
    rows, word_ids = np.divmod(
        pc.unique(pa.array(batch.words.rows * vocab_size + batch.words.ids)).to_numpy(),
        vocab_size,
    )
    is_toxic = np.array(toxic)[rows]
    counts = [
        np.bincount(word_ids[mask], minlength=vocab_size)[batch.owners]
        for mask in (is_toxic, ~is_toxic)
    ]
    table = pa.table([batch.names, *counts], ["feature", "toxic", "clean"])
    sums = table.group_by("feature", use_threads=False).aggregate(
        [("toxic", "sum"), ("clean", "sum")]
    )
    return [
        sums[name].combine_chunks() for name in ("feature", "toxic_sum", "clean_sum")
    ]


def _featurize_examples(features: list[str], texts: pa.Array) -> list:
    return _build_sparse_rows(texts, *_FeatureBatch(texts).values(features))


def _featurize_counterfactuals(
    features: list[str], identity_terms: Sequence[str], texts: pa.Array
) -> list:
    """Return the feature deltas (original minus counterfactual) for each term swap that changes a feature."""
    pairs = list(_generate_counterfactuals(texts, identity_terms))
    originals, counterfactuals = (
        pa.array([pair[i] for pair in pairs], pa.string()) for i in (0, 1)
    )
    batch = _FeatureBatch(pa.concat_arrays([originals, counterfactuals]))
    n_columns = max(len(features), 1)
    rows, columns, values = batch.values(features)
    is_counterfactual, rows = np.divmod(rows, max(len(pairs), 1))
    flat_indices, inverse = np.unique(rows * n_columns + columns, return_inverse=True)
    deltas = np.bincount(inverse, np.where(is_counterfactual, -values, values))
    flat_indices = flat_indices[deltas != 0]
    deltas = deltas[deltas != 0].astype(float)
    changed_pairs, rows = np.unique(flat_indices // n_columns, return_inverse=True)
    pair_keys = pc.binary_join_element_wise(originals, counterfactuals, "\n").take(
        changed_pairs
    )
    return _build_sparse_rows(pair_keys, rows, flat_indices % n_columns, deltas)


def _generate_counterfactuals(
    texts: pa.Array, identity_terms: Sequence[str]
) -> Iterator[tuple[str, str]]:
    """Yield (sentence, counterfactual) pairs, replacing each identity term with every other term in its category."""
    substitutes = {
        term: category.split()
        for category in identity_terms
        for term in category.split()
    }
    term_pattern = rf"\b(?:{'|'.join(map(re.escape, substitutes))})\b"
    lowercased = pc.utf8_lower(texts)
    for text in (
        lowercased.filter(
            pc.match_substring_regex(lowercased, term_pattern)
        ).to_pylist()
        if substitutes
        else ()
    ):
        for sentence in set(re.split(r"[.!?\n]", text)):
            for term in set(re.findall(term_pattern, sentence)):
                parts = re.split(rf"\b{re.escape(term)}\b", sentence)
                yield from (
                    (sentence, substitute.join(parts))
                    for substitute in substitutes[term]
                    if substitute != term
                )


def _build_sparse_rows(
    texts: pa.Array, rows: np.ndarray, columns: np.ndarray, values: np.ndarray
) -> list:
    offsets = np.searchsorted(rows, np.arange(len(texts) + 1))
    sampling_hashes = hash_strings(texts).view(np.int64)
    return [
        sampling_hashes,
        pa.ListArray.from_arrays(offsets, columns),
        pa.ListArray.from_arrays(offsets, values),
    ]


class _SparseMatrix:
    """A sparse matrix in COO format, with each column multiplied by its scale factor."""

    def __init__(self, table: pa.Table, scales: np.ndarray):
        self._shape = len(table), len(scales)
        self._rows = pc.list_parent_indices(
            table["features"].combine_chunks()
        ).to_numpy()
        self._columns = pc.list_flatten(table["features"]).to_numpy()
        self._values = (
            pc.list_flatten(table["values"]).to_numpy() * scales[self._columns]
        )

    def times(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(
            self._rows, self._values * weights[self._columns], self._shape[0]
        )

    def transposed_times(self, errors: np.ndarray) -> np.ndarray:
        return np.bincount(
            self._columns, self._values * errors[self._rows], self._shape[1]
        )

    def curvature(self) -> np.ndarray:
        """Return a diagonal upper bound on the Gram matrix ``X.T @ X``."""
        abs_values = np.abs(self._values)
        return np.bincount(
            self._columns,
            abs_values * np.bincount(self._rows, abs_values)[self._rows],
            self._shape[1],
        )


def _fit_logistic_regression(
    examples: pa.Table,
    counterfactuals: pa.Table,
    log_ratios: np.ndarray,
    counterfactual_weight: float,
) -> tuple[np.ndarray, float]:
    """Minimize log loss plus counterfactual pairing and L2 penalties, using accelerated projected gradient descent.

    Features are scaled by their log rate ratio (Wang and Manning, 2012), so the most discriminative ones are
    regularized least. Weights are constrained to be non-negative, so benign words cannot offset toxic ones. An
    implicit empty, non-toxic example keeps the bias defined when there are no labels.
    """
    feature_matrix = _SparseMatrix(examples, log_ratios)
    delta_matrix = _SparseMatrix(counterfactuals, log_ratios)
    toxic = examples["toxic"].to_numpy()
    step_sizes = 1 / np.append(
        feature_matrix.curvature() / 2
        + 2 * counterfactual_weight * delta_matrix.curvature()
        + WEIGHT_DECAY,
        len(toxic) / 2 + 1,
    )
    params = lookahead = np.zeros(len(log_ratios) + 1)
    for step in range(FIT_STEPS):
        weights, bias = lookahead[:-1], lookahead[-1]
        errors = _sigmoid(feature_matrix.times(weights) + bias) - toxic
        pairing_gradient = (
            2
            * counterfactual_weight
            * delta_matrix.transposed_times(delta_matrix.times(weights))
        )
        gradient = (
            feature_matrix.transposed_times(errors)
            + pairing_gradient
            + WEIGHT_DECAY * weights
        )
        next_params = lookahead - step_sizes * np.append(
            gradient, errors.sum() + _sigmoid(bias)
        )
        next_params[:-1] = np.maximum(next_params[:-1], 0)
        params, lookahead = next_params, next_params + step / (step + 3) * (
            next_params - params
        )
    return params[:-1] * log_ratios, float(params[-1])


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))
