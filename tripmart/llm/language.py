"""Language identification with error-correcting output codes.

Each language is assigned a codeword of +1 and -1 bits, and one binary classifier per bit is trained on hashed byte
n-grams. The predicted language is the one whose codeword is nearest to the classifiers' margins, which tolerates a
few bit errors. Distance is measured with the loss-weighted decoding of Escalera, Pujol and Radeva (2010).
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripmart.llm.corpus import valid_utf8_text
from tripmart.sources.scratch import materialize

UNDETERMINED = "und"
MAX_LANGUAGES = 1000
# Up to this many languages, use an exhaustive code with one bit for every binary split of the languages.
MAX_EXHAUSTIVE_LANGUAGES = 6
RANDOM_CODE_DRAWS = 50

NGRAM_BYTES = (2, 3, 4)
BUCKET_BITS = 18
BYTES_PER_STEP = 2**16
# A margin is the mean weight of a text's n-grams plus this many zero-weight ones, so short texts get low confidence.
SMOOTHING_NGRAMS = 30

# Extra examples sampled on top of twice the target count, so that sampling variance doesn't leave a small sample short.
OVERSAMPLE_MARGIN = 30
EXAMPLES_PER_SHARD = 1000
EPOCHS = 4
LEARNING_RATE = 2.0

_PREDICTION_TYPE = pa.struct(
    {
        "lang_pred": pa.string(),
        "score": pa.float64(),
        "runner_up": pa.string(),
        "ambiguous": pa.bool_(),
    }
)
_NON_LETTERS_TO_SPACES = bytes(
    byte if byte > 127 or chr(byte).isalpha() else ord(" ") for byte in range(256)
)
_NGRAM_MASKS = np.array([[256**size - 1] for size in NGRAM_BYTES], np.uint32)
# Knuth's multiplier for hashing 32-bit numbers.
_HASH_MULTIPLIER = np.uint32(2654435761)


@dataclass(frozen=True)
class LanguageModel:
    """A fitted model. `codewords` and `reliability` have one row per language, and `weights` one per n-gram bucket.

    All three have one column per bit. `reliability` is each bit's accuracy for the language, normalized to sum to 1.
    """

    languages: tuple[str, ...]
    codewords: np.ndarray
    reliability: np.ndarray
    weights: np.ndarray


def has_letter() -> Column:
    """Return whether a document's text contains a letter in any script."""
    return F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))


def fit_language_model(
    labelled_df: DataFrame, examples_per_language: int = 2000
) -> LanguageModel:
    """Fit a model on `text` and `lang`, using at most `examples_per_language` distinct full texts per language.

    Examples are sampled by a hash of the text, so the result is independent of ids and row order. Rows with a null
    language or no letters are ignored. Each task fits logistic classifiers on a shard of the examples, and the
    weights are averaged across shards.
    """
    examples_df = materialize(_sample_examples(labelled_df, examples_per_language))
    counts = dict(examples_df.groupBy("lang").count().collect())
    languages = tuple(sorted(counts))
    codewords = design_codewords(len(languages))
    weights = np.zeros((2**BUCKET_BITS, codewords.shape[1]), np.float32)
    if len(languages) < 2:
        return LanguageModel(languages, codewords, codewords, weights)

    num_shards = min(
        math.ceil(sum(counts.values()) / EXAMPLES_PER_SHARD), max(counts.values())
    )
    label = F.array_position(F.lit(list(languages)), F.col("lang")) - 1
    examples_df = examples_df.select(
        "text",
        "turn",
        label.alias("label"),
        (F.col("turn") % num_shards).alias("shard"),
    )
    weights_table = _fit_averaged_weights(examples_df, codewords, num_shards).toArrow()
    weights[weights_table["bucket"].to_numpy()] = (
        pc.list_flatten(weights_table["weights"])
        .to_numpy()
        .reshape(len(weights_table), -1)
    )
    return LanguageModel(
        languages,
        codewords,
        _estimate_reliability(examples_df, codewords, weights),
        weights,
    )


def identify_languages(
    documents: DataFrame, model: LanguageModel, min_score_gap: float = 0.2
) -> DataFrame:
    """Add `lang_pred`, its `score` from 0 to 1, the `runner_up` language and an `ambiguous` flag.

    A text is ambiguous if its score exceeds the runner-up's by less than `min_score_gap`; ties go to the language
    that sorts first. Each prediction depends only on the row's full text, so duplicate rows get the same result. A
    text that is null or has no letters is 'und' with score 0 and not ambiguous, as is every text if the model has
    no languages.
    """
    broadcast_model = documents.sparkSession.sparkContext.broadcast(vars(model))

    @F.arrow_udf("lang_pred string, score double, runner_up string, ambiguous boolean")
    def predict(texts: pa.Array) -> pa.Array:
        local_model = LanguageModel(**broadcast_model.value)
        if not local_model.languages:
            return pa.array(
                [(UNDETERMINED, 0.0, None, False)] * len(texts), _PREDICTION_TYPE
            )
        # Pad with a column of zeros so that a single-language model still has a runner-up.
        scores = np.pad(
            decode(
                _compute_margins(texts, local_model.weights),
                local_model.codewords,
                local_model.reliability,
            ),
            ((0, 0), (0, 1)),
        )
        best, runner_up = np.argsort(-scores, axis=1, kind="stable")[:, :2].T
        languages = np.array([*local_model.languages, None], object)
        rows = np.arange(len(texts))
        is_valid = texts.is_valid().to_numpy(zero_copy_only=False)
        columns = [
            pa.array(np.where(is_valid, languages[best], UNDETERMINED), pa.string()),
            pa.array(is_valid * scores[rows, best]),
            pa.array(np.where(is_valid, languages[runner_up], None), pa.string()),
            pa.array(
                is_valid
                & (scores[rows, best] - scores[rows, runner_up] < min_score_gap)
            ),
        ]
        return pa.StructArray.from_arrays(columns, fields=list(_PREDICTION_TYPE))

    prediction = predict(F.when(has_letter(), valid_utf8_text()))
    return documents.withColumns(
        {name: prediction[name] for name in _PREDICTION_TYPE.names}
    )


def design_codewords(num_languages: int) -> np.ndarray:
    """Build well-separated codewords: an exhaustive code for a few languages, else the best of several random codes."""
    if num_languages < 2:
        return np.zeros((num_languages, 0))
    if num_languages <= MAX_EXHAUSTIVE_LANGUAGES:
        splits = np.arange(1, 2 ** (num_languages - 1))
        return 2.0 * (splits >> np.arange(num_languages)[:, None] & 1) - 1
    balanced_code = np.tile(
        (-1.0) ** np.arange(num_languages)[:, None],
        math.ceil(10 * math.log2(num_languages)),
    )
    rng = np.random.default_rng(0)
    return max(
        (rng.permuted(balanced_code, axis=0) for _ in range(RANDOM_CODE_DRAWS)),
        key=least_distance,
    )


def least_distance(codewords: np.ndarray) -> int:
    """Return the minimum Hamming distance between any two codewords."""
    dot_products = (codewords @ codewords.T)[np.triu_indices(len(codewords), 1)]
    return int(codewords.shape[1] - dot_products.max()) // 2


def decode(
    margins: np.ndarray, codewords: np.ndarray, reliability: np.ndarray
) -> np.ndarray:
    """Convert each row of margins to scores that sum to 1 and decrease with each codeword's weighted logistic loss."""
    if len(codewords) == 1:
        return np.ones((len(margins), 1))
    loss = np.logaddexp(0, -margins) @ (reliability * (codewords > 0)).T
    loss += np.logaddexp(0, margins) @ (reliability * (codewords < 0)).T
    # Scale the loss so that the log odds of two languages are the mean margin of the bits where they differ.
    odds = np.exp(
        (loss.min(axis=1, keepdims=True) - loss)
        * codewords.shape[1]
        / least_distance(codewords)
    )
    return odds / odds.sum(axis=1, keepdims=True)


def _sample_examples(labelled_df: DataFrame, limit: int) -> DataFrame:
    """Sample up to `limit` texts with the lowest hashes per language, with their rank in `turn`.

    Large languages are downsampled during the scan. The sampling fraction is based on distinct texts, not rows:
    duplicates share a hash, so a language made up mostly of duplicates could otherwise end up with no examples.
    """
    labelled_df = labelled_df.select(F.col("lang").cast("string"), "text").filter(
        F.isnotnull("lang") & has_letter()
    )
    counts = (
        labelled_df.groupBy("lang")
        .agg(F.approx_count_distinct("text"))
        .take(MAX_LANGUAGES + 1)
    )
    if len(counts) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values")
    languages = F.lit([lang for lang, _ in counts]).cast("array<string>")
    sample_fractions = F.lit(
        [(2 * limit + OVERSAMPLE_MARGIN) / count for _, count in counts]
    ).cast("array<double>")
    normalized_hash = F.pmod(F.xxhash64("text"), 2**52) / 2**52
    sampled_df = labelled_df.filter(
        normalized_hash < F.map_from_arrays(languages, sample_fractions)[F.col("lang")]
    ).distinct()
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(normalized_hash))
    return (
        sampled_df.withColumn("turn", rank)
        .filter(F.col("turn") <= limit)
        .withColumn("text", valid_utf8_text())
    )


def _fit_averaged_weights(
    examples_df: DataFrame, codewords: np.ndarray, num_shards: int
) -> DataFrame:
    """Fit all bit classifiers on each shard with AdaGrad, then average the weights per `bucket`."""
    num_bits = codewords.shape[1]

    def fit_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by([("turn", "descending"), ("label", "ascending")])
        features = [
            _extract_features(normalized_text)
            for normalized_text in _normalize_texts(shard["text"])
        ]
        targets = codewords[shard["label"].to_numpy()].astype(np.float32)
        weights = np.zeros((2**BUCKET_BITS, num_bits), np.float32)
        squared_grad_sums = np.full(2**BUCKET_BITS, 1e-8, np.float32)
        for _ in range(EPOCHS):
            for (buckets, values), target in zip(features, targets):
                current_weights = weights.take(buckets, axis=0)
                error = (
                    target * (1 - np.tanh(target * (values @ current_weights) / 2)) / 2
                )
                squared_grad_sums[buckets] += values**2 * np.mean(error**2)
                weights[buckets] = current_weights + np.outer(
                    LEARNING_RATE * values / np.sqrt(squared_grad_sums[buckets]), error
                )
        nonzero_buckets = np.flatnonzero(weights.any(axis=1))
        weight_rows = pa.FixedSizeListArray.from_arrays(
            weights[nonzero_buckets].ravel(), num_bits
        ).cast(pa.list_(pa.float32()))
        return pa.table({"bucket": nonzero_buckets, "weights": weight_rows})

    shard_weights_df = examples_df.groupBy("shard").applyInArrow(
        fit_shard, "bucket bigint, weights array<float>"
    )
    mean_weights = [
        F.sum(F.col("weights")[bit]) / num_shards for bit in range(num_bits)
    ]
    return shard_weights_df.groupBy("bucket").agg(
        F.array(*mean_weights).cast("array<float>").alias("weights")
    )


def _estimate_reliability(
    examples_df: DataFrame, codewords: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    broadcast_weights = examples_df.sparkSession.sparkContext.broadcast(weights)

    def count_correct_bits(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            labels = batch["label"].to_numpy()
            hits = np.zeros(codewords.shape, np.int64)
            np.add.at(
                hits,
                labels,
                _compute_margins(batch["text"], broadcast_weights.value)
                * codewords[labels]
                > 0,
            )
            yield pa.record_batch({"cell": np.arange(hits.size), "hits": hits.ravel()})

    totals = (
        examples_df.mapInArrow(count_correct_bits, "cell bigint, hits bigint")
        .groupBy("cell")
        .sum("hits")
        .collect()
    )
    smoothed_hits = 1.0 + np.reshape(
        [hits for _, hits in sorted(totals)], codewords.shape
    )
    return smoothed_hits / smoothed_hits.sum(axis=1, keepdims=True)


def _normalize_texts(texts: pa.Array | pa.ChunkedArray) -> Iterator[bytes]:
    """Yield each text as lowercase words delimited by single spaces, with trailing padding for the last n-gram."""
    for text in pc.utf8_lower(texts.fill_null("")).cast(pa.large_binary()):
        yield b" ".join(
            [b"", *text.as_py().translate(_NON_LETTERS_TO_SPACES).split(), b"  "]
        )


def _iter_ngram_buckets(normalized_text: bytes) -> Iterator[np.ndarray]:
    """Yield the hash buckets of all n-grams in a text, in chunks of bounded size."""
    windows = np.ndarray(len(normalized_text) - 3, "<u4", normalized_text, strides=1)
    for start in range(0, len(windows), BYTES_PER_STEP):
        ngrams = windows[start : start + BYTES_PER_STEP].copy() & _NGRAM_MASKS
        yield (ngrams * _HASH_MULTIPLIER >> (32 - BUCKET_BITS)).ravel()


def _smoothed_ngram_count(normalized_text: bytes) -> int:
    return len(NGRAM_BYTES) * (len(normalized_text) - 3) + SMOOTHING_NGRAMS


def _extract_features(normalized_text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Return a text's distinct n-gram buckets and their smoothed relative frequencies."""
    buckets = np.zeros(0, np.uint32)
    counts = np.zeros(0)
    for chunk in _iter_ngram_buckets(normalized_text):
        buckets, inverse_indices = np.unique(
            np.concatenate([buckets, chunk]), return_inverse=True
        )
        counts = np.bincount(
            inverse_indices, np.concatenate([counts, np.ones(len(chunk))])
        )
    return buckets, (counts / _smoothed_ngram_count(normalized_text)).astype(np.float32)


def _compute_margins(texts: pa.Array, weights: np.ndarray) -> np.ndarray:
    margins = np.zeros((len(texts), weights.shape[1]))
    ones = np.ones(len(NGRAM_BYTES) * BYTES_PER_STEP, np.float32)
    for margin, normalized_text in zip(margins, _normalize_texts(texts)):
        for buckets in _iter_ngram_buckets(normalized_text):
            margin += ones[: len(buckets)] @ weights.take(buckets, axis=0)
        margin /= _smoothed_ngram_count(normalized_text)
    return margins
