"""Select documents that resemble a target set using importance resampling.

Implements Xie, Santurkar, Ma and Liang, "Data Selection for Language Models via Importance
Resampling" (2023). Two count-based generative models of hashed unigrams and bigrams are fitted,
one on the target documents and one on the whole raw corpus. A document's importance weight is its
likelihood ratio. Adding Gumbel noise to the log weight and taking the top k keys samples k
documents without replacement, in proportion to their weights.

Training counts each distinct text once, and near duplicates of a negative example count as one
example. Otherwise the common words of a heavily duplicated negative example would penalise all
clean documents in the same language.
"""

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    broadcast,
    col,
    lit,
    log,
    pmod,
    shiftrightunsigned,
    xxhash64,
)

from patronage.llm import arrays
from patronage.llm.copies import distinct_texts, text_digest
from patronage.llm.corpus import doc_id, deduplicate_as_utf8, broadcast_model, stored
from patronage.llm.counting import count_cells
from patronage.llm.hashing import hash_to_bucket, hash_ngrams, hash_words, mix64
from patronage.llm.near_duplicates import near_duplicate_groups
from patronage.operators.sequence import with_row_position

# Most buckets are reserved for unigrams, so that rare tokens seldom collide with common ones.
_TOKEN_BITS, _PAIR_BITS = 19, 17
_TOKEN_BUCKETS = 1 << _TOKEN_BITS
_TOTAL_BUCKETS = _TOKEN_BUCKETS + (1 << _PAIR_BITS)
# Additive smoothing for both models, which keeps the ratio of rare features near 1.
_PSEUDO_COUNT = 2.0
# A token this many times rarer in the target is out of domain, and is penalised by this log ratio.
_OUT_OF_DOMAIN_FACTOR = 3
_OUT_OF_DOMAIN_LOG_RATIO = -50.0
# Ignore this many out-of-domain tokens per text, as they may be quotations or hash collisions.
_OUT_OF_DOMAIN_TOKEN_ALLOWANCE = 1
# Normalise weights to a passage of this many features, so that they do not scale with text length.
_PASSAGE_FEATURES = 512
_CALIBRATION_MODULUS = 4
_MAX_SHAPE_LENGTH = 12

# Feature counts in the target and elsewhere, and token document frequency in negative examples.
_COUNT_CATEGORIES = _IN_TARGET, _ELSEWHERE, _UNWANTED_TEXTS = range(3)
_SPACE, _SYMBOL, _LOWER, _UPPER, _DIGIT = range(5)


class _ImportanceModel(NamedTuple):
    """The target-to-raw log ratio of each feature, and an out-of-domain flag for each token."""

    log_ratios: np.ndarray
    is_foreign: np.ndarray


def _classify_byte(byte: bytes) -> int:
    if byte.isspace():
        return _SPACE
    if byte.isupper() or byte.isdigit():
        return _UPPER if byte.isupper() else _DIGIT
    return _LOWER if byte.islower() or not byte.isascii() else _SYMBOL


_BYTE_CLASSES = np.array(
    [_classify_byte(bytes([byte])) for byte in range(256)], np.uint8
)


def resample(
    docs: DataFrame,
    labels: DataFrame,
    keep: int | None = None,
    max_labelled: int = 100_000,
    seed: int = 0,
) -> DataFrame:
    """Compute each document's importance weight and sample the documents to keep.

    Rows with a null id are dropped, and the rest are deduplicated by id. Null and blank texts get
    a null weight and are never kept. Null labels and labels of unknown documents are ignored, and
    a text is a target only if every label on all of its duplicates is true. Ties are broken by id.

    Args:
        docs: `doc_id` and `text`.
        labels: `doc_id` and the boolean `target`, for a subset of the documents.
        keep: the sample size k. By default a quarter of the target documents is held out, and k
            is chosen to best separate them from the negative examples. If either class is
            missing, no threshold applies and all weighted documents are kept.
        max_labelled: the maximum number of labelled texts to train on, sampled by a hash of their
            minimum id. The raw model always covers the whole corpus.
        seed: seeds the noise together with each id, so reruns and task retries are deterministic.

    Returns:
        One row per document, with `log_weight`, its 1-based sampling `rank`, and a `kept` flag.
    """
    texts = deduplicate_as_utf8(docs)
    examples = stored(
        _select_labelled_examples(texts, labels, max_labelled, hold_out=keep is None)
    )
    examples = stored(_drop_negative_near_duplicates(examples, texts))
    example_flags = examples.select(
        "digest", "in_model", (~col("target")).alias("unwanted")
    )
    unique_texts = distinct_texts(texts).select("utf8", text_digest())
    flagged_texts = (
        unique_texts.join(broadcast(example_flags), "digest", "left")
        .drop("digest")
        .fillna(False)
    )
    counts = count_cells(
        flagged_texts, _extract_feature_cells, len(_COUNT_CATEGORIES) * _TOTAL_BUCKETS
    ).reshape(len(_COUNT_CATEGORIES), -1)
    model = broadcast_model(docs, _fit_importance_model(counts))

    weighted = texts.mapInArrow(
        partial(_compute_importance_weights, model), "doc_id long, log_weight double"
    )
    scored = stored(weighted.withColumn("key", col("log_weight") + gumbel_noise(seed)))
    if keep is None:
        keep = scored.filter(
            col("key") > _find_best_threshold(scored, examples)
        ).count()
    ranked = with_row_position(scored, [col("key").isNull(), -col("key"), "doc_id"])
    is_sampled = col("key").isNotNull() & (col("position") <= keep)
    rank = col("position").alias("rank")
    return ranked.select("doc_id", "log_weight", rank, is_sampled.alias("kept"))


def gumbel_noise(seed: int) -> Column:
    """Return a standard Gumbel variate that depends only on `doc_id` and the seed."""
    uniform = (shiftrightunsigned(xxhash64("doc_id", lit(seed)), 12) + 0.5) / 2.0**52
    return -log(-log(uniform))


def _select_labelled_examples(
    texts: DataFrame, labels: DataFrame, max_examples: int, hold_out: bool
) -> DataFrame:
    id_hash = xxhash64("doc_id")
    held_out = lit(hold_out) & (pmod(id_hash, lit(_CALIBRATION_MODULUS)) == 0)
    return (
        labels.select(doc_id(), "target")
        .dropna()
        .groupBy("doc_id")
        .agg(bool_and("target").alias("target"))
        .join(texts.select("doc_id", text_digest()), "doc_id")
        .groupBy("digest")
        .agg(F.min("doc_id").alias("doc_id"), bool_and("target").alias("target"))
        .orderBy(id_hash, "doc_id")
        .limit(max_examples)
        .withColumn("in_model", col("target") & ~held_out)
    )


def _drop_negative_near_duplicates(examples: DataFrame, texts: DataFrame) -> DataFrame:
    negative_ids = examples.filter(~col("target")).select("doc_id")
    negative_texts = texts.join(broadcast(negative_ids), "doc_id").withColumnRenamed(
        "utf8", "text"
    )
    duplicates = near_duplicate_groups(stored(negative_texts)).filter(~col("kept"))
    return examples.join(duplicates, "doc_id", "anti")


def _fit_importance_model(counts: np.ndarray) -> _ImportanceModel:
    """Estimate each feature's log probability ratio between target text and raw text.

    Smoothing and hash collisions assign some probability even to tokens absent from the target,
    such as insults. These are flagged as out of domain when both the raw corpus and the negative
    examples provide enough evidence.
    """
    target = counts[_IN_TARGET]
    raw = counts[_IN_TARGET] + counts[_ELSEWHERE]
    expected = raw * (target.sum() / max(raw.sum(), 1))
    evidence = np.minimum(expected, counts[_UNWANTED_TEXTS])
    is_out_of_domain = evidence >= _OUT_OF_DOMAIN_FACTOR * (target + 1)
    log_ratios = np.log((target + _PSEUDO_COUNT) / (expected + _PSEUDO_COUNT))
    return _ImportanceModel(log_ratios, is_out_of_domain[:_TOKEN_BUCKETS])


def _find_best_threshold(scored: DataFrame, examples: DataFrame) -> float:
    """Find the key threshold with the fewest errors on distinct labelled texts, breaking ties by margin."""
    calibration_set = scored.dropna().join(
        broadcast(examples.filter(~col("in_model"))), "doc_id"
    )
    table = calibration_set.select("key", "target").toArrow().sort_by("key")
    keys = table["key"].to_numpy()
    is_target = table["target"].to_numpy()
    if is_target.all() or not is_target.any():
        return -np.inf
    gains = np.cumsum(np.where(is_target, -_CALIBRATION_MODULUS, 1))[:-1]
    best = np.lexsort((np.diff(keys), gains))[-1]
    return float(keys[best : best + 2].mean()) if gains[best] > 0 else -np.inf


def _extract_features(chunk: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Return three hashed features per token, and the bounds of each text's tokens.

    Tokens are case-sensitive runs of alphanumerics or of symbols. The features are the unigram,
    the bigram with the next token, and that bigram's shape: character classes, lengths and whether
    the two tokens are equal. Shape features generalise to words unseen in the target.
    """
    data, bounds = arrays.as_bytes(chunk["utf8"])
    classes = _BYTE_CLASSES.take(data)
    coarse_classes = np.minimum(classes, _LOWER)
    is_boundary = np.ones(len(data) + 1, bool)
    is_boundary[1:-1] = coarse_classes[1:] != coarse_classes[:-1]
    is_boundary[bounds] = True
    run_bounds = np.flatnonzero(is_boundary)
    token_runs = np.flatnonzero(coarse_classes[run_bounds[:-1]] != _SPACE)
    starts = run_bounds[token_runs]
    ends = run_bounds[token_runs + 1]
    tokens = arrays.TextSpans(starts, ends, np.searchsorted(starts, bounds))

    hashes = hash_words(data, tokens)
    lengths = np.minimum(ends - starts, _MAX_SHAPE_LENGTH)
    shapes = (lengths * 8 + classes[starts]) * 8 + classes[ends - 1]
    last_tokens = tokens.bounds[1:][np.diff(tokens.bounds) > 0] - 1
    next_hashes = np.roll(hashes, -1)
    next_shapes = np.roll(shapes, -1)
    next_hashes[last_tokens], next_shapes[last_tokens] = 0, 0
    bigram_shapes = (shapes << 10 | next_shapes) << 1 | (hashes == next_hashes)
    bigrams = hash_ngrams(hashes, 1) + next_hashes
    bigram_buckets = hash_to_bucket(
        np.stack([bigrams, mix64(bigram_shapes.view(np.uint64))]), _PAIR_BITS
    )
    return (
        np.vstack(
            [hash_to_bucket(hashes, _TOKEN_BITS), bigram_buckets + _TOKEN_BUCKETS]
        ),
        tokens.bounds,
    )


def _extract_feature_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    for chunk in arrays.split_batches(batches):
        features, bounds = _extract_features(chunk)
        doc_indices = arrays.group_indices(bounds)
        in_model, is_negative = (
            chunk[name].to_numpy(False)[doc_indices]
            for name in ("in_model", "unwanted")
        )
        yield (
            features + np.where(in_model, _IN_TARGET, _ELSEWHERE) * _TOTAL_BUCKETS
        ).ravel()
        doc_token_keys = np.sort(
            features[0, is_negative] + doc_indices[is_negative] * _TOKEN_BUCKETS
        )
        yield doc_token_keys[
            arrays.group_bounds(doc_token_keys)[:-1]
        ] % _TOKEN_BUCKETS + _UNWANTED_TEXTS * _TOTAL_BUCKETS


def _max_out_of_domain_share(positions: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Return each text's maximum share of out-of-domain tokens, over any passage or the whole text.

    A passage starts at each out-of-domain token in `positions`, so surrounding clean text cannot
    dilute the share.
    """
    token_counts = np.maximum(np.diff(bounds), 1)
    position_bounds = np.searchsorted(positions, bounds)
    doc_indices = arrays.group_indices(position_bounds)
    ends = np.minimum(positions + _PASSAGE_FEATURES, bounds[doc_indices + 1])
    passage_counts = (
        np.searchsorted(positions, ends)
        - np.arange(len(positions))
        - _OUT_OF_DOMAIN_TOKEN_ALLOWANCE
    )
    shares = (
        np.maximum(np.diff(position_bounds) - _OUT_OF_DOMAIN_TOKEN_ALLOWANCE, 0)
        / token_counts
    )
    np.maximum.at(
        shares,
        doc_indices,
        passage_counts / np.minimum(token_counts[doc_indices], _PASSAGE_FEATURES),
    )
    return shares


def _compute_importance_weights(
    shared: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    model = _ImportanceModel(*shared.value)
    for chunk in arrays.split_batches(batches):
        features, bounds = _extract_features(chunk)
        token_counts = np.diff(bounds)
        log_ratio_sums = arrays.group_sums(
            model.log_ratios.take(features).mean(axis=0), bounds
        )
        out_of_domain = np.flatnonzero(model.is_foreign[features[0]])
        log_ratio_sums += (
            _OUT_OF_DOMAIN_LOG_RATIO
            * token_counts
            * _max_out_of_domain_share(out_of_domain, bounds)
        )
        weights = pa.array(
            _PASSAGE_FEATURES * log_ratio_sums / np.maximum(token_counts, 1),
            mask=token_counts == 0,
        )
        yield pa.record_batch({"doc_id": chunk["doc_id"], "log_weight": weights})
