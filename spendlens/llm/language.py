"""Language identification with multinomial naive Bayes over hashed character n-grams."""

from collections.abc import Iterable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlens.llm.batches import lengths_to_offsets
from spendlens.llm.corpus import let, text_bytes, text_or_empty
from spendlens.operators.frames import require_columns

UNDETERMINED = "und"

_CHARS_PER_BATCH = 1 << 15
_SCORES_PER_BATCH = 1 << 21
_MIN_HASH_BITS = 8
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


class LanguageModel(NamedTuple):
    """Naive Bayes parameters. ``log_likelihoods`` is indexed by hash bucket and position in the sorted ``languages``.

    ``typical`` is each language's mean leave-one-out log-likelihood per training n-gram.
    """

    languages: list[str]
    log_priors: np.ndarray
    log_likelihoods: np.ndarray
    typical: np.ndarray
    longest_gram: int


def train_language_model(
    docs: DataFrame,
    longest_gram: int = 4,
    hash_bits: int = 17,
    smoothing: float = 0.1,
    model_bytes: int = 64 << 20,
) -> LanguageModel:
    """Train on n-gram counts from the full text of every row with a non-null ``text`` and ``lang``.

    Counts are pre-aggregated within each task, so a dominant language causes no skew. Duplicate rows
    are counted each time. Each language takes ``4 * 2**hash_bits`` bytes, and ``hash_bits`` is reduced
    if the model would exceed ``model_bytes``. With no labeled rows, the model has no languages.
    """
    require_columns(docs, ("text", "lang"), "The table to learn languages from")
    labeled_docs = docs.filter("lang IS NOT NULL AND text IS NOT NULL").select(
        "lang", text_bytes().alias("body")
    )
    max_weights = model_bytes // 4
    doc_counts = dict(
        labeled_docs.groupBy("lang").count().take((max_weights >> _MIN_HASH_BITS) + 1)
    )
    if len(doc_counts) > max_weights >> _MIN_HASH_BITS:
        raise ValueError(
            f"lang has too many different values for model_bytes = {model_bytes}."
        )
    languages = sorted(doc_counts)
    hash_bits = min(hash_bits, (max_weights // max(1, len(languages))).bit_length() - 1)
    partial_counts = labeled_docs.mapInArrow(
        partial(_count_ngrams, languages, longest_gram, hash_bits),
        "language int, bucket int, n bigint",
    )
    bucket_counts = (
        partial_counts.groupBy("language", "bucket")
        .agg(F.sum("n").alias("n"))
        .toArrow()
    )
    language_ids, buckets, counts = (
        column.to_numpy() for column in bucket_counts.columns
    )
    ngram_totals = np.bincount(language_ids, counts, len(languages))
    smoothed_totals = ngram_totals + smoothing * (1 << hash_bits)
    log_likelihoods = np.tile(
        np.log(smoothing / smoothed_totals).astype(np.float32), (1 << hash_bits, 1)
    )
    log_likelihoods[buckets, language_ids] = np.log(
        (counts + smoothing) / smoothed_totals[language_ids]
    )
    leave_one_out_means = (
        np.bincount(
            language_ids,
            counts * np.log((counts - 1 + smoothing) / smoothed_totals[language_ids]),
            len(languages),
        )
        / ngram_totals
    )
    log_priors = np.log([doc_counts[name] for name in languages]) - np.log(
        sum(doc_counts.values()) or 1
    )
    return LanguageModel(
        languages, log_priors, log_likelihoods, leave_one_out_means, longest_gram
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return each row's ``doc_id``, predicted language ``lang_pred``, posterior probability ``score``, and ``fit``.

    The posterior only compares the known languages and is near 1 for almost any long text. ``fit``
    measures how well the text resembles the predicted language: its log-likelihood per character,
    scaled so that random n-grams score 0 and the language's training texts score 1.

    Predictions use only the text, which is never truncated. Texts that are null or have no letters get
    ``und`` with a score and fit of 0, as do all texts if the model has no languages. Ties are broken by
    language name. Duplicate rows are preserved.
    """
    predictions = docs.select(
        "doc_id", _predict_language(docs.sparkSession, model).alias("guess")
    )
    return predictions.select("doc_id", "guess.*")


def drop_unidentified(
    docs: DataFrame,
    model: LanguageModel,
    least_score: float = 0.5,
    least_fit: float = 0.5,
) -> DataFrame:
    """Keep the rows whose text contains a letter and whose prediction meets ``least_score`` and ``least_fit``.

    A model with no languages cannot score texts, so in that case only the letter check applies.
    """
    if not model.languages:
        return docs.filter(_has_letter())
    prediction = _predict_language(docs.sparkSession, model)
    return docs.filter(
        _has_letter()
        & let(
            prediction,
            lambda pred: (pred.score >= least_score) & (pred.fit >= least_fit),
        )
    )


def _has_letter() -> Column:
    return text_or_empty().rlike(r"\p{L}")


def _predict_language(spark: SparkSession, model: LanguageModel) -> Column:
    if not model.languages:
        return F.struct(
            F.lit(UNDETERMINED).alias("lang_pred"),
            F.lit(0.0).alias("score"),
            F.lit(0.0).alias("fit"),
        )
    broadcast_model = spark.sparkContext.broadcast(tuple(model))

    @F.arrow_udf("lang_pred string, score double, fit double")
    def predict(texts: pa.Array, has_letter: pa.Array) -> pa.Array:
        local_model = LanguageModel(*broadcast_model.value)
        batch_size = 1 + _SCORES_PER_BATCH // len(local_model.languages)
        results = (
            _score_texts(local_model, texts[start : start + batch_size], batch_size)
            for start in range(0, len(texts), batch_size)
        )
        language_ids, *metrics = map(np.concatenate, zip(*results))
        names = pc.if_else(
            has_letter, pa.array(local_model.languages).take(language_ids), UNDETERMINED
        )
        fields = [names, *(pc.if_else(has_letter, metric, 0.0) for metric in metrics)]
        return pa.StructArray.from_arrays(fields, ["lang_pred", "score", "fit"])

    return predict(text_bytes(), _has_letter())


def _score_texts(
    model: LanguageModel, texts: pa.Array, batch_size: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the predicted language index, posterior probability and fit for each text."""
    hash_bits = len(model.log_likelihoods).bit_length() - 1
    log_likelihood_sums = np.zeros((len(texts), len(model.languages)))
    ngram_counts = np.zeros(len(texts))
    for rows, starts, buckets in _iter_sparse_batches(
        texts, model.longest_gram, hash_bits, min(batch_size, _CHARS_PER_BATCH)
    ):
        position_scores = sum(
            model.log_likelihoods.take(ngram_buckets, axis=0)
            for ngram_buckets in buckets
        )
        np.add.at(
            log_likelihood_sums,
            rows,
            np.add.reduceat(
                position_scores.T.astype(np.float64, order="C"), starts, axis=1
            ).T,
        )
        np.add.at(
            ngram_counts,
            rows,
            model.longest_gram * np.diff(starts, append=len(position_scores)),
        )
    scores = log_likelihood_sums + model.log_priors
    language_ids = scores.argmax(axis=1)
    baseline = model.log_likelihoods.mean(axis=0, dtype=np.float64)
    above_baseline = (
        log_likelihood_sums[np.arange(len(texts)), language_ids] / ngram_counts
        - baseline[language_ids]
    )
    # Fit defaults to 1 for a language with too little training data to beat the random baseline.
    scale = (model.typical - baseline)[language_ids]
    fits = np.divide(above_baseline, scale, out=np.ones(len(texts)), where=scale > 0)
    return (
        language_ids,
        1 / np.exp(scores - scores.max(axis=1, keepdims=True)).sum(axis=1),
        fits,
    )


def _count_ngrams(
    languages: list[str],
    longest_gram: int,
    hash_bits: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for language in batch["lang"].unique():
            counts = np.zeros(1 << hash_bits, np.int64)
            texts = batch["body"].filter(pc.equal(batch["lang"], language))
            for _, _, buckets in _iter_sparse_batches(texts, longest_gram, hash_bits):
                counts += np.bincount(buckets.ravel(), minlength=len(counts))
            nonzero_buckets = np.flatnonzero(counts).astype(np.int32)
            language_ids = np.full(
                len(nonzero_buckets), languages.index(language.as_py()), np.int32
            )
            yield pa.record_batch(
                {
                    "language": language_ids,
                    "bucket": nonzero_buckets,
                    "n": counts[nonzero_buckets],
                }
            )


def _iter_sparse_batches(
    texts: Iterable[pa.Scalar],
    longest_gram: int,
    hash_bits: int,
    batch_chars: int = _CHARS_PER_BATCH,
) -> Iterator[tuple[list[int], np.ndarray, np.ndarray]]:
    """Yield the texts' hashed n-grams as sparse rows, in batches of about ``batch_chars`` characters.

    Each batch holds the text index and start offset of every row, and the hash buckets indexed by
    n-gram length and position. Long texts are split across several rows.
    """
    rows, chunks, num_chars = [], [], 0
    for row, text in enumerate(texts):
        lowered = text.as_py().decode(errors="replace").lower()
        padded = " " + lowered + " " * (longest_gram - 1)
        for start in range(0, len(lowered) + 1, batch_chars):
            rows.append(row)
            chunks.append(padded[start : start + batch_chars + longest_gram - 1])
            num_chars += len(chunks[-1])
            if num_chars >= batch_chars:
                yield rows, *_hash_ngrams(chunks, longest_gram, hash_bits)
                rows, chunks, num_chars = [], [], 0
    if rows:
        yield rows, *_hash_ngrams(chunks, longest_gram, hash_bits)


def _hash_ngrams(
    chunks: list[str], longest_gram: int, hash_bits: int
) -> tuple[np.ndarray, np.ndarray]:
    position_counts = [len(chunk) - longest_gram + 1 for chunk in chunks]
    buckets = np.empty((longest_gram, sum(position_counts)), np.intp)
    hashes = np.zeros(sum(position_counts), np.uint32)
    for offset in range(longest_gram):
        characters = "".join(
            chunk[offset : offset + count]
            for chunk, count in zip(chunks, position_counts)
        )
        hashes = (
            (hashes ^ hashes >> 15)
            + np.frombuffer(characters.encode("utf-32"), np.uint32)[1:]
        ) * _HASH_MULTIPLIER
        buckets[offset] = hashes >> (32 - hash_bits)
    return lengths_to_offsets(position_counts)[:-1], buckets
