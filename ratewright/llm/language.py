"""Language identification by multinomial naive Bayes over hashed character n-grams."""

from __future__ import annotations

from collections.abc import Collection, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ratewright.llm.arrays import (
    lengths_to_offsets,
    slice_by_size,
    row_sizes,
    rebatch_by_size,
)
from ratewright.llm.corpus import PLAIN_TEXT, restore_columns, stash_columns
from ratewright.operators.frames import aggregate, project

UNDETERMINED = "und"
# The model has one weight per language and bucket, so this caps the data that is collected and broadcast.
WEIGHT_LIMIT = 2**24
_BATCH_BYTES = 2**18
_SPACE = ord(" ")


@dataclass(frozen=True)
class NgramFeatures:
    """Feature extractor that hashes lower-cased character n-grams of length 1 to ``longest`` into ``2 ** bits`` buckets.

    Each run of non-letter characters between letters is collapsed to a single space.
    """

    longest: int = 3
    bits: int = 16

    def extract(self, texts: pa.Array) -> tuple[list[np.ndarray], np.ndarray]:
        """Return the hash bucket at each character for every n-gram length, and the character offsets of the texts.

        Every text is prefixed with a space, so a text with no letters has exactly one character.
        """
        lowercased = pc.utf8_lower(texts)
        starts = lengths_to_offsets(pc.utf8_length(lowercased).to_numpy() + 1)
        code_points = np.frombuffer(
            (" " + " ".join(lowercased.to_pylist())).encode("utf-32-le"), np.uint32
        )
        is_letter = np.strings.isalpha(code_points.view("U1"))
        keep_mask = is_letter | np.roll(is_letter, -1)
        keep_mask[starts[1:] - 1] = is_letter[starts[1:] - 1]
        keep_mask[starts[:-1]] |= ~np.logical_or.reduceat(is_letter, starts[:-1])
        symbols = np.where(is_letter, code_points, _SPACE)[keep_mask]
        offsets = lengths_to_offsets(
            np.add.reduceat(keep_mask, starts[:-1], dtype=np.int64)
        )

        buckets = []
        hashes = np.zeros(len(symbols), np.uint32)
        for _ in range(self.longest):
            hashes = ((hashes ^ (hashes >> 15)) + symbols) * np.uint32(0x9E3779B1)
            buckets.append((hashes >> (32 - self.bits)).astype(np.intp))
            symbols = np.roll(symbols, -1)
            symbols[offsets[1:] - 1] = _SPACE
        return buckets, offsets


@dataclass(frozen=True)
class LanguageModel:
    """``log_odds`` holds each bucket's log-probability per language. ``seen`` marks the buckets seen in training."""

    languages: tuple[str, ...]
    log_priors: np.ndarray
    log_odds: np.ndarray
    seen: np.ndarray
    features: NgramFeatures


def fit_language_model(
    training_df: DataFrame,
    features: NgramFeatures = NgramFeatures(),
    smoothing: float = 0.1,
) -> LanguageModel:
    """Train on the full ``text`` of every row with a letter and a non-null ``lang``. Rows are not deduplicated.

    N-gram counts are pre-aggregated in each partition, so only one count per language and bucket is shuffled.
    """
    rows = project(
        training_df.filter(r"lang IS NOT NULL AND text RLIKE r'\p{L}'"),
        lang="string(lang)",
        text=PLAIN_TEXT,
    )
    num_buckets = 2**features.bits
    max_languages = WEIGHT_LIMIT // num_buckets
    doc_counts = dict(
        sorted(
            aggregate(rows, "lang", documents="count(*)")
            .limit(max_languages + 1)
            .collect()
        )
    )
    if len(doc_counts) > max_languages:
        raise ValueError(
            f"over {max_languages} languages need fewer than {features.bits} bits"
        )
    languages = tuple(doc_counts)

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(len(languages) * num_buckets, np.int64)
        for batch in rebatch_by_size(batches, _BATCH_BYTES):
            ngrams, offsets = features.extract(batch["text"])
            labels = pc.index_in(batch["lang"], pa.array(languages)).to_numpy()
            language_offsets = np.repeat(
                labels.astype(np.intp) * num_buckets, np.diff(offsets)
            )
            for buckets in ngrams:
                np.add.at(counts, language_offsets + buckets, 1)
        yield pa.record_batch(
            {"cell": np.flatnonzero(counts), "ngrams": counts[counts > 0]}
        )

    totals = aggregate(
        rows.mapInArrow(count_ngrams, "cell long, ngrams long"),
        "cell",
        ngrams="sum(ngrams)",
    ).toArrow()
    counts = np.zeros((len(languages), num_buckets))
    counts.flat[totals["cell"].to_numpy()] = totals["ngrams"].to_numpy()
    log_probs = np.log(counts + smoothing) - np.log(
        counts.sum(axis=1, keepdims=True) + smoothing * num_buckets
    )
    log_priors = np.log(
        [doc_count / sum(doc_counts.values()) for doc_count in doc_counts.values()]
    )
    return LanguageModel(
        languages,
        log_priors,
        log_probs.astype(np.float32),
        counts.any(axis=0),
        features,
    )


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred``, the most likely language of the full ``text``, and a confidence ``score`` from 0 to 1.

    The score is that language's posterior times the fraction of the text's n-grams seen in training, so it is low for
    both ambiguous text and unknown scripts. Ties go to the first language in code point order. Text that is null or has
    no letters gets ``und`` with score 0, as does all text if the model has no languages. Rows are classified
    independently, regardless of their other columns, and empty input returns no rows.
    """
    predictions = stash_columns(documents, "text").withColumn(
        "guess", _predict_language(documents.sparkSession, model)
    )
    return restore_columns(
        predictions, documents, lang_pred="guess.language", score="guess.score"
    )


def filter_by_language(
    documents: DataFrame,
    model: LanguageModel,
    allowlist: Collection[str] | None = None,
    min_score: float = 0.65,
) -> DataFrame:
    """Keep documents whose predicted language is in ``allowlist`` with a score of at least ``min_score``.

    Predictions match ``identify_languages``, and rows are unchanged. By default all the model's languages are allowed.
    """
    prediction = _predict_language(documents.sparkSession, model)
    languages = list(model.languages if allowlist is None else allowlist)
    return documents.filter(
        prediction["language"].isin(languages) & (prediction["score"] >= min_score)
    )


def _predict_language(spark: SparkSession, model: LanguageModel) -> Column:
    if not model.languages:
        return F.struct(
            F.lit(UNDETERMINED).alias("language"), F.lit(0.0).alias("score")
        )
    weights_bc = spark.sparkContext.broadcast(np.vstack([model.log_odds, model.seen]))
    features = model.features
    log_priors = model.log_priors
    languages = np.array(model.languages)

    def predict_batch(texts: pa.Array) -> pa.Array:
        ngrams, offsets = features.extract(texts)
        sums = np.array(
            [
                np.add.reduceat(
                    sum(row[buckets] for buckets in ngrams),
                    offsets[:-1],
                    dtype=np.float64,
                )
                for row in weights_bc.value
            ]
        )
        # Each character starts one n-gram of every length, so normalize to count it only once.
        sums /= features.longest
        log_joint = sums[:-1] + log_priors[:, None]
        posterior = 1 / np.exp(log_joint - log_joint.max(axis=0)).sum(axis=0)
        lengths = np.diff(offsets)
        language = np.where(
            lengths > 1, languages[log_joint.argmax(axis=0)], UNDETERMINED
        )
        score = np.where(lengths > 1, posterior * sums[-1] / lengths, 0)
        return pa.record_batch({"language": language, "score": score}).to_struct_array()

    @F.arrow_udf("language string, score double")
    def predict(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                predict_batch(texts[rows])
                for rows in slice_by_size(row_sizes(texts), _BATCH_BYTES)
            ]
        )

    return predict(F.expr(PLAIN_TEXT))
