"""Language identification by multinomial naive Bayes over hashed character n-grams."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playshelf.llm.arrays import Batches, lengths_to_offsets, slice_batches
from playshelf.llm.documents import packed, restore_input_columns

UNDETERMINED = "und"
MAX_NGRAM_LENGTH = 3
FEATURE_BITS = 16
NUM_FEATURES = 1 << FEATURE_BITS
# Limits the model, which is collected and broadcast, to 64 MB.
MAX_LANGUAGES = 256
BLOCK_CHARACTERS = 1 << 16
STEP_BYTES = 1 << 21
GOLDEN_RATIO = np.uint32(0x9E3779B1)


@dataclass(frozen=True)
class LanguageModel:
    """Naive Bayes parameters: a log prior and a row of feature log probabilities for each language."""

    languages: list[str]
    log_priors: np.ndarray
    log_probabilities: np.ndarray


def _feature_blocks(texts: pa.Array) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """Yield the hashed n-grams of ``texts`` as sparse matrix blocks of (row slice, row offsets, features).

    The feature array has one row per n-gram length. Long texts can span multiple blocks. Feature 0 represents the
    padding between texts and has zero weight.
    """
    padded = [
        f" {text} " + "\0" * MAX_NGRAM_LENGTH
        for text in pc.utf8_lower(texts.fill_null("")).to_pylist()
    ]
    offsets = lengths_to_offsets([len(text) for text in padded])
    code_points = np.frombuffer(
        ("".join(padded) + "\0" * MAX_NGRAM_LENGTH).encode("utf-32-le"), "<u4"
    )
    for start in range(0, offsets[-1], BLOCK_CHARACTERS):
        end = min(start + BLOCK_CHARACTERS, offsets[-1])
        features = np.empty((MAX_NGRAM_LENGTH, end - start), np.intp)
        hashes = np.uint32(1)
        for shift in range(MAX_NGRAM_LENGTH):
            hashes = (hashes + code_points[start + shift : end + shift]) * GOLDEN_RATIO
            features[shift] = hashes >> (32 - FEATURE_BITS)
        features[:, np.flatnonzero(code_points[start:end] == 0)] = 0
        rows = slice(
            np.searchsorted(offsets, start, "right") - 1, np.searchsorted(offsets, end)
        )
        yield rows, np.maximum(offsets[rows] - start, 0), features


def train_language_model(train_df: DataFrame, smoothing: float = 0.1) -> LanguageModel:
    """Train a model by counting the n-grams of each full ``text`` by ``lang``. Tasks emit only pre-aggregated counts.

    Rows with a null in either column or the label ``und`` are ignored, and rows are not deduplicated. If no rows
    remain, the model has no languages. Raises ``ValueError`` if there are more than ``MAX_LANGUAGES`` labels.
    """
    train_df = train_df.select("text", "lang").filter(
        F.col("text").isNotNull() & (F.col("lang") != UNDETERMINED)
    )
    label_counts = dict(
        train_df.groupBy("lang").count().orderBy("lang").take(MAX_LANGUAGES + 1)
    )
    if len(label_counts) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values")
    languages = list(label_counts)

    def count_ngrams(batches: Batches) -> Batches:
        counts = np.zeros((len(languages), NUM_FEATURES), np.int64)
        for batch in slice_batches(batches, "text", STEP_BYTES):
            for language in batch["lang"].unique().to_pylist():
                for _, _, features in _feature_blocks(
                    batch["text"].filter(pc.equal(batch["lang"], language))
                ):
                    counts[languages.index(language)] += np.bincount(
                        features.ravel(), minlength=NUM_FEATURES
                    )
        counts[:, 0] = 0
        cells = np.flatnonzero(counts)
        yield pa.record_batch({"cell": cells, "grams": counts.flat[cells]})

    sums = (
        train_df.mapInArrow(count_ngrams, "cell bigint, grams bigint")
        .groupBy("cell")
        .sum("grams")
        .toArrow()
    )
    smoothed_counts = np.full((len(languages), NUM_FEATURES), smoothing, np.float64)
    smoothed_counts.flat[sums[0].to_numpy()] += sums[1].to_numpy()
    log_probabilities = np.log(
        smoothed_counts / smoothed_counts.sum(axis=1, keepdims=True)
    ).astype(np.float32)
    # Ignore features unseen in training, which would otherwise bias predictions toward the language with least text.
    log_probabilities[:, (smoothed_counts == smoothing).all(axis=0)] = 0
    doc_counts = np.array(list(label_counts.values()), np.float64)
    return LanguageModel(
        languages, np.log(doc_counts / doc_counts.sum()), log_probabilities
    )


def _posteriors(
    texts: pa.Array, log_priors: np.ndarray, log_probabilities: np.ndarray
) -> np.ndarray:
    logits = np.zeros((len(texts), len(log_priors)))
    for rows, starts, features in _feature_blocks(texts):
        for lang_idx, weights in enumerate(log_probabilities):
            logits[rows, lang_idx] += np.add.reduceat(
                weights.take(features).sum(axis=0), starts, dtype=np.float64
            )
    # N-grams of different lengths cover the same characters, so average their log likelihoods instead of summing.
    logits = logits / MAX_NGRAM_LENGTH + log_priors
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred``, the most likely language of the full ``text``, and its probability ``score``.

    Text that is null or has no letters gets ``und`` and a score of 0, as does all text if the model has no languages.
    Ties are broken by language name. Each row is classified independently of other rows and columns, and the added
    columns replace input columns of the same name. Empty input returns no rows.
    """
    languages = model.languages
    log_priors = model.log_priors
    weights_bc = documents.sparkSession.sparkContext.broadcast(model.log_probabilities)

    @F.arrow_udf("lang_pred string, score double")
    def predict_language(texts: pa.Array) -> pa.Array:
        lang_idx = np.full(len(texts), len(languages))
        score = np.zeros(len(texts))
        valid_idx = np.flatnonzero(
            pc.match_substring_regex(texts, r"\pL").fill_null(False)
        )
        if languages and len(valid_idx):
            batches = slice_batches(
                [pa.record_batch({"text": texts.take(valid_idx)})], "text", STEP_BYTES
            )
            posteriors = np.concatenate(
                [
                    _posteriors(batch["text"], log_priors, weights_bc.value)
                    for batch in batches
                ]
            )
            lang_idx[valid_idx], score[valid_idx] = posteriors.argmax(
                axis=1
            ), posteriors.max(axis=1)
        return pc.make_struct(
            pc.take([*languages, UNDETERMINED], lang_idx),
            score,
            field_names=["lang_pred", "score"],
        )

    predictions = packed(documents, predict_language("text").alias("found")).select(
        "row", "found.*"
    )
    return restore_input_columns(predictions, "lang_pred", "score")


def drop_unidentified(
    documents: DataFrame, model: LanguageModel, min_score: float = 0.5
) -> DataFrame:
    """Drop rows that :func:`identify_languages` labels ``und`` or scores below ``min_score``.

    Other rows are returned unchanged. A model with no languages cannot classify anything, so it keeps all rows.
    """
    if not model.languages:
        return documents
    predictions = identify_languages(packed(documents, "text"), model)
    return predictions.filter(
        (F.col("lang_pred") != UNDETERMINED) & (F.col("score") >= min_score)
    ).select("row.*")
