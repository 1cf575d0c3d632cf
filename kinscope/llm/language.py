"""Language identification by the character model with the lowest cross-entropy.

A tenth of the labelled texts is held out and scored by models trained on the rest. These scores
calibrate the softmax temperature that converts cross-entropies to probabilities, and a rejection
threshold per language; a text above the threshold is rejected as matching no known language. The
final models are trained on all labelled texts.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_min,
    array_position,
    avg,
    broadcast,
    ceil,
    col,
    exp,
    expr,
    get,
    greatest,
    least,
    lit,
    log,
    pmod,
    sqrt,
    transform,
    when,
    xxhash64,
)

from kinscope.llm.arrays import slice_text_batches
from kinscope.llm.kneser_ney import (
    ORDER,
    CharacterModel,
    count_ngrams,
    cross_entropies,
    estimate_models,
)
from kinscope.llm.tables import broadcast_with_class, stage_with_metrics

UNDETERMINED = "und"
# N-gram budget across all languages; each n-gram takes at most 32 bytes on every worker.
MAX_MODEL_NGRAMS = 4_000_000
MAX_LANGUAGES = 1000
# Maximum false rejection rate per language.
REJECTION_RATE = 0.005

_CALIBRATION_FOLDS = 10
_INVERSE_TEMPERATURE_GRID = [2 ** (step / 2) for step in range(-8, 9)]
# Cross-entropy is noisier for texts shorter than this, in proportion to 1 / sqrt(length).
_LENGTH_SATURATION_CHARS = 400
_BINS_PER_BIT = 100


@dataclass(frozen=True)
class LanguageIdentifier:
    """A classifier with a model, mean cross-entropy and rejection threshold per language."""

    languages: Sequence[str]
    models: Sequence[CharacterModel]
    usual_bits: Sequence[float]
    allowed_excess: Sequence[float]
    sharpness: float

    def identify(self, docs: DataFrame) -> DataFrame:
        """Predict the language of each row from its text alone.

        Returns (doc_id, language, closest, score, cross_entropy, rejected). `closest` is the
        language with the lowest cross-entropy, with ties broken by name, and `score` is its
        probability among the trained languages. `language` equals `closest`, or 'und' if rejected.
        Both are 'und', with score 0, if the text is null or has no letters, or if no language was
        trained.
        """
        scored = _score_texts(
            docs.selectExpr("bigint(doc_id) AS key", "string(text)"), self.models
        )
        is_scorable = col("has_letter") & lit(bool(self.languages))
        best_index = array_position("bits", array_min("bits")).cast("int") - 1

        def get_best_match_value(values: Sequence, data_type: str) -> Column:
            return get(lit(list(values)).cast(f"array<{data_type}>"), best_index)

        excess = _excess_cross_entropy(
            array_min("bits"), get_best_match_value(self.usual_bits, "double")
        )
        is_outlier = (col("characters") == 0) | (
            excess > get_best_match_value(self.allowed_excess, "double")
        )
        closest = when(
            is_scorable, get_best_match_value(self.languages, "string")
        ).otherwise(UNDETERMINED)
        score = _softmax_probability(array_min("bits"), self.sharpness)
        return scored.select(
            col("key").alias("doc_id"),
            when(is_scorable & ~is_outlier, closest)
            .otherwise(UNDETERMINED)
            .alias("language"),
            closest.alias("closest"),
            when(is_scorable, score).otherwise(0.0).alias("score"),
            when(is_scorable, array_min("bits")).alias("cross_entropy"),
            (~is_scorable | is_outlier).alias("rejected"),
        )


def train_identifier(
    labelled_docs: DataFrame,
    rejection_rate: float = REJECTION_RATE,
    max_ngrams: int = MAX_MODEL_NGRAMS,
) -> LanguageIdentifier:
    """Train on the full text of every (text, lang) row with a language and at least one letter.

    Duplicate rows are counted each time. A language with too few texts for calibration rejects
    nothing.
    """
    df = labelled_docs.selectExpr("string(text)", "string(lang)").filter(
        "lang IS NOT NULL"
    )
    names = sorted(
        name for (name,) in df.select("lang").distinct().take(MAX_LANGUAGES + 1)
    )
    if len(names) > MAX_LANGUAGES:
        raise ValueError(
            f"lang has over {MAX_LANGUAGES} values, so they cannot be languages"
        )
    lang_id = (
        array_position(lit(names).cast("array<string>"), col("lang")).cast("int") - 1
    )
    # Split by text hash so that duplicates cannot leak between the training and holdout sets.
    is_holdout = pmod(xxhash64("text"), lit(_CALIBRATION_FOLDS)) == 0
    df = df.withColumns({"number": lang_id, "is_spare": is_holdout})

    # For language n, label 2n is the model of all its texts and 2n + 1 excludes the holdout set.
    counts = count_ngrams(
        df.selectExpr("2 * number + int(NOT is_spare) AS label", "text")
    )
    counts = counts.withColumn(
        "label", expr("explode(sequence(label - label % 2, label))")
    )
    counts, _ = stage_with_metrics(
        counts.groupBy("label", "gram").agg(F.sum("count").alias("count"))
    )
    models = estimate_models(counts, max_ngrams // ORDER // max(len(names), 1))

    trained_ids = [lang_id for lang_id in range(len(names)) if 2 * lang_id in models]
    calibration_ids = [lang_id for lang_id in trained_ids if 2 * lang_id + 1 in models]
    model_index = (
        array_position(lit(calibration_ids).cast("array<int>"), col("number")) - 1
    )
    holdout = (
        df.filter("is_spare")
        .select(model_index.alias("key"), "text")
        .filter("key >= 0")
    )
    scored = _score_texts(
        holdout, [models[2 * lang_id + 1] for lang_id in calibration_ids]
    ).filter("characters > 0")
    scored, _ = stage_with_metrics(scored.withColumn("own", expr("bits[int(key)]")))
    calibration = {
        calibration_ids[key]: stats
        for key, *stats in _calibrate_rejection_thresholds(scored, rejection_rate)
    }
    mean_bits, thresholds = (
        [calibration.get(n, (0.0, np.inf))[i] for n in trained_ids] for i in (0, 1)
    )
    languages = [names[lang_id] for lang_id in trained_ids]
    final_models = [models[2 * lang_id] for lang_id in trained_ids]
    return LanguageIdentifier(
        languages, final_models, mean_bits, thresholds, _fit_inverse_temperature(scored)
    )


def _score_texts(df: DataFrame, models: Sequence[CharacterModel]) -> DataFrame:
    """Compute `bits`, the cross-entropy under every model, for each (key, text) row."""
    broadcast_models = broadcast_with_class(df.sparkSession, models)

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            bits, char_counts = cross_entropies(
                batch["text"].to_pylist(), broadcast_models.value
            )
            offsets = np.arange(len(batch) + 1) * len(broadcast_models.value)
            yield pa.record_batch(
                {
                    "key": batch["key"],
                    "has_letter": pc.match_substring_regex(
                        batch["text"], r"\pL"
                    ).fill_null(False),
                    "characters": char_counts,
                    "bits": pa.ListArray.from_arrays(offsets, bits.ravel()),
                }
            )

    schema = "key bigint, has_letter boolean, characters bigint, bits array<double>"
    return df.mapInArrow(score_partition, schema)


def _softmax_probability(bits: Column, inverse_temperature: float) -> Column:
    """Return the softmax probability, over all languages, of the one with cross-entropy `bits`."""
    scale = inverse_temperature * sqrt("characters")
    odds = transform("bits", lambda other_bits: exp(scale * (bits - other_bits)))
    return 1 / aggregate(odds, lit(0.0), lambda acc, x: acc + x)


def _excess_cross_entropy(bits: Column, mean_bits: Column) -> Column:
    return (bits - mean_bits) * sqrt(
        least(col("characters") / _LENGTH_SATURATION_CHARS, lit(1.0))
    )


def _fit_inverse_temperature(scored: DataFrame) -> float:
    """Grid-search for the inverse temperature that minimises log loss on the true languages."""
    probs = (
        _softmax_probability(col("own"), beta) for beta in _INVERSE_TEMPERATURE_GRID
    )
    clipped = (greatest(least(prob, lit(1 - 1e-6)), lit(1e-6)) for prob in probs)
    losses = scored.agg(*(F.round(avg(-log(prob)), 9) for prob in clipped)).first()
    return 1.0 if losses[0] is None else min(zip(losses, _INVERSE_TEMPERATURE_GRID))[1]


def _calibrate_rejection_thresholds(scored: DataFrame, rejection_rate: float) -> list:
    """Return (key, mean cross-entropy, threshold) for each language with enough texts.

    The threshold is the conformal quantile of the excess cross-entropy, which a new text exceeds
    with probability at most `rejection_rate`.
    """
    means = scored.groupBy("key").agg(F.round(avg("own"), 6).alias("usual"))
    excess = _excess_cross_entropy(col("own"), col("usual"))
    bin_edge = (ceil(excess * _BINS_PER_BIT) / _BINS_PER_BIT).alias("edge")
    histogram = (
        scored.join(broadcast(means), "key").groupBy("key", "usual", bin_edge).count()
    )
    cumulative_count = "sum(count) OVER (PARTITION BY key ORDER BY edge)"
    total_count = "sum(count) OVER (PARTITION BY key)"
    coverage = histogram.selectExpr(
        "*",
        f"{cumulative_count} >= {1 - rejection_rate}D * ({total_count} + 1) AS covers",
    )
    return (
        coverage.filter("covers").groupBy("key", "usual").agg(F.min("edge")).collect()
    )
