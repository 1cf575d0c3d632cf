"""Interpolated Kneser-Ney character n-gram models, counted and estimated on Spark.

Text is lowercased, and each run of non-letters is collapsed to a single space. A character is a
UTF-16 code unit, so an n-gram of up to four characters packs into 64 bits, with the last character
in the lowest bits. No character is 0, so n-grams of different orders never collide.
"""

import unicodedata
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr, lit

from kinscope.llm.arrays import (
    lengths_to_offsets,
    factorize,
    run_start_mask,
    slice_text_batches,
)
from kinscope.llm.tables import stage_with_metrics
from kinscope.llm.words import mix64
from kinscope.operators.joins import union_all
from kinscope.session import create_small_dataframe

ORDER = 4
ALPHABET_SIZE = 1 << 16
# A task flushes its partial counts once it has buffered more than this many n-grams.
_MAX_BUFFERED_NGRAMS = 1_000_000
_SPACE = ord(" ")
_CHAR_NORMALIZATION_TABLE = np.array(
    [
        ord(char.lower()[0]) if unicodedata.category(char)[0] in "LM" else _SPACE
        for char in map(chr, range(ALPHABET_SIZE))
    ],
    np.uint16,
)


@dataclass(frozen=True)
class HashArray:
    """A map from n-grams to numbers, stored as parallel arrays of sorted hashes and values."""

    hashes: np.ndarray
    values: np.ndarray

    @classmethod
    def of(cls, ngrams: np.ndarray, values: np.ndarray) -> "HashArray":
        """Build a map from each distinct n-gram to the sum of its values."""
        hashes, inverse = np.unique(mix64(ngrams), return_inverse=True)
        return cls(hashes, np.bincount(inverse, values))

    def get(self, hashes: np.ndarray) -> np.ndarray:
        """Look up values by n-gram hash, returning 0 for missing entries."""
        indices = np.minimum(self.hashes.searchsorted(hashes), len(self.hashes) - 1)
        return np.where(self.hashes[indices] == hashes, self.values[indices], 0)


@dataclass(frozen=True)
class CharacterModel:
    """P(c | context) = own[context c] + (1 - spent[context]) P(c | context[1:])."""

    own: HashArray
    spent: HashArray


def extract_char_ngrams(texts: Sequence[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Return the n-gram ending at each character of each text, and the per-text offsets."""
    padding = "\0" * (ORDER - 1)
    encoded = [f"{padding}{text or ''} ".encode("utf-16-le") for text in texts]
    offsets = lengths_to_offsets(np.fromiter(map(len, encoded), int)) // 2
    chars = _CHAR_NORMALIZATION_TABLE[np.frombuffer(b"".join(encoded), "<u2")]
    is_predicted = (chars != _SPACE) | (np.roll(chars, 1) != _SPACE)
    keep_mask = is_predicted.copy()
    for i in range(ORDER - 1):
        keep_mask[offsets[:-1] + i] = True
    stream = chars[keep_mask].astype(">u2").tobytes()
    # An 8-byte view with a 2-byte stride gives the four characters ending at each position.
    ngrams = np.ndarray(len(stream) // 2, ">u8", bytes(8) + stream, 2, (2,))
    counts = np.add.reduceat(is_predicted, offsets[:-1], dtype=np.int32)
    return ngrams.astype(np.uint64)[is_predicted[keep_mask]], lengths_to_offsets(counts)


def count_ngrams(df: DataFrame) -> DataFrame:
    """Return (label, gram, count) over the full text of (label, text) rows; `label` is an int."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer = {}
        for batch in slice_text_batches(batches):
            for label in batch["label"].unique():
                texts = batch["text"].filter(pc.equal(batch["label"], label))
                batch_counts = np.unique(
                    extract_char_ngrams(texts.to_pylist())[0], return_counts=True
                )
                buffer[label] = (
                    _merge_counts(buffer[label], batch_counts)
                    if label in buffer
                    else batch_counts
                )
            if sum(len(ngrams) for ngrams, _ in buffer.values()) > _MAX_BUFFERED_NGRAMS:
                yield from _flush_counts(buffer)
        yield from _flush_counts(buffer)

    counts = df.select("label", "text").mapInArrow(
        count_partition, "label int, gram bigint, count bigint"
    )
    return counts.groupBy("label", "gram").agg(F.sum("count").alias("count"))


def estimate_models(counts: DataFrame, max_ngrams: int) -> dict[int, CharacterModel]:
    """Estimate one model per label from `count_ngrams`, with at most `max_ngrams` per order.

    Larger models are pruned by dropping their rarest n-grams, whose probability mass backs off to
    the next lower order. All counts still contribute to the estimate.
    """
    counts_by_order = [counts.withColumn("n", lit(ORDER))]
    for n in reversed(range(1, ORDER)):
        # Lower orders use continuation counts: the number of distinct preceding characters.
        higher_order = counts.select("label", _ngram_suffix(n + 1)).distinct()
        counts_by_order.append(
            higher_order.groupBy("label", _ngram_suffix(n))
            .count()
            .withColumn("n", lit(n))
        )
    ngrams = union_all(counts_by_order).selectExpr(
        "*", "shiftrightunsigned(gram, 16) AS context", "floor(4 * log2(count)) AS band"
    )
    ngrams, _ = stage_with_metrics(ngrams)
    params = broadcast(_compute_discounts_and_cutoffs(ngrams, max_ngrams))
    # Window partitions are bounded: a context has at most ALPHABET_SIZE n-grams.
    context_total = expr("sum(count) OVER (PARTITION BY label, context)")
    retained = (
        ngrams.withColumn("total", context_total)
        .join(params, ["label", "n"])
        .filter("band > too_rare")
    )
    table = retained.selectExpr(
        "label", "gram", "(count - discount) / total AS own"
    ).toArrow()
    table, models = table.sort_by("gram"), {}
    for label in table["label"].unique():
        rows = table.filter(pc.equal(table["label"], label))
        keys = rows["gram"].to_numpy().view(np.uint64)
        probs = rows["own"].to_numpy()
        by_ngram = HashArray.of(keys, probs)
        by_context = HashArray.of(keys >> 16, probs)
        models[label.as_py()] = CharacterModel(by_ngram, by_context)
    return models


def cross_entropies(
    texts: Sequence[str | None], models: Sequence[CharacterModel]
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's bits per character under each model, and its character count."""
    ngrams, offsets = extract_char_ngrams(texts)
    unique_ngrams, codes = factorize(ngrams)
    probs = np.full((len(models), len(unique_ngrams)), 1 / ALPHABET_SIZE)
    for n in range(1, ORDER + 1):
        suffixes, suffix_codes = factorize(
            unique_ngrams & np.uint64(ALPHABET_SIZE**n - 1)
        )
        hashes = mix64(suffixes)
        context_hashes = mix64(suffixes >> 16)
        for model_probs, model in zip(probs, models):
            model_probs *= (1 - model.spent.get(context_hashes))[suffix_codes]
            model_probs += model.own.get(hashes)[suffix_codes]
    lengths = np.diff(offsets)
    totals = np.zeros((len(models), len(texts)))
    for total, bits in zip(totals, -np.log2(np.maximum(probs, 1e-300))):
        total[lengths > 0] = np.add.reduceat(bits[codes], offsets[:-1][lengths > 0])
    return (totals / np.maximum(lengths, 1)).T, lengths


def _ngram_suffix(n: int) -> Column:
    return (
        col("gram").bitwiseAND(-1 if n == ORDER else ALPHABET_SIZE**n - 1).alias("gram")
    )


def _compute_discounts_and_cutoffs(ngrams: DataFrame, max_ngrams: int) -> DataFrame:
    """Compute Ney's discount and the highest pruned count band for each label and order."""
    bands = ngrams.groupBy("label", "n", "band").agg(
        *map(
            expr,
            (
                "count(*) AS size",
                "count_if(count = 1) ones",
                "count_if(count = 2) twos",
            ),
        )
    )
    cumulative_size = (
        "sum(size) OVER (PARTITION BY label, n ORDER BY band DESC) AS from_top"
    )
    params = (bands.selectExpr("*", cumulative_size).groupBy("label", "n")).agg(
        expr("(sum(ones) + 1) / (sum(ones) + 2 * sum(twos) + 2) AS discount"),
        expr(
            f"coalesce(max(band) FILTER (WHERE from_top > {max_ngrams}), -1) AS too_rare"
        ),
    )
    rows = (row.asDict() for row in params.collect())
    return create_small_dataframe(
        ngrams.sparkSession, rows, "label int, n int, discount double, too_rare long"
    )


def _merge_counts(
    *partial_counts: tuple[np.ndarray, np.ndarray]
) -> tuple[np.ndarray, np.ndarray]:
    ngrams, counts = map(np.concatenate, zip(*partial_counts))
    order = ngrams.argsort(kind="stable")
    run_starts = np.flatnonzero(run_start_mask(ngrams[order]))
    return ngrams[order[run_starts]], np.add.reduceat(counts[order], run_starts)


def _flush_counts(buffer: dict) -> Iterator[pa.RecordBatch]:
    while buffer:
        label, (ngrams, counts) = buffer.popitem()
        labels = pa.repeat(label, len(ngrams))
        yield pa.record_batch(
            {"label": labels, "gram": ngrams.view(np.int64), "count": counts}
        )
