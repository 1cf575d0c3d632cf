"""Detection and removal of duplicate substrings by level-wise doubling.

A window of words can only be repeated if both of its halves are (Karp, Miller and Rosenberg, STOC
1972), so windows are counted exhaustively only at a short length. Each subsequent level doubles the
length and counts only the windows whose halves were repeated at the previous level, until no
candidates remain.

The last level compares 64-bit fingerprints. With a trillion candidates, the false positive
probability for a unique window is 5e-8.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from kinscope.llm.arrays import lengths_to_offsets, look_up, pack_binary, unpack_binary
from kinscope.llm.blocks import Blocks, Tally
from kinscope.llm.tables import checkpoint_with_metrics
from kinscope.llm.words import Words
from kinscope.operators.joins import union_all

WINDOW_WORDS = 20
# Most shorter windows in ordinary prose are repeated, so counting them would prune few candidates.
MIN_WINDOW_WORDS = 5
# Only used to estimate the number of candidates at the first level.
_BYTES_PER_WORD = 5

_DEDUPLICATED_SCHEMA = """doc_id bigint, text string, n_words bigint, n_removed bigint,
                   removed array<struct<start: bigint, length: bigint>>"""


@dataclass(frozen=True)
class _WindowLevel:
    """A doubling level, which counts the candidate windows of one length."""

    length: int
    tally: Tally

    def survivors(self, words: Words, repeats: pa.Table) -> np.ndarray:
        """Return a mask of the words that start a repeated window."""
        keys = pa.array(self.tally.keys(words.windows(self.length)))
        is_repeated = pc.is_in(keys, pa.array(self.tally.repeated_keys(repeats)))
        return is_repeated.to_numpy(zero_copy_only=False) & words.fits(self.length)

    def messages(
        self, rows: pa.Table, words: Words, is_candidate: np.ndarray | bool
    ) -> pa.Table:
        """Build the `Tally` messages for a block's candidate windows."""
        starts = np.flatnonzero(is_candidate & words.fits(self.length))
        doc_ids = rows["doc_id"].fill_null(np.iinfo(np.int64).max).to_numpy()
        window_doc_ids = doc_ids[words.text_of(starts)] if self.tally.exact else None
        return self.tally.messages(
            rows, words.windows(self.length)[starts], window_doc_ids
        )


def remove_duplicate_spans(
    docs: DataFrame, window_size: int = WINDOW_WORDS
) -> DataFrame:
    """Remove every word covered by a window of `window_size` words that also occurs earlier.

    Occurrences are ordered by document id, then by start position. Null ids sort last and equal ids
    follow input order, so one of several duplicate rows keeps its words. Windows are matched
    against the original input, not the text left after removal.

    Returns one row per input row: doc_id, text, n_words, n_removed and `removed`, the start and
    length in words of each removed span. A span's trailing whitespace is removed with it; all other
    text is unchanged, and a null text stays null.

    Doubling stops at `window_size` even if candidates remain: a longer repeat consists of repeated
    windows, so it would remove no additional words.
    """
    return _deduplicate_blocks(Blocks.of(docs), window_size)


def deduplicate_substrings(
    docs: DataFrame, window_size: int = WINDOW_WORDS
) -> DataFrame:
    """Deduplicate each row's text as in `remove_duplicate_spans`; drop rows that lose all words."""
    blocks = Blocks.of(docs, carry=True)
    return blocks.as_input(
        _deduplicate_blocks(blocks, window_size).filter(
            "n_removed < n_words OR n_words = 0"
        )
    )


def find_longest_repeats(
    docs: DataFrame, min_length: int = MIN_WINDOW_WORDS
) -> DataFrame:
    """Return (doc_id, repeat_length) per input row, to help choose a window size.

    `repeat_length` is the largest `min_length * 2**k` at which the document has a window that
    occurs more than once in the corpus. It is 0 if there is no such window or no text.
    """
    blocks = Blocks.of(docs)
    lengths = (min_length << doublings for doublings in count())
    levels = _iter_doubling_levels(blocks, lengths, exact_from=min_length)
    matches_by_level = [
        _rows_with_repeats(blocks, level, repeats) for level, repeats in levels
    ]
    defaults = blocks.rows.selectExpr("position", "doc_id", "0L AS repeat_length")
    by_row = union_all([defaults, *matches_by_level]).groupBy("position", "doc_id")
    return by_row.agg(F.max("repeat_length").alias("repeat_length")).drop("position")


def _deduplicate_blocks(blocks: Blocks, window_size: int) -> DataFrame:
    if window_size < 1:
        raise ValueError("a window has at least one word")
    lengths = [window_size]
    while (half := (lengths[0] + 1) // 2) >= MIN_WINDOW_WORDS:
        lengths.insert(0, half)
    *_, (level, repeats) = _iter_doubling_levels(
        blocks, lengths, exact_from=window_size
    )

    def deduplicate_block(rows: pa.Table, repeats: pa.Table) -> pa.Table:
        rows, words = _sort_and_tokenize(rows)
        return _remove_windows(
            rows, words, _duplicate_window_starts(words, level, repeats), window_size
        )

    return blocks.apply_with(
        repeats, deduplicate_block, _DEDUPLICATED_SCHEMA, carry=True
    )


def _iter_doubling_levels(
    blocks: Blocks, lengths: Iterable[int], exact_from: int
) -> Iterator[tuple[_WindowLevel, DataFrame]]:
    """Yield each level with its repeated windows, stopping after the first level that has none."""
    previous = None
    n_candidates = blocks.size // _BYTES_PER_WORD
    for length in lengths:
        level = _WindowLevel(
            length, Tally.sized_for(n_candidates, exact=length >= exact_from)
        )
        messages = (
            _emit_extended_windows(blocks, level, *previous)
            if previous
            else _emit_all_windows(blocks, level)
        )
        repeats = level.tally.answers(messages).drop("totals")
        repeats, metrics = checkpoint_with_metrics(repeats, survivors="sum(found)")
        yield (previous := (level, repeats))
        if not (n_candidates := metrics["survivors"]):
            return


def _emit_all_windows(blocks: Blocks, level: _WindowLevel) -> DataFrame:
    return blocks.apply(
        lambda rows: level.messages(*_sort_and_tokenize(rows), True), Tally.MESSAGES
    )


def _emit_extended_windows(
    blocks: Blocks, level: _WindowLevel, prev_level: _WindowLevel, repeats: DataFrame
) -> DataFrame:
    def extend_windows(rows: pa.Table, repeats: pa.Table) -> pa.Table:
        rows, words = _sort_and_tokenize(rows)
        is_repeated = prev_level.survivors(words, repeats)
        return level.messages(
            rows,
            words,
            is_repeated & np.roll(is_repeated, prev_level.length - level.length),
        )

    return blocks.apply_with(repeats, extend_windows, Tally.MESSAGES)


def _rows_with_repeats(
    blocks: Blocks, level: _WindowLevel, repeats: DataFrame
) -> DataFrame:
    def find_matching_rows(rows: pa.Table, repeats: pa.Table) -> pa.Table:
        words = Words.of(rows["text"])
        row_indices = np.unique(
            words.text_of(np.flatnonzero(level.survivors(words, repeats)))
        )
        return rows.select(["position", "doc_id"]).take(row_indices)

    rows = blocks.apply_with(
        repeats, find_matching_rows, "position bigint, doc_id bigint"
    )
    return rows.withColumn("repeat_length", lit(level.length))


def _sort_and_tokenize(rows: pa.Table) -> tuple[pa.Table, Words]:
    rows = rows.sort_by([("doc_id", "ascending"), ("position", "ascending")])
    return rows, Words.of(rows["text"])


def _duplicate_window_starts(
    words: Words, level: _WindowLevel, repeats: pa.Table
) -> np.ndarray:
    """Return the starts of repeated windows, except each one's first occurrence in the corpus."""
    starts = np.flatnonzero(level.survivors(words, repeats))
    keys, first_indices = np.unique(
        words.windows(level.length)[starts], return_index=True
    )
    is_global_first, _ = unpack_binary(repeats["leads"], bool)
    return np.delete(
        starts,
        first_indices[
            look_up(keys, level.tally.repeated_keys(repeats), is_global_first, 0)
        ],
    )


def _remove_windows(
    rows: pa.Table, words: Words, starts: np.ndarray, window_size: int
) -> pa.Table:
    row_indices = words.text_of(starts)
    is_span_start = np.ones(len(starts), bool)
    is_span_start[1:] = (np.diff(starts) > window_size) | (np.diff(row_indices) > 0)
    span_starts = starts[is_span_start]
    span_ends = starts[np.roll(is_span_start, -1)] + window_size
    row_indices = row_indices[is_span_start]
    span_offsets = row_indices.searchsorted(np.arange(len(rows) + 1))
    relative_starts = span_starts - words.bounds[row_indices]
    spans = pa.StructArray.from_arrays(
        [relative_starts, span_ends - span_starts], ["start", "length"]
    )

    byte_starts = words.starts[span_starts]
    next_word_starts = np.append(words.starts, len(words.data))[span_ends]
    byte_ends = np.minimum(next_word_starts, words.byte_bounds[row_indices + 1])
    segment_lengths = np.diff(
        np.c_[byte_starts, byte_ends].ravel(), prepend=0, append=len(words.data)
    )
    keep_mask = np.repeat(np.arange(len(segment_lengths)) % 2 == 0, segment_lengths)
    deduplicated = pack_binary(
        words.data[keep_mask],
        words.byte_bounds - lengths_to_offsets(byte_ends - byte_starts)[span_offsets],
    )
    return pa.table(
        {
            "doc_id": rows["doc_id"],
            "text": pc.if_else(
                rows["text"].is_valid(), deduplicated.view(pa.string()), None
            ),
            "n_words": words.counts,
            "n_removed": np.diff(
                lengths_to_offsets(span_ends - span_starts)[span_offsets]
            ),
            "removed": pa.ListArray.from_arrays(span_offsets, spans),
            **{name: rows[name] for name in rows.column_names[4:]},
        }
    )
