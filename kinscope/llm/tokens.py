"""Encode texts as token ids using a `tokenizers` vocabulary file."""

import os
import string
from array import array
from collections.abc import Iterator, Sequence
from itertools import batched
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from kinscope.llm.arrays import (
    ArrowColumn,
    lengths_to_offsets,
    factorize,
    pack_binary,
    concat_ranges,
    slice_text_batches,
    unpack_binary,
)
from kinscope.llm.memory import release_free_memory
from kinscope.llm.tables import broadcast_with_class
from kinscope.llm.words import is_space, span_fingerprints

MAX_VOCABULARY_BYTES = 64 << 20
# A worker clears its word cache once it holds more than this many token ids.
REMEMBERED_IDS = 8_000_000
_WORDS_PER_CALL = 64
# Possible lead bytes of a UTF-8 whitespace character.
_WHITESPACE_LEAD_BYTES = bytes([*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3])
_PROBE_TEXT = "It's  a probe of the\n\n  cuts:\tÉté 12,5   (x) in a_b, e.g. a\r\nline. "


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in `folder`, which defaults to $TOKENIZER_DIR."""
    if not (folder := folder or os.environ.get("TOKENIZER_DIR")):
        raise ValueError(
            "pass the folder of the vocabulary files, or set TOKENIZER_DIR"
        )
    return str(Path(folder, name))


class Encoder:
    """Caching encoder that matches `Tokenizer.encode(add_special_tokens=False)` plus `end_id`.

    Most vocabularies never merge across words, so text is split before each word and before its
    trailing punctuation, and each distinct span is tokenized only once. This is several times
    faster. If splitting changes the token ids of a probe text, it falls back to whole texts.
    """

    def __init__(self, tokenizer_json: str, end_id: int):
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.end_id = end_id
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        added_tokens = self.tokenizer.get_added_tokens_decoder().values()
        is_reserved = _byte_lookup_table(
            "".join(token.content for token in added_tokens).encode()
        )
        lead_bytes = bytes(token.content.encode()[0] for token in added_tokens)
        self.opens_word = ~_byte_lookup_table(_WHITESPACE_LEAD_BYTES + lead_bytes)
        self.closes_word = (
            _byte_lookup_table(string.punctuation.encode()) & ~is_reserved
        )
        self.is_letter = _byte_lookup_table(string.ascii_letters.encode())
        # Word boundaries are marked by a suffix on the last token or a space prefix on the first.
        self.end_mark = getattr(self.tokenizer.model, "end_of_word_suffix", None)
        vocabulary = self.tokenizer.get_vocab()
        self.is_marked = np.zeros(max(vocabulary.values()) + 1, bool)
        self.is_marked[list(vocabulary.values())] = [
            token.endswith(self.end_mark) if self.end_mark else token.startswith("Ġ")
            for token in vocabulary
        ]
        self._forget()
        expected_ids = self.tokenizer.encode(_PROBE_TEXT, add_special_tokens=False).ids
        spans_words = is_reserved[: ord(" ") + 1].any() or any(
            token.rstrip for token in added_tokens
        )
        if (
            spans_words
            or self.encode(pa.array([_PROBE_TEXT]))[0][:-1].tolist() != expected_ids
        ):
            self.opens_word[:] = self.closes_word[:] = self.is_marked[:] = False
            self._forget()

    def encode(self, texts: ArrowColumn) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids and per-text offsets. Null text is treated as empty."""
        if len(self.ids) > REMEMBERED_IDS:
            self._forget()
        data, byte_offsets = unpack_binary(texts, np.uint8)
        is_split = np.zeros(len(data) + 1, bool)
        space_indices = np.flatnonzero(is_space(data[:-1]))
        is_split[space_indices] = self.opens_word[data[space_indices + 1]]
        punct_indices = np.flatnonzero(
            np.frombuffer(data.tobytes().translate(self.closes_word), bool)
        )
        is_split[punct_indices] = self.is_letter[data[punct_indices - 1]]
        # Do not split at a text's last byte, since the following byte belongs to the next text.
        is_split[byte_offsets - 1] = False
        is_split[byte_offsets] = True
        split_points = np.flatnonzero(is_split)
        starts, counts = self._locate(data, split_points[:-1], np.diff(split_points))
        offsets = lengths_to_offsets(counts)[split_points.searchsorted(byte_offsets)]
        ids = np.insert(
            self.ids[concat_ranges(starts, counts)], offsets[1:], self.end_id
        )
        return ids, offsets + np.arange(len(offsets))

    def _forget(self) -> None:
        self.known = np.empty(0, np.uint64)
        self.ids, self.starts, self.counts = (np.empty(0, np.int32) for _ in range(3))

    def _locate(
        self, data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each span's offset in `self.ids` and token count, encoding any cache misses."""
        unique_hashes, codes = factorize(span_fingerprints(data, starts, lengths))
        span_indices, cache_indices = np.empty((2, len(unique_hashes)), np.int64)
        span_indices[codes] = np.arange(len(codes))
        order = unique_hashes.argsort()
        sorted_hashes = unique_hashes[order]
        slots = self.known.searchsorted(sorted_hashes)
        is_new = slots == len(self.known)
        is_new[~is_new] = self.known[slots[~is_new]] != sorted_hashes[~is_new]
        misses = span_indices[order[is_new]]
        insert_positions = slots[is_new]
        spans = pack_binary(
            data[concat_ranges(starts[misses], lengths[misses])],
            lengths_to_offsets(lengths[misses]),
        )
        new_starts, new_counts = self._learn(spans.cast(pa.string()))
        self.known = np.insert(self.known, insert_positions, sorted_hashes[is_new])
        self.starts = np.insert(self.starts, insert_positions, new_starts)
        self.counts = np.insert(self.counts, insert_positions, new_counts)
        cache_indices[order] = slots + lengths_to_offsets(is_new)[:-1]
        return self.starts[cache_indices][codes], self.counts[cache_indices][codes]

    def _learn(self, spans: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode new spans, append their ids to `self.ids`, and return their offsets and counts."""
        starts, counts = np.empty((2, len(spans)), np.int32)
        is_word = pc.match_substring_regex(spans, r"\A \pL+\z").to_numpy(
            zero_copy_only=False
        )
        for mask, encode in (
            (is_word, self._encode_joined),
            (~is_word, self._encode_apart),
        ):
            ids, offsets = encode(spans.filter(mask).to_numpy(zero_copy_only=False))
            starts[mask], counts[mask] = len(self.ids) + offsets[:-1], np.diff(offsets)
            self.ids = np.append(self.ids, ids)
        return starts, counts

    def _encode_joined(self, words: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """Encode plain words in concatenated batches, deriving offsets from boundary markers."""
        ids, _ = self._encode_apart(
            ["".join(batch) for batch in batched(words, _WORDS_PER_CALL)]
        )
        boundaries = np.flatnonzero(self.is_marked[ids])
        if len(boundaries) != len(words):
            return self._encode_apart(words)
        return ids, (
            np.append(0, boundaries + 1)
            if self.end_mark
            else np.append(boundaries, len(ids))
        )

    def _encode_apart(self, texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        ids, offsets = array("i"), [0]
        for batch in batched(texts, _WORDS_PER_CALL):
            for encoding in self.tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            ):
                ids.fromlist(encoding.ids)
                offsets.append(len(ids))
        return np.array(ids, np.int32), np.array(offsets)


def _byte_lookup_table(members: bytes) -> np.ndarray:
    return np.isin(np.arange(256), list(members))


def broadcast_encoder(
    spark: SparkSession, tokenizer_path: str, end_id: int
) -> Broadcast:
    """Broadcast an encoder, so that only the driver needs the vocabulary file.

    Each Python worker reuses its copy, including the word cache, across tasks.
    """
    path = Path(tokenizer_path)
    if path.stat().st_size > MAX_VOCABULARY_BYTES:
        raise ValueError(f"{path} is too large to be a vocabulary")
    return broadcast_with_class(spark, Encoder(path.read_text("utf-8"), end_id))


def encode_batches(
    batches: Iterator[pa.RecordBatch], encoder: Broadcast
) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Yield (batch, token ids, offsets) for each size-limited slice of a partition."""
    # Disable tokenizer threads because Spark allocates one core to this task.
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    for batch in slice_text_batches(batches):
        yield batch, *encoder.value.encode(batch["text"])
        release_free_memory()
