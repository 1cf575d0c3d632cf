import random
from collections import Counter
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest

from kinscope.llm import blocks
from kinscope.llm.arrays import unpack_binary
from kinscope.llm.blocks import Tally


def make_blocks(count):
    """Generate fingerprints and non-unique document ids per block, with one fingerprint in all blocks."""
    rng = random.Random(1)
    pool = [rng.getrandbits(64) for _ in range(1500)]
    return {
        block: (
            [pool[0], *rng.choices(pool, k=30)],
            sorted(rng.choices(range(4), k=31)),
        )
        for block in range(count)
    }


@pytest.mark.parametrize(
    ("hops", "exact"), [((3,), False), ((3,), True), ((1, 3), False), ((1, 2, 3), True)]
)
def test_counts_match_brute_force_for_each_route(spark, hops, exact):
    corpus = make_blocks(60)
    tally = Tally(hops, exact)
    messages = [
        tally.messages(
            pa.table({"block": [n]}),
            np.uint64(fingerprints),
            np.int64(doc_ids) if exact else None,
        )
        for n, (fingerprints, doc_ids) in corpus.items()
    ]
    responses = tally.answers(
        spark.createDataFrame(pa.concat_tables(messages).combine_chunks())
    )
    responses = responses.toArrow()
    totals, offsets = unpack_binary(responses["totals"], np.float32)
    target_blocks = np.repeat(responses["block"].to_numpy(), np.diff(offsets))
    actual = zip(
        target_blocks,
        tally.repeated_keys(responses),
        totals,
        unpack_binary(responses["leads"], bool)[0],
    )

    occurrences = [
        (key, doc_id, block)
        for block, (fingerprints, doc_ids) in corpus.items()
        for key, doc_id in zip(tally.keys(np.uint64(fingerprints)), doc_ids)
    ]
    counts = Counter(key for key, _, _ in occurrences)
    first_block = {key: block for key, _, block in sorted(occurrences, reverse=True)}
    expected = {
        (block, key, counts[key], exact and first_block[key] == block)
        for key, _, block in occurrences
        if counts[key] > 1
    }
    assert sorted(actual) == sorted(expected)
    assert sum(responses["found"].to_pylist()) == sum(
        n for n in counts.values() if n > 1
    )


@pytest.mark.parametrize(
    ("words", "legs"), [(0, 1), (6 * 10**9, 1), (2 * 10**13, 2), (10**15, 3)]
)
def test_fan_out_and_bucket_size_stay_within_limits(words, legs):
    hops = Tally.sized_for(words).hops
    assert len(hops) == legs
    assert all(
        0 < next_bits - prev_bits <= blocks.FAN_OUT_BITS
        for prev_bits, next_bits in pairwise((0, *hops))
    )
    assert words / 2 ** hops[-1] <= blocks.BUCKET_KEYS
