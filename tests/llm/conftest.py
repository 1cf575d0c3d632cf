import pytest

from kinscope.llm import blocks


@pytest.fixture(params=[blocks.FAN_OUT_BITS, 1], ids=["direct", "relayed"])
def tiny_blocks(request, monkeypatch):
    """Force a small corpus into many blocks and several buckets, with direct or multi-hop routing."""
    monkeypatch.setattr(blocks, "FAN_OUT_BITS", request.param)
    monkeypatch.setattr(blocks, "BLOCK_BYTES", 4_000)
    monkeypatch.setattr(blocks, "BLOCKS_PER_TASK", 4_000)
    monkeypatch.setattr(blocks, "BUCKET_KEYS", 40_000)
