"""What the quality dictionaries hold."""

from __future__ import annotations

from farebox.llm.quality import BLOCK_BYTES, CompressionScorer


def test_dictionaries_hold_all_parts_of_texts():
    header = b"h" * BLOCK_BYTES
    texts = [header + b"".join(b"%04d-%d " % (i, part) * (BLOCK_BYTES // 7) for part in range(3)) for i in range(600)]
    held = CompressionScorer(texts, texts[:300]).dictionaries[0]
    for part in range(3):
        assert sum(b"%04d-%d " % (i, part) in held for i in range(600)) > 50
    assert held == CompressionScorer(texts, texts).dictionaries[1]
