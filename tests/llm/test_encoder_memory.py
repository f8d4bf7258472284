"""What an encoder keeps between texts."""

from __future__ import annotations

import os

import pytest

from ratingflow.llm.pieces import SPACE, PieceEncoder


def test_words_of_earlier_texts_do_not_pile_up():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    encoder = PieceEncoder(os.path.join(folder, "piece_bpe_32k.model"))
    for part in range(12):
        encoder.segment("".join(f"{SPACE}w{part}x{k}" for k in range(10_000)))
    assert len(encoder.words) <= 50_000
