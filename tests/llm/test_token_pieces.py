"""Texts encoded piece by piece against the tokenizer's own encoding of whole texts."""

from __future__ import annotations

import os
import random

import pytest
from tokenizers import Tokenizer

from pacetrail.llm.token_files import PieceCache


@pytest.mark.parametrize("limit", [0, 50, 100_000])
def test_pieces_give_the_ids_of_the_whole(limit):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    rng = random.Random(6)
    parts = ["word", "Été", "日本語", "don't", "'s", "12345", "3.14", "!?", "...", " ", "  ", "\n", "\n\n", " \n ", "\t", "\r\n", "\xa0", "　", "é",
             "<|endoftext|>", "😀", "\x00", "a_b-c", "'", "''re"]
    texts = ["", " ", *("".join(rng.choice(parts) + rng.choice(["", " ", " "]) for _ in range(rng.randrange(200))) for _ in range(400))]
    cache = PieceCache(tokenizer, limit)
    for at in range(0, len(texts), 40):
        want = [own.ids for own in tokenizer.encode_batch(texts[at : at + 40], add_special_tokens=False)]
        assert [list(memoryview(own).cast("I")) for own in cache.encode(texts[at : at + 40])] == want


def test_long_texts_are_not_remembered():
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    cache = PieceCache(tokenizer, 100_000)
    texts = ["one\ttwo words " * 50, "x" * 5000, "日本語" * 500, "a ÷ b×c Жук,\n\n(d) 'll\x1c \n e"]
    assert [list(memoryview(own).cast("I")) for own in cache.encode(texts)] == [tokenizer.encode(t, add_special_tokens=False).ids for t in texts]
    assert max(map(len, cache)) < 100
