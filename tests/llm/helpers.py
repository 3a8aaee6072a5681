"""Rows that the tests of the text operators share. All texts are made up for the tests."""

from __future__ import annotations

import os
import random

ODD_TEXTS = [
    None, "", " ", "\n\t ", "one", "two words", "It's  don't\r\n\r\n  x", "a b   c", "Café d́ é",
    "ΑΣ İ\x1c! \x1f z", "  lead and trail  ", "x<|endoftext|> y", " <|startoftext|>  z", "12 345,678 !? ...", "漢字 ありがとう",
    "\x00 \x07", "aaaaaaaaaaaaaaaaaaaaaaaaa hahahahahahaha", "🙂🙂 🙃",
]


def tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def prose(seed: int, n: int, words: int = 400) -> str:
    """``n`` words drawn from a made-up vocabulary."""
    draw = random.Random(seed)
    vocabulary = ["".join(random.Random(i).choices("abcdefghilmnoprstu", k=3 + i % 7)) for i in range(words)]
    return " ".join(draw.choice(vocabulary) for _ in range(n))


def documents(spark, texts):
    """A table of documents with ids from 0, and further columns whose names clash with those of results."""
    rows = [(i, t, "x", -1, "y") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, id string, n_tokens int, part string")
