"""The word tokenizer of the packing operator against the library's own encoding of whole texts."""

import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from curbside.llm import packing


@pytest.fixture(scope="module")
def definition(tokenizer_dir):
    with open(os.path.join(tokenizer_dir, packing.VOCABULARY), encoding="utf-8") as file:
        return file.read()


def _expected(definition, texts):
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.encode_special_tokens = True
    found = tokenizer.encode_batch(texts, add_special_tokens=False)
    return [np.array(x.ids, "<u2").tobytes() for x in found]


def test_every_character_alone_and_inside_a_word(definition):
    characters = [chr(c) for c in range(0x3100)]
    texts = characters + [f"A{c}b'S{c}{c}." for c in characters]
    assert packing.WordTokenizer(definition).encode(texts) == _expected(definition, texts)


def test_random_texts_also_after_forgetting(definition, monkeypatch):
    monkeypatch.setattr(packing, "REMEMBERED_CHARS", 2_000)
    # Made-up texts: contractions, runs of punctuation, marks, special token text and odd white space.
    parts = [*"aBsStTdDmM'’—…!.,;12²½ÀéñßİıŁΣς中😀́­  \n\t\x1c\x85", "  ", "<|endoftext|>", "It's", "WE'LL"]
    draw = random.Random(5)
    texts = ["".join(draw.choices(parts, k=draw.randint(0, 30))) for _ in range(5_000)]
    tokenizer = packing.WordTokenizer(definition)
    found = [ids for at in range(0, len(texts), 100) for ids in tokenizer.encode(texts[at : at + 100])]
    assert found == _expected(definition, texts)
