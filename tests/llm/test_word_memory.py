"""The tokenizer's memory of words stays small and changes no ids; the words are made up for the test."""

import os

import pytest

from lexora.llm.tokens import WordEncoder


def test_usual_words_stay_when_too_many_are_remembered(monkeypatch):
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    assert WordEncoder.MOST <= 300_000  # about 100 MB in each worker
    monkeypatch.setattr(WordEncoder, "MOST", 50)
    monkeypatch.setattr(WordEncoder, "FIRST", 10)
    with open(os.path.join(folder, "word_bpe_49k.json"), encoding="utf-8") as file:
        small = WordEncoder(file.read())
    texts = ["the river and the stone", *(f"the river w{k} x{k}. Y{k}" for k in range(60))]
    for text in texts:
        ids = small.tokenizer.encode(text, add_special_tokens=False).ids
        assert small.encode(text) == b"".join(i.to_bytes(4, "little") for i in ids)
        assert {"the", "river"} <= small.known.keys() and len(small.known) <= 60
