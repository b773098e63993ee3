"""Encoders remember words: frequent ones are encoded once, and the ids stay those of the libraries. All texts are made up for the tests."""

import os
import random

from moodweave.llm import piece_encoding, token_files

SPACES = [" ", " ", " ", "  ", "\n", " \n", "\n ", "\t", " ", "　 ", "\r\n", "\x1c", ".\n\n"]


def _file(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _texts(count):
    pick = random.Random(5)
    words = ["the", "The", "Ünder", "x1", "...", "<|endoftext|>", "日本語", "🙂", "don't", "Ġa", "a" * 40]
    return ["".join(pick.choice(words) + pick.choice(SPACES) for _ in range(pick.randrange(12))) for _ in range(count)]


def test_token_ids_equal_the_library_around_any_white_space():
    tokenizer, texts = token_files.TextTokenizer(_file("byte_bpe_50k.json")), _texts(3000)
    found = [ids for at in range(0, len(texts), 100) for ids in tokenizer.encode(texts[at:at + 100])]
    for text, ids in zip(texts, found):
        whole = tokenizer.tokenizer.encode(text, add_special_tokens=False).ids
        assert ids == b"".join(i.to_bytes(4, "little") for i in whole), repr(text)


def test_words_with_line_breaks_are_encoded_together():
    class Counting:
        def __init__(self, tokenizer):
            self.tokenizer, self.calls = tokenizer, 0

        def __getattr__(self, name):
            self.calls += name.startswith("encode")
            return getattr(self.tokenizer, name)

    tokenizer = token_files.TextTokenizer(_file("byte_bpe_50k.json"))
    tokenizer.tokenizer = Counting(tokenizer.tokenizer)
    tokenizer.encode([" ".join(f"end{i}.\nNext" for i in range(400))])
    assert tokenizer.tokenizer.calls <= 3


def test_rare_words_do_not_drive_out_frequent_ones(monkeypatch):
    monkeypatch.setattr(piece_encoding, "MEMO_UNITS", 50)
    codec, searched = piece_encoding.PieceCodec(_file("piece_bpe_32k.model")), []
    search = codec.search
    monkeypatch.setattr(codec, "search", lambda text: searched.append(text) or search(text))
    for i in range(200):
        codec.encode(f"often rare{i} often")
    assert searched.count(" often") == 1 and len(searched) == 201
