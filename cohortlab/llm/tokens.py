"""Encoding texts with a public tokenizer inside Spark tasks."""

from __future__ import annotations

import functools
import json
import os
import re
from collections.abc import Callable

import numpy as np
import regex
from tokenizers import Tokenizer

WORD_BPE = "word_bpe_49k.json"

# Distinct chunks, and distinct words, that a worker remembers for sure; it holds up to twice as many, some 250 MB in all.
REMEMBERED = 300_000
LONGEST_REMEMBERED = 48
# Control characters that Python splits at, though they aren't Unicode white space.
SEPARATORS = "\x1c\x1d\x1e\x1f"


def tokenizer_path(name: str = WORD_BPE) -> str:
    """The path of a tokenizer file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


class Remembered(dict):
    """A bounded dictionary that makes what it is asked for and doesn't hold.

    When it is full, what it holds becomes the former part, and what is asked
    for again moves back from there. So frequent keys stay and rare ones go.
    """

    def __init__(self, make: Callable[[str], bytes]):
        super().__init__()
        self.make = make
        self.former: dict[str, bytes] = {}

    def __missing__(self, key: str) -> bytes:
        value = self.former.get(key)
        if value is None:
            value = self.make(key)
        if len(key) <= LONGEST_REMEMBERED:
            if len(self) >= REMEMBERED:
                self.former = dict(self)
                self.clear()
            self[key] = value
        return value


class Encoder:
    """Token ids of whole texts as little-endian unsigned 32-bit bytes, without added special tokens.

    Some tokenizers match words by a pattern and drop the white space between
    them. What stands between white space is then encoded independently of the
    rest of the text, so each distinct chunk is taken through the tokenizer's
    own normaliser, word pattern and model once and its ids are remembered.
    Texts of other tokenizers, and texts that hold a special token's string,
    are encoded whole.
    """

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.specials = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.pattern = self._word_pattern(path)
        self.model, self.normalizer, self.pre_tokenizer = self.tokenizer.model, self.tokenizer.normalizer, self.tokenizer.pre_tokenizer
        # Plain letters and signs need no call of a normaliser that only lower-cases them.
        self.lowers = self.pattern is not None and all(self.normalizer.normalize_str(chr(c)) == chr(c).lower() for c in range(33, 127))
        # Nor do western European letters, which are bytes of their own to the model, one by one.
        letters = [c for c in map(chr, range(128, 256)) if c.isalpha() and self.lowers and self.normalizer.normalize_str(c) == c.lower()]
        self.western = {ord(c): self.pre_tokenizer.pre_tokenize_str(c)[0][0] for c in letters}
        self.beyond = re.compile("[^!-~" + "".join(letters) + "]")
        self.chunks, self.words = Remembered(self._chunk), Remembered(self._word)

    @staticmethod
    def _word_pattern(path: str) -> regex.Pattern | None:
        with open(path, encoding="utf-8") as fh:
            steps = (json.load(fh)["pre_tokenizer"] or {}).get("pretokenizers", [])
        if [s["type"] for s in steps] != ["Split", "ByteLevel"]:
            return None
        split, level = steps
        drops_space = split["invert"] and split["behavior"] == "Removed" and not level["add_prefix_space"]
        # The tokenizer's \s is Unicode white space; Python's also takes four control characters.
        return regex.compile(split["pattern"]["Regex"].replace(r"\s", r"\p{White_Space}")) if drops_space else None

    def encode(self, text: str | None) -> bytes:
        if not text:
            return b""
        if self.pattern is None or any(s in text for s in self.specials):
            return self.encode_whole(text)
        chunks = text.split(" ") if any(c in text for c in SEPARATORS) else text.split()
        return b"".join(map(self.chunks.__getitem__, chunks))

    def encode_whole(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, dtype="<u4").tobytes()

    def _chunk(self, chunk: str) -> bytes:
        plain = chunk.lower() if self.lowers and (chunk.isascii() or not self.beyond.search(chunk)) else self.normalizer.normalize_str(chunk)
        if plain.isalpha():  # a single word to the pattern
            return self.words[plain]
        return b"".join(map(self.words.__getitem__, self.pattern.findall(plain)))

    def _word(self, word: str) -> bytes:
        if word.isascii() and word.isprintable():
            level = word
        elif self.western and not self.beyond.search(word):
            level = word.translate(self.western)
        else:
            level = self.pre_tokenizer.pre_tokenize_str(word)[0][0]
        return b"".join([t.id.to_bytes(4, "little") for t in self.model.tokenize(level)])


@functools.lru_cache(maxsize=2)
def encoder(path: str) -> Encoder:
    """One encoder for each worker process, kept between its tasks."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return Encoder(path)
