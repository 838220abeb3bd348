"""Word hashes and token ids of whole texts, for use inside tasks."""

from __future__ import annotations

import json
import os
import string
import unicodedata
from array import array
from functools import lru_cache

import numpy as np
import regex
import tiktoken
from xxhash import xxh64_intdigest

#: Words that a worker process remembers; it starts afresh beyond that, so its memory stays bounded.
REMEMBERED = 1_000_000
LONGEST_REMEMBERED = 64
SIGNS = string.punctuation.encode()


class _Memo(dict):
    """A dictionary that works out missing entries for words, and forgets them all when it is full."""

    def __init__(self, find):
        super().__init__()
        self.find = find

    def __missing__(self, word: bytes):
        value = self.find(word)
        if len(word) <= LONGEST_REMEMBERED:
            if len(self) >= REMEMBERED:
                self.clear()
            self[word] = value
        return value


def word_hashes(words: list[bytes]) -> np.ndarray:
    """The XXH64 value of each word."""
    return np.fromiter(map(xxh64_intdigest, words), np.uint64, len(words))


class Tokenizer:
    """Token ids of whole texts, as little-endian 32-bit numbers, by a BPE tokenizer that marks word ends.

    The tokenizer file must drop white space, ignore case and mark the last byte of a piece with
    ``</w>``.  A word's ids then don't depend on its neighbours, so each word is encoded once and
    remembered.  Pieces are merged by ``tiktoken`` from the file's own vocabulary, in which a space,
    which no word holds, stands for the mark.  Texts that may name a special token go through the
    tokenizer file as they are.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer as File

        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        model = spec["model"]
        mark, merges = model["end_of_word_suffix"], [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        first = model["vocab"]["".join(merges[0])]
        if mark != "</w>" or any(model["vocab"]["".join(m)] != first + i for i, m in enumerate(merges)):
            raise ValueError(f"{path} is not a BPE vocabulary in merge order with word ends")
        self.file = File.from_file(path)
        self.special = [t["content"].lower().encode() for t in spec["added_tokens"]]
        names = {t["content"] for t in spec["added_tokens"]}
        # The vocabulary writes printable bytes as themselves and the others as characters from U+0100 on.
        plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
        others = [b for b in range(256) if b not in plain]
        byte = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}
        ranks = {bytes(byte[c] for c in t.removesuffix(mark)) + b" " * t.endswith(mark): i
                 for t, i in model["vocab"].items() if t not in names}
        self.bpe = tiktoken.Encoding("words", pat_str="[^ ]+ ", mergeable_ranks=ranks, special_tokens={})
        self.pieces = regex.compile(spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        self.words = _Memo(self._word)

    def _word(self, word: bytes) -> bytes:
        stem = word.rstrip(SIGNS)
        if stem.isalpha() and len(stem) < len(word):
            # Letters and the signs after them are separate pieces.
            return self.words[stem] + self.words[word[len(stem):]]
        text = word.decode()
        if not text.isascii():
            text = "".join(map(str.lower, unicodedata.normalize("NFC", text)))
        marked = "".join(piece + " " for piece in self.pieces.findall(text))
        return array("I", self.bpe.encode_ordinary(marked)).tobytes()

    def ids(self, text: bytes) -> bytes:
        """The ids of a UTF-8 text, four bytes each."""
        lower = text.lower()
        if any(s in lower for s in self.special):
            return array("I", self.file.encode(text.decode(), add_special_tokens=False).ids).tobytes()
        return b"".join(map(self.words.__getitem__, lower.split()))


@lru_cache(maxsize=4)
def tokenizer(path: str) -> Tokenizer:
    """The tokenizer of a file, loaded once per worker process."""
    return Tokenizer(path)
