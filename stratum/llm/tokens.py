"""Token ids of texts by a word-splitting BPE tokenizer file, with a bounded cache of words."""

from __future__ import annotations

import re

import numpy as np
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

# Letters, white space and digits of Latin-1, as the split pattern of the tokenizer sees them.
_LETTER = "a-zA-Z\xaa\xb5\xba\xc0-\xd6\xd8-\xf6\xf8-\xff"
_SPACE = "\t-\r \x85\xa0"
_DIGIT = "0-9\xb2\xb3\xb9\xbc-\xbe"
_SPLIT = re.compile(rf"'s|'t|'re|'ve|'m|'ll|'d|[{_LETTER}]+|[{_DIGIT}]|[^{_SPACE}{_LETTER}{_DIGIT}]+")
_PROBE = "The Café's 42nd \xbd-price SALE, isn't it?! (we'll see) na\xefve--"


class _Words(dict):
    """Word -> its ids as little-endian 32-bit numbers; keeps the first ``room`` words it meets, which holds the frequent ones."""

    def __init__(self, encode, room: int):
        super().__init__()
        self.encode, self.room = encode, room

    def __missing__(self, word: str) -> bytes:
        ids = self.encode(word)
        if len(self) < self.room:
            self[word] = ids
        return ids


class WordTokenizer:
    """Gives the same ids as ``Tokenizer.encode(text, add_special_tokens=False)`` for tokenizers that drop white space.

    White space separates tokens, so each run between blanks is encoded once and kept.
    Latin-1 runs are split and passed to the BPE model directly; all others, and all runs
    of a tokenizer that turns out to split differently, take the whole tokenizer.
    """

    def __init__(self, file: str, room: int = 250_000):
        self._tokenizer = Tokenizer.from_file(file)
        self._model = self._tokenizer.model
        level = ByteLevel(add_prefix_space=False, use_regex=False)
        self._bytes = {code: level.pre_tokenize_str(chr(code))[0][0] for code in range(256)}
        self._pieces = _Words(self._piece, room)
        self._fast = self._latin(_PROBE) == self._whole(_PROBE)
        self._runs = _Words(self._run, room)

    def _whole(self, run: str) -> bytes:
        return np.array(self._tokenizer.encode(run, add_special_tokens=False).ids, dtype="<u4").tobytes()

    def _piece(self, piece: str) -> bytes:
        return b"".join(token.id.to_bytes(4, "little") for token in self._model.tokenize(piece.translate(self._bytes)))

    def _latin(self, run: str) -> bytes:
        return b"".join(map(self._pieces.__getitem__, _SPLIT.findall(run.lower())))

    def _run(self, run: str) -> bytes:
        if self._fast and "<|" not in run:
            try:
                run.encode("latin-1")
                return self._latin(run)
            except UnicodeEncodeError:
                pass
        return self._whole(run)

    def encode(self, text: str) -> bytes:
        """Ids of a text as little-endian unsigned 32-bit numbers."""
        return b"".join(map(self._runs.__getitem__, text.replace("\n", " ").split(" ")))
