"""Byte-level BPE ids of whole texts, word by word, equal to those of the tokenizers library."""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Callable, Iterable

import numpy as np
import tiktoken
from tokenizers import Tokenizer

FILE = "byte_bpe_50k.json"
#: Words a worker remembers before it starts afresh; bounds memory, not results.
REMEMBERED = 800_000
#: Where a space is neither the first nor the last of its white space, words can't be told apart by spaces alone.
ENTANGLED = re.compile(r"\s \s|\s \Z")
#: How byte-level BPE splits text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Libraries may differ on what newer characters are; below this one (the end of Latin) they don't.
LATIN_END = "\u0250"


def tokenizer_path(folder: str | None) -> str:
    """``folder`` or else the one that TOKENIZER_DIR names where this runs."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], FILE)


class ByteEncoder:
    """Ids of a text as little-endian unsigned 32-bit integers.

    The tokenizer never joins a character other than white space with a space after it, so
    the ids of a text are those of its words, each with the space before it.  Texts with
    special tokens or with entangled white space go to the library whole.  ``known`` may
    give the ids of many words at once (None where it has none).  Other words are merged by
    the same vocabulary in tiktoken, which is several times faster on single words, or by
    the library where they leave the Latin script.
    """

    def __init__(self, folder: str | None = None, known: Callable[[list[str]], Iterable[bytes | None]] | None = None):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.library = Tokenizer.from_file(tokenizer_path(folder))
        self.library.no_truncation()
        self.library.no_padding()
        added = self.library.get_added_tokens_decoder()
        self.special = re.compile("|".join(re.escape(t.content) for t in added.values()) or r"\Z.")
        ranks = {token: i for i, token in enumerate(token_bytes(folder, self.library)) if i not in added}
        self.merge = tiktoken.Encoding("words", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={}).encode_ordinary
        self.known = known
        self.words: dict[str, bytes] = {}

    def _merged(self, texts: list[str]) -> list[bytes]:
        return [np.array(x.ids, "<u4").tobytes() for x in self.library.encode_batch_fast(texts, add_special_tokens=False)]

    def _learn(self, words: list[str]) -> None:
        if len(self.words) + len(words) > REMEMBERED:
            self.words.clear()
        if self.known:
            found = dict(zip(words, self.known(words)))
            self.words.update((w, ids) for w, ids in found.items() if ids is not None)
            words = [w for w in words if found[w] is None]
        self.words.update((w, self.spaced(w)) for w in words)

    def spaced(self, word: str) -> bytes:
        """Ids of a word after a space."""
        if word.isascii() or max(word) < LATIN_END:
            return array("I", self.merge(f" {word}")).tobytes()
        return self._merged([f" {word}"])[0]

    def encode(self, text: str | None) -> bytes:
        if not text:
            return b""
        if ENTANGLED.search(text) or self.special.search(text):
            return self._merged([text])[0]
        first, *rest = text.split(" ")
        new = set(rest).difference(self.words)
        if new:
            self._learn(list(new))
            if not self.words.keys() >= set(rest):
                self._learn(list(set(rest)))
        return (self._merged([first])[0] if first else b"") + b"".join(map(self.words.__getitem__, rest))


def token_bytes(folder: str | None = None, library: Tokenizer | None = None) -> list[bytes]:
    """The bytes that each id stands for; ``library`` spares reading the file again.

    Vocabulary entries spell a byte by its own character where that is printable, the other
    bytes by the characters from 256 on, in order.
    """
    library = library or Tokenizer.from_file(tokenizer_path(folder))
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in set(printable)]
    byte = {chr(b): b for b in printable} | {chr(256 + n): b for n, b in enumerate(others)}
    table = [b""] * library.get_vocab_size(with_added_tokens=True)
    for token, i in library.get_vocab(with_added_tokens=False).items():
        table[i] = bytes(byte[c] for c in token) if all(c in byte for c in token) else token.encode()
    for i, token in library.get_added_tokens_decoder().items():
        table[i] = token.content.encode()
    return table
