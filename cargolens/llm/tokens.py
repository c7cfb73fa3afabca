"""Token ids from public vocabulary files, fast for ordinary text and exact for all."""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator
from functools import cache

import numpy as np
import tiktoken
from tokenizers import Tokenizer

VOCABULARY = "byte_bpe_50k"
_SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s"
_BLOCK = 1 << 16
_ORDINARY = bytes([0x0A, *range(0x20, 0x7F), *range(0xA1, 0x100)])
_NOT_ORDINARY = (b"  ", b" \n", b"\n ", b"\n\n", b"<|")
_BREAK = re.compile(r"(?<=\S) (?=\S)")


def _pieces(text: str) -> Iterator[str]:
    """A long text in pieces cut before single spaces, where a token always starts."""
    start = 0
    while len(text) - start > _BLOCK and (cut := _BREAK.search(text, start + _BLOCK)):
        yield text[start : cut.start()]
        start = cut.start()
    yield text[start:]


def _ordinary(piece: str) -> bool:
    """Whether the fast encoder agrees with the exact one on ``piece``.

    It would split runs of white space differently, does not know special
    tokens, and is only used for Latin-1 letters.
    """
    try:
        raw = piece.encode("latin-1")
    except UnicodeEncodeError:
        return False
    return not raw.translate(None, _ORDINARY) and not any(run in raw for run in _NOT_ORDINARY)


class Encoder:
    """Encodes as the ``.json`` tokenizer in ``folder`` does.

    The ``.tiktoken`` file beside it holds the same vocabulary; its encoder is
    several times faster and takes the pieces on which both agree.
    """

    def __init__(self, folder: str, vocabulary: str = VOCABULARY):
        self._exact = Tokenizer.from_file(os.path.join(folder, f"{vocabulary}.json"))
        with open(os.path.join(folder, f"{vocabulary}.tiktoken"), "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self._fast = tiktoken.Encoding(vocabulary, pat_str=_SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.size = self._exact.get_vocab_size()

    def _encode(self, piece: str) -> list[int]:
        if _ordinary(piece):
            return self._fast.encode_ordinary(piece)
        return self._exact.encode(piece, add_special_tokens=False).ids

    def encode(self, text: str | None) -> np.ndarray:
        """The ids of a whole text; none for NULL or empty text."""
        parts = [np.array(self._encode(piece), dtype=np.uint32) for piece in _pieces(text or "")]
        return parts[0] if len(parts) == 1 else np.concatenate(parts)


@cache
def encoder(folder: str) -> Encoder:
    """One encoder per folder and Python process."""
    return Encoder(folder)
