"""Lossless text tokenization with a pretrained byte-level BPE vocabulary."""

from __future__ import annotations

import base64
import os
import re
from array import array
from pathlib import Path

import numpy as np
import tiktoken

DEFAULT_VOCABULARY = "byte_bpe_50k.tiktoken"
END_OF_TEXT = "<|endoftext|>"
# Pre-tokenization pattern. BPE merges apply only within each match.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
WORD_CACHE_SIZE = 1 << 18
MAX_CACHED_WORD_LENGTH = 32
# A pre-token never has whitespace after a non-whitespace character, so splitting there preserves the token ids.
_WORD = re.compile(r"\s*+\S++(?:[^\S \t-\r]\s*+\S*+)*+|\s++")
# BPE merging takes superlinear time and stack space in the segment length, so very long ones are encoded in chunks.
_MAX_SEGMENT_LENGTH = 1 << 14


def load_tokenizer(path: str | None = None) -> tiktoken.Encoding:
    """Load a BPE ranks file, by default from `TOKENIZER_DIR`. The end-of-text token gets the next unused id."""
    vocab_path = (
        Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
    )
    ranks = {
        base64.b64decode(token): int(rank)
        for token, rank in map(bytes.split, vocab_path.read_bytes().splitlines())
    }
    special_tokens = {END_OF_TEXT: max(ranks.values()) + 1}
    return tiktoken.Encoding(
        vocab_path.stem,
        pat_str=SPLIT_PATTERN,
        mergeable_ranks=ranks,
        special_tokens=special_tokens,
    )


def unsigned_type(n_values: int) -> np.dtype:
    """Return the little-endian dtype for values below `n_values`: uint16 if they fit, otherwise uint32."""
    return np.dtype("<u2" if n_values <= 1 << 16 else "<u4")


class WordEncoder(dict[str, bytes]):
    """Word-by-word encoder with a bounded cache, since most words in a text have been seen before."""

    def __init__(self, tokenizer: tiktoken.Encoding):
        super().__init__()
        self._encode = tokenizer.encode_ordinary
        self._end = array("I", [tokenizer.eot_token]).tobytes()

    def encode(self, text: str) -> np.ndarray:
        """Return the token ids followed by the end-of-text id. A literal `END_OF_TEXT` is encoded as plain text."""
        return np.frombuffer(
            b"".join(map(self.__getitem__, _WORD.findall(text))) + self._end, np.uintc
        )

    def __missing__(self, word: str) -> bytes:
        if len(word) > _MAX_SEGMENT_LENGTH:
            return b"".join(
                self[word[start : start + _MAX_SEGMENT_LENGTH]]
                for start in range(0, len(word), _MAX_SEGMENT_LENGTH)
            )
        token_ids = array("I", self._encode(word)).tobytes()
        if len(self) < WORD_CACHE_SIZE and len(word) <= MAX_CACHED_WORD_LENGTH:
            self[word] = token_ids
        return token_ids
