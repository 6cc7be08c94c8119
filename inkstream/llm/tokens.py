"""Byte-level subword tokens from public vocabulary files."""

from __future__ import annotations

import base64
import re

import numpy as np
import tiktoken

#: How the byte-level vocabularies split a text before merging bytes.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: The vocabularies' one special token.
END_OF_TEXT = "<|endoftext|>"
#: A run of white space too long for the pattern's engine, up to the character that goes to the next token.
LONG_SPACE = re.compile(r"([ \t\r\n]{65536,}(?=\s)|[ \t\r\n]{65536,}$)")


def encoder(path: str) -> tiktoken.Encoding:
    """The vocabulary in the rank file ``path``; the id after its last one stands for ``END_OF_TEXT``.

    It is loaded once in each Python process. As this module's code travels with
    every task, what is loaded is kept with the installed library.
    """
    loaded = tiktoken.__dict__.setdefault("loaded_rank_files", {})
    if path not in loaded:
        with open(path, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        loaded[path] = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={END_OF_TEXT: len(ranks)})
    return loaded[path]


def encode(vocabulary: tiktoken.Encoding, text: str | None, special: bool = False) -> list[int]:
    """Ids of a whole text; none for a null one. With ``special``, each ``END_OF_TEXT`` in it is one id."""
    if not text:
        return []
    if special and END_OF_TEXT in text:
        pieces = text.split(END_OF_TEXT)
        end = vocabulary.encode_single_token(END_OF_TEXT)
        return [i for n, piece in enumerate(pieces) for i in ([end] if n else []) + encode(vocabulary, piece)]
    if len(text) < 65536 or len(parts := LONG_SPACE.split(text)) == 1:
        return vocabulary.encode_ordinary(text)
    found = [vocabulary._encode_single_piece(part) if n % 2 else vocabulary.encode_ordinary(part) for n, part in enumerate(parts)]
    return [i for ids in found for i in ids]


def token_bytes(path: str) -> list[bytes]:
    vocabulary = encoder(path)
    return [vocabulary.decode_single_token_bytes(i) for i in range(vocabulary.n_vocab)]
