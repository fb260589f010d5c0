"""Byte-level BPE vocabularies stored in the JSON format of the tokenizers library."""

from __future__ import annotations

import json
from functools import lru_cache

import regex
import tiktoken

#: Split pattern of byte-level BPE vocabularies of this family.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@lru_cache(maxsize=1)
def byte_of_char() -> dict[str, int]:
    """The byte that each printable stand-in character of a vocabulary string means."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(hidden)}


def vocabulary_bytes(tokenizer_json: str) -> dict[bytes, int]:
    """The bytes that each vocabulary string stands for, with its id; without special strings."""
    spec = json.loads(tokenizer_json)
    of_char = byte_of_char()
    special = {t["content"] for t in spec["added_tokens"]}
    return {bytes(of_char[c] for c in token): i for token, i in spec["model"]["vocab"].items() if token not in special}


@lru_cache(maxsize=2)
def load_encoding(tokenizer_json: str) -> tiktoken.Encoding:
    """An encoder for the vocabulary; its merge order is the order of its ids."""
    special = {t["content"]: t["id"] for t in json.loads(tokenizer_json)["added_tokens"]}
    return tiktoken.Encoding("byte_bpe", pat_str=PATTERN, mergeable_ranks=vocabulary_bytes(tokenizer_json), special_tokens=special)


def special_splitter(tokenizer_json: str) -> regex.Pattern | None:
    """Matches the special strings, which each count as one token wherever they stand in a text."""
    strings = [t["content"] for t in json.loads(tokenizer_json)["added_tokens"]]
    return regex.compile("|".join(map(regex.escape, strings))) if strings else None
