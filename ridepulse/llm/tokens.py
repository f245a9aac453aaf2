"""Token ids of whole texts, by a byte-level BPE vocabulary file of the ``tokenizers`` library.

``tiktoken`` computes the ids: it gives the same ones several times faster.
"""

from __future__ import annotations

import json

import numpy as np
import tiktoken

SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
"""How these vocabularies cut a text before merging bytes."""


def byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in a byte-level vocabulary file: itself if printable, else the next from U+0100."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(0x100 + k): b for k, b in enumerate(others)}


def load(path: str) -> tiktoken.Encoding:
    """The vocabulary of a byte-level ``tokenizers`` file."""
    with open(path, encoding="utf-8") as file:
        parts = json.load(file)
    letters, added = byte_letters(), {x["content"]: x["id"] for x in parts["added_tokens"]}
    ranks = {bytes(letters[c] for c in token): rank for token, rank in parts["model"]["vocab"].items() if token not in added}
    return tiktoken.Encoding("bytes", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=added)


def ids(encoding: tiktoken.Encoding, text: str) -> np.ndarray:
    """The ids of a whole text; the names of special tokens give their ids, as in ``tokenizers``."""
    return encoding.encode_to_numpy(text, allowed_special="all")
