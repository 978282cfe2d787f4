"""Byte-level BPE vocabularies of ``tokenizers`` JSON files, as fast encoders for tasks.

The JSON text travels to the tasks with the job, since executors need not see
the file's folder.
"""

from __future__ import annotations

import json
import os
from functools import lru_cache

import numpy as np
import tiktoken
from tokenizers import Tokenizer

#: How byte-level BPE splits a text before merging.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


def read_vocabulary(path: str | None = None) -> str:
    """The text of a vocabulary file; by default ``byte_bpe_50k.json`` in ``$TOKENIZER_DIR``."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        return file.read()


class Encoder:
    """Gives the ids of texts, strings of special tokens inside them included."""

    def __init__(self, vocabulary: str):
        self.encoding = _fast_encoding(vocabulary)
        self._vocabulary = vocabulary
        self._library: Tokenizer | None = None

    def ids(self, text: str) -> np.ndarray:
        """The ids as unsigned 32-bit numbers.

        The fast encoder gives up on about a million white-space characters in a
        row; such a text is left to the ``tokenizers`` library.
        """
        try:
            return self.encoding.encode_to_numpy(text, allowed_special="all")
        except ValueError:
            self._library = self._library or Tokenizer.from_str(self._vocabulary)
            return np.array(self._library.encode(text, add_special_tokens=False).ids, np.uint32)

    def count(self, text: str) -> int:
        """The number of ids; for short texts faster than ``ids``."""
        try:
            return len(self.encoding.encode(text, allowed_special="all"))
        except ValueError:
            return len(self.ids(text))


@lru_cache(maxsize=2)
def encoder(vocabulary: str) -> Encoder:
    """The encoder of a vocabulary; call it once per task, since finding it compares the whole vocabulary."""
    return Encoder(vocabulary)


def _fast_encoding(vocabulary: str) -> tiktoken.Encoding:
    """An encoding with exactly the ids of the vocabulary; other kinds of vocabulary are refused."""
    spec = json.loads(vocabulary)
    model, split = spec["model"], spec["pre_tokenizer"] or {}
    plain = not spec["normalizer"] and not model.get("ignore_merges") and not model.get("dropout")
    if not plain or split.get("type") != "ByteLevel" or split.get("add_prefix_space") or not split.get("use_regex", True):
        raise ValueError("only plain byte-level BPE vocabularies can be used")
    special = {token["content"]: token["id"] for token in spec["added_tokens"]}
    bytes_of = _byte_alphabet()
    ranks = {
        bytes(bytes_of[c] for c in piece): token for piece, token in model["vocab"].items() if piece not in special
    }
    merged = [ranks[bytes(bytes_of[c] for c in "".join(m if isinstance(m, list) else m.split(" ")))] for m in model["merges"]]
    if merged != sorted(merged):
        raise ValueError("the ids do not follow the order of the merges")
    return tiktoken.Encoding("vocabulary", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)


def _byte_alphabet() -> dict[str, int]:
    """The printable character that stands for each byte in a byte-level vocabulary."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}
