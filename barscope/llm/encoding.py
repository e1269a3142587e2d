"""Token ids of whole texts, with the ids of repeated words remembered."""

from __future__ import annotations

import functools
import hashlib
import json
import os
from array import array

import tiktoken
from tokenizers import Tokenizer

#: Words that one Python worker remembers at most; then it starts afresh.
REMEMBERED_WORDS = 400_000

#: How byte-level vocabularies split a text before merging bytes.
BYTE_LEVEL_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Path of tokenizer file ``name`` in ``folder``, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def version_digest(path: str) -> bytes:
    """SHA-256 of the tokenizer file: counts stored under another version are never taken."""
    with open(path, "rb") as f:
        return hashlib.sha256(f.read()).digest()


class WordEncoder:
    """Ids of a ``tokenizers`` file, without added special tokens, truncation or padding.

    Neither byte-level nor word-end vocabularies join letters across a single blank, so a
    text without runs of white space is encoded word by word, each with the blank before
    it, and every word's ids are kept for its next occurrence. Other texts are encoded as a whole.
    Texts are taken as given: strings of special tokens in them become those tokens.
    """

    def __init__(self, path: str):
        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.no_padding()
        self._tokenizer.no_truncation()
        self._ids: dict[str, bytes] = {}

    def _encode(self, texts: list[str]) -> list[bytes]:
        found = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [array("I", x.ids).tobytes() for x in found]

    def ids(self, text: str | None) -> bytes:
        """The ids as little-endian unsigned 32-bit numbers; null counts as empty."""
        if not text:
            return b""
        if "  " in text:
            return self._encode([text])[0]
        first, *rest = text.split(" ")
        words = [first, *(" " + w for w in rest)]
        known = self._ids
        if missing := list({w for w in words if w not in known}):
            if len(known) + len(missing) > REMEMBERED_WORDS:
                known.clear()
                missing = list(set(words))
            known.update(zip(missing, self._encode(missing), strict=True))
        return b"".join([known[w] for w in words])


@functools.cache
def encoder(path: str) -> WordEncoder:
    """This Python worker's encoder of the file at ``path``."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return WordEncoder(path)


class ByteLevelEncoder:
    """Ids of a byte-level ``tokenizers`` file, several times faster than by that library.

    The file's vocabulary must be in the order of its merges. Texts are taken as given:
    strings of special tokens in them become those tokens.
    """

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            file = json.load(f)
        # such files write printable bytes as themselves, and the others as the characters from 256 on
        shown = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
        hidden = [b for b in range(256) if b not in shown]
        byte_of = {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}
        special = {t["content"]: t["id"] for t in file["added_tokens"]}
        ranks = {bytes(byte_of[c] for c in word): i for word, i in file["model"]["vocab"].items() if word not in special}
        self._encoding = tiktoken.Encoding(path, pat_str=BYTE_LEVEL_PATTERN, mergeable_ranks=ranks, special_tokens=special)

    def ids(self, text: str | None) -> bytes:
        """The ids as little-endian unsigned 32-bit numbers; null counts as empty."""
        return self._encoding.encode_to_numpy(text or "", allowed_special="all").astype("<u4").tobytes()


@functools.cache
def byte_level_encoder(path: str) -> ByteLevelEncoder:
    """This Python worker's byte-level encoder of the file at ``path``."""
    return ByteLevelEncoder(path)
