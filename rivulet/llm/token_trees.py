"""Token counts that follow edits without encoding the whole text again.

A text is cut into pre-tokens, whose tokens never depend on one another.  Runs
of pre-tokens are the leaves of a segment tree with two sums per node,
characters and tokens.  An edit finds its leaves by walking down the character
sums, encodes the pre-tokens from just before the edit until the old cuts are
met again, and updates the sums above them.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Sequence
from functools import lru_cache

import numpy as np
import pandas as pd
import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# How byte-level vocabularies of this kind cut text into pre-tokens.
PRE_TOKEN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
LEAF_PIECES = 64
_CACHE = 500_000


class TokenCounter:
    """Counts the tokens of pre-tokens under one vocabulary (a file of base64 tokens and ranks)."""

    def __init__(self, path: str) -> None:
        with open(path, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.encoding = tiktoken.Encoding("own", pat_str=PRE_TOKEN, mergeable_ranks=ranks, special_tokens={})
        self.pieces = regex.compile(PRE_TOKEN)
        self.known: dict[str, int] = {}

    def count(self, piece: str) -> int:
        n = self.known.get(piece)
        if n is None:
            if len(self.known) >= _CACHE:
                self.known.clear()
            n = self.known[piece] = len(self.encoding.encode_ordinary(piece))
        return n


@lru_cache(maxsize=2)
def counter(path: str) -> TokenCounter:
    return TokenCounter(path)


class TokenTree:
    """Character and token sums over the leaves of one text; node 1 is the root, node i has children 2i and 2i + 1."""

    def __init__(self, chars: Sequence[int], tokens: Sequence[int]) -> None:
        self.width = 1 << max(0, (len(chars) - 1).bit_length())
        self.leaves = len(chars)
        self.chars, self.tokens = (np.zeros(2 * self.width, dtype=np.int64) for _ in range(2))
        self.chars[self.width:self.width + len(chars)] = chars
        self.tokens[self.width:self.width + len(tokens)] = tokens
        start = self.width
        while start > 1:  # one level after the other
            for sums in (self.chars, self.tokens):
                sums[start // 2:start] = sums[start:2 * start].reshape(-1, 2).sum(axis=1)
            start //= 2

    @classmethod
    def of(cls, text: str, count: TokenCounter) -> TokenTree:
        return cls(*_leaves(count.pieces.findall(text), count))

    @property
    def total(self) -> int:
        return int(self.tokens[1])

    def find(self, at: int) -> tuple[int, int]:
        """The leaf that holds character ``at``, and where it starts; the last leaf for the text's end."""
        node, start = 1, 0
        at = min(at, max(int(self.chars[1]) - 1, 0))
        while node < self.width:
            node *= 2
            if at - start >= self.chars[node]:
                start += int(self.chars[node])
                node += 1
        return node - self.width, start

    def edited(self, text: str, start: int, end: int, new: str, count: TokenCounter) -> tuple[str, TokenTree, int]:
        """Replace text[start:end] by ``new``: the new text, its tree, and how many characters were encoded."""
        first, at = self.find(max(start - 1, 0))
        if first:  # the piece before the edit may grow, and one before it may have looked ahead
            first -= 1
            at -= int(self.chars[self.width + first])
        result = text[:start] + new + text[end:]
        shift = len(result) - len(text)
        last, last_at = self.find(end)
        old_end = last_at + int(self.chars[self.width + last])
        pieces, reached = [], at
        for match in count.pieces.finditer(result, at):
            while reached - shift > old_end and last + 1 < self.leaves:
                last += 1
                old_end += int(self.chars[self.width + last])
            if reached - shift == old_end and old_end > end:
                break
            pieces.append(match.group())
            reached = match.end()
        else:
            last = self.leaves - 1
        chars, tokens = _leaves(pieces, count)
        if len(chars) == last - first + 1:
            self._set(first, chars, tokens)
            return result, self, reached - at
        leaf = slice(self.width, self.width + self.leaves)
        merged = [np.concatenate([old[leaf][:first], fresh, old[leaf][last + 1:]]) for old, fresh in
                  ((self.chars, chars), (self.tokens, tokens))]
        return result, TokenTree(*merged), reached - at

    def _set(self, first: int, chars: Sequence[int], tokens: Sequence[int]) -> None:
        for i, (c, t) in enumerate(zip(chars, tokens, strict=True), self.width + first):
            more_chars, more_tokens = c - self.chars[i], t - self.tokens[i]
            while i:
                self.chars[i] += more_chars
                self.tokens[i] += more_tokens
                i //= 2


def _leaves(pieces: list[str], count: TokenCounter) -> tuple[list[int], list[int]]:
    chars = np.fromiter(map(len, pieces), np.int64, len(pieces))
    tokens = np.fromiter(map(count.count, pieces), np.int64, len(pieces))
    cuts = np.arange(0, len(pieces), LEAF_PIECES)
    return (list(np.add.reduceat(chars, cuts)), list(np.add.reduceat(tokens, cuts))) if len(pieces) else ([], [])


def vocabulary(folder: str | None = None, name: str = "byte_bpe_50k.tiktoken") -> str:
    """The path of a vocabulary file; the folder defaults to TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def count_edited(docs: DataFrame, path: str) -> DataFrame:
    """Token counts of every document before and after its edits.

    ``docs`` has ``doc_id``, ``text`` and ``edits``, an array of structs
    ``start``, ``end`` and ``new`` that apply one after the other.  Returns
    ``doc_id``, ``n_tokens``, ``n_edited_tokens`` and ``n_encoded``, the
    characters encoded for the edits.  Null texts count as empty, null edits as
    none, and places beyond the end as the end.
    """

    @F.pandas_udf("n_tokens long, n_edited_tokens long, n_encoded long")
    def counted(texts: pd.Series, edits: pd.Series) -> pd.DataFrame:
        count, out = counter(path), []
        for text, changes in zip(texts, edits, strict=True):
            text = text if isinstance(text, str) else ""
            tree = TokenTree.of(text, count)
            before, encoded = tree.total, 0
            for change in changes if changes is not None else ():
                start = min(max(change["start"], 0), len(text))
                text, tree, n = tree.edited(text, start, min(max(change["end"], start), len(text)), change["new"] or "", count)
                encoded += n
            out.append((before, tree.total, encoded))
        return pd.DataFrame(out, columns=["n_tokens", "n_edited_tokens", "n_encoded"])

    return docs.select("doc_id", counted("text", "edits").alias("_n")).select("doc_id", "_n.*")
