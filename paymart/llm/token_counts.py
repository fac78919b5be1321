"""Keep token counts current while texts are edited, without encoding them again.

Each text has a segment tree: its leaves are stretches of some hundred characters
that a tokenizer encodes independently, its inner nodes hold sums. An edit encodes
the leaves that it touches, and a neighbour where the edit moved the border between
two pre-tokens; then the sums above are brought up to date.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paymart.llm.tokens import Encoder, encoder, tokenizer_path

#: Characters that a leaf has at least, unless it is the last.
LEAF = 256
#: A place where pre-tokens always part: before a lone space between two visible characters.
_BORDER = re.compile(r"(?<=\S)(?= \S)")
_TREE = "leaf_chars array<int>, leaf_tokens array<int>"

Edit = tuple[int, int, str]


def _parts(text: str) -> list[str]:
    cuts = [0]
    while border := _BORDER.search(text, cuts[-1] + LEAF):
        cuts.append(border.start())
    return [text[a:b] for a, b in zip(cuts, [*cuts[1:], len(text)])]


class TokenTree:
    """Characters and tokens of a text's leaves, with their sums in a heap: node k has children 2k and 2k + 1."""

    def __init__(self, chars: list[int], tokens: list[int]):
        self.n = len(chars)
        self.size = 1 << (self.n - 1).bit_length() if self.n else 1
        pad = [0] * (self.size - self.n)
        self.chars, self.tokens = [0] * self.size + [*chars, *pad], [0] * self.size + [*tokens, *pad]
        for k in range(self.size - 1, 0, -1):
            self._sum(k)

    @classmethod
    def of(cls, text: str, encode: Encoder) -> TokenTree:
        parts = _parts(text)
        return cls([len(p) for p in parts], [len(ids) for ids in encode.encode(parts)])

    @property
    def total(self) -> int:
        return self.tokens[1]

    def leaves(self) -> tuple[list[int], list[int]]:
        return self.chars[self.size : self.size + self.n], self.tokens[self.size : self.size + self.n]

    def _sum(self, k: int) -> None:
        self.chars[k] = self.chars[2 * k] + self.chars[2 * k + 1]
        self.tokens[k] = self.tokens[2 * k] + self.tokens[2 * k + 1]

    def _set(self, leaf: int, chars: int, tokens: int) -> None:
        k = self.size + leaf
        self.chars[k], self.tokens[k] = chars, tokens
        while k > 1:
            k //= 2
            self._sum(k)

    def _leaf_at(self, at: int) -> tuple[int, int]:
        """The leaf that holds character ``at``, or the last one with text, and where it starts."""
        at, start, k = min(at, max(0, self.chars[1] - 1)), 0, 1
        while k < self.size:
            k *= 2
            if at - start >= self.chars[k]:
                start += self.chars[k]
                k += 1
        return k - self.size, start

    def replace(self, text: str, edit: Edit, encode: Encoder) -> tuple[str, int]:
        """Apply one edit; returns the new text and the number of characters encoded for it."""
        start, end, new = edit
        first, left = self._leaf_at(start)
        last, right = self._leaf_at(max(start, end - 1))
        right += self.chars[self.size + last]
        while True:
            region = text[left:start] + new + text[end:right]
            if left and not _BORDER.match(text[left - 1] + region + text[right : right + 2], 1):
                first, left = self._leaf_at(left - 1)
            elif right < len(text) and not _BORDER.match((text[left - 1 : left] + region)[-1:] + text[right : right + 2], 1):
                last, at = self._leaf_at(right)
                right = at + self.chars[self.size + last]
            else:
                break
        for leaf in range(first + 1, last + 1):
            if self.chars[self.size + leaf]:
                self._set(leaf, 0, 0)
        self._set(first, len(region), len(encode.encode([region])[0]))
        return text[:left] + region + text[right:], len(region)


def count_tokens(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Add to doc_id and text: n_tokens and the tree's leaves (leaf_chars, leaf_tokens).

    A null text counts as empty, with no tokens; repeated rows are counted each;
    an empty table gives no rows.
    """
    path = tokenizer_path(tokenizer)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = [t or "" for t in batch["text"]]
            trees = [TokenTree.of(t, encoder(path)) for t in texts]
            leaves = [t.leaves() for t in trees]
            yield pd.DataFrame({
                "doc_id": batch["doc_id"], "text": texts, "n_tokens": [t.total for t in trees],
                "leaf_chars": [x[0] for x in leaves], "leaf_tokens": [x[1] for x in leaves],
            })

    rows = docs.select(F.col("doc_id").cast("string"), "text")
    counted = rows.mapInPandas(count, f"doc_id string, text string, n_tokens long, {_TREE}")
    return counted.withColumn("doc_id", F.col("doc_id").cast("long"))


def recount(counted: DataFrame, editor: Callable[[str], list[Edit]], tokenizer: str | None = None) -> DataFrame:
    """Edit the texts of ``count_tokens``'s result and update their counts from their trees.

    ``editor`` names a text's replacements as (start, end, new text), in order
    and without overlap. Returns the same columns for the edited texts, and
    n_tokens_before, n_edits and n_chars_encoded.
    """
    path = tokenizer_path(tokenizer)

    def update(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc_id, text, before, chars, tokens in zip(*(batch[c] for c in ("doc_id", "text", "n_tokens", "leaf_chars", "leaf_tokens"))):
                tree, encoded, edits = TokenTree(list(chars), list(tokens)), 0, editor(text)
                for edit in reversed(edits):  # places before an edit stay as they are
                    text, n = tree.replace(text, edit, encoder(path))
                    encoded += n
                rows.append((doc_id, text, tree.total, *tree.leaves(), before, len(edits), encoded))
            yield pd.DataFrame(rows, columns=["doc_id", "text", "n_tokens", "leaf_chars", "leaf_tokens", "n_tokens_before", "n_edits", "n_chars_encoded"])

    rows = counted.select(F.col("doc_id").cast("string"), "text", "n_tokens", "leaf_chars", "leaf_tokens")
    updated = rows.mapInPandas(update, f"doc_id string, text string, n_tokens long, {_TREE}, n_tokens_before long, n_edits long, n_chars_encoded long")
    return updated.withColumn("doc_id", F.col("doc_id").cast("long"))
