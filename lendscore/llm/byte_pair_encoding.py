"""Byte-pair encoding and decoding of whole texts with a public vocabulary.

Replaying merges one by one is slow.  Here the longest known tokens are
proposed from left to right, then all neighbouring tokens are checked at once:
a proposal is the true encoding exactly when no merge could have crossed any
of its borders.  Only words that fail are merged step by step.
"""

from __future__ import annotations

import heapq
import json
import os
import re
from collections.abc import Iterable
from functools import lru_cache
from itertools import chain
from operator import itemgetter

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: How byte-level vocabularies cut text into words before merging.
WORDS = regex.compile(r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")
#: The same for chunks in ASCII, which the plainer pattern cuts faster.
ASCII_WORDS = re.compile(r"""'s|'t|'re|'ve|'m|'ll|'d| ?[A-Za-z]+| ?[0-9]+| ?[^\sA-Za-z0-9]+|\s+(?!\S)|\s+""", re.ASCII)
#: A space before anything but white space always starts a new word.
BREAK = re.compile(r"(?= \S)")
#: White space right after a space, where plain splitting at spaces would be wrong.
WIDE_SPACE = re.compile(r" \s")
#: Distinct chunks remembered per process; the memory is emptied when full.
REMEMBERED = 500_000
#: Words over this many bytes aren't worth a proposal.
LONG = 64
#: Characters encoded together.
BATCH = 4_000_000
NEVER = np.iinfo(np.int64).max


def byte_alphabet() -> dict[str, int]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    plain = [*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


def chunks(text: str) -> list[str]:
    """Cut a text before words, where tokens never reach across."""
    if "\0" in text or WIDE_SPACE.search(text):
        return BREAK.split(text)
    return text.replace(" ", "\0 ").split("\0")


class BytePairEncoder:
    """Encoder and decoder for a byte-level vocabulary file of the tokenizers library."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        model, alphabet = spec["model"], byte_alphabet()
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.size = 1 + max([*model["vocab"].values(), *self.special.values()])
        self.tokens = [b""] * self.size
        for text, i in model["vocab"].items():
            if text not in self.special:
                self.tokens[i] = bytes(alphabet[c] for c in text)
        ids = {t: i for i, t in enumerate(self.tokens) if t}
        merges = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        pairs = np.array([[model["vocab"][a], model["vocab"][b]] for a, b in merges], np.int64).reshape(-1, 2)
        made = np.array([model["vocab"][a + b] for a, b in merges], np.int64)
        self.left, self.right = np.full(self.size, -1), np.full(self.size, -1)
        self.formed = np.full(self.size, -1)      # rank of the merge that forms a token, -1 for bytes
        self.made = made
        self.left[made], self.right[made], self.formed[made] = pairs[:, 0], pairs[:, 1], np.arange(len(made))
        order = np.argsort(pairs @ [self.size, 1])
        self.keys, self.ranks = (pairs @ [self.size, 1])[order], order
        self.merge = {(a, b): (r, m) for r, (a, b, m) in enumerate(zip(*pairs.T.tolist(), made.tolist()))}
        self.byte = [ids[bytes([b])] for b in range(256)]
        self.byte_ranks = self._rank(*np.meshgrid(self.byte, self.byte, indexing="ij"))
        # Tokens that merging their own bytes doesn't give can't be proposed.
        sound = np.ones(self.size, bool)
        sound[made] = self.compatible(pairs[:, 0], pairs[:, 1], within=True)
        for i in made:   # in order of rank, so parts are settled first
            sound[i] &= sound[self.left[i]] and sound[self.right[i]]
        self._build_tree({t: i for t, i in ids.items() if sound[i]})
        self.known: dict[str, bytes] = {"": b""}

    def _build_tree(self, tokens: dict[bytes, int]) -> None:
        """Prefix tree of the tokens as sorted (node, byte) steps."""
        steps: dict[int, int] = {}
        ends = [-1]
        for token, i in tokens.items():
            node = 0
            for b in token:
                node = steps.setdefault(node * 256 + b, len(ends))
                if node == len(ends):
                    ends.append(-1)
            ends[node] = i
        self.steps = np.array(sorted(steps), np.int64)
        self.nodes = np.array([steps[k] for k in self.steps.tolist()], np.int64)
        self.ends = np.array(ends, np.int64)

    def _rank(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Rank of merging each pair of tokens, NEVER if it has no merge."""
        key = a * self.size + b
        i = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        return np.where(self.keys[i] == key, self.ranks[i], NEVER)

    def compatible(self, a: np.ndarray, b: np.ndarray, within: bool = False) -> np.ndarray:
        """Whether merging the joined bytes of each pair of tokens leaves the border between them.

        Goes back through the merges that formed the two tokens, latest first,
        and looks at the pieces that met at the border meanwhile.  Their merge
        crosses the border if its turn comes before either piece grows on; at
        equal rank the leftmost merge goes first.  ``within`` skips the merge
        of the whole tokens.
        """
        good, at = np.ones(len(a), bool), np.arange(len(a))
        ends_a, ends_b = np.full(len(a), NEVER), np.full(len(a), NEVER)
        first = within
        while len(at):
            if not first:
                rank = self._rank(a, b)
                crossed = (rank < ends_a) & (rank <= ends_b) & (rank != NEVER)
                good[at[crossed]] = False
            else:
                crossed = np.zeros(len(a), bool)
            first = False
            fa, fb = self.formed[a], self.formed[b]
            go = ~crossed & ((fa >= 0) | (fb >= 0))
            at, a, b, fa, fb, ends_a, ends_b = (x[go] for x in (at, a, b, fa, fb, ends_a, ends_b))
            back = fa > fb
            ends_a, ends_b = np.where(back, fa, ends_a), np.where(back, ends_b, fb)
            a, b = np.where(back, self.right[a], a), np.where(back, b, self.left[b])
        return good

    def propose(self, text: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Longest known tokens of every word from left to right, all words in step.

        Words are the ranges ``starts`` to ``ends`` of the bytes ``text``.  The
        result has a token's id where it starts and -1 elsewhere.
        """
        out = np.full(len(text), -1)
        start, at, end = starts.copy(), starts.copy(), ends
        node, best, after = np.zeros_like(at), np.zeros_like(at), starts.copy()
        while len(at):
            key = node * 256 + text[np.minimum(at, len(text) - 1)]
            i = np.minimum(np.searchsorted(self.steps, key), len(self.steps) - 1)
            on = (self.steps[i] == key) & (at < end)
            node, at = np.where(on, self.nodes[i], 0), at + 1
            token = self.ends[node]
            best, after = np.where(on & (token >= 0), token, best), np.where(on & (token >= 0), at, after)
            out[start[~on]] = best[~on]
            start, at = np.where(on, start, after), np.where(on, at, after)
            go = on | (start < end)
            if not go.all():
                start, at, end, node, best, after = (x[go] for x in (start, at, end, node, best, after))
        return out

    def merge_together(self, words: np.ndarray) -> np.ndarray:
        """Exact merging of equally long words, a row of bytes each; rows end in -1."""
        part = np.array(self.byte)[words]
        rank = self.byte_ranks[words[:, :-1], words[:, 1:]]
        rank = np.hstack([rank, np.full((len(part), 3), NEVER)])
        part = np.hstack([part, np.full((len(part), 2), -1)])
        rows, column = np.arange(len(part)), np.arange(part.shape[1])
        while len(rows):
            j = rank[rows].argmin(1)                     # lowest rank, leftmost first
            low = rank[rows, j]
            rows, j, low = rows[low < NEVER], j[low < NEVER], low[low < NEVER]
            # Close the gap behind the merged pair, then rank its new neighbours.
            source = np.minimum(column + (column > j[:, None]), len(column) - 1)
            part[rows], rank[rows] = part[rows[:, None], source], rank[rows[:, None], source]
            part[rows, j] = self.made[low]
            for k in (j - 1, j):
                r, k = rows[k >= 0], k[k >= 0]
                a, b = part[r, k], part[r, k + 1]
                rank[r, k] = np.where(b >= 0, self._rank(a, b), NEVER)
        return part

    def merge_exactly(self, word: bytes) -> list[int]:
        """Merge the pair of lowest rank, leftmost first, until none is left."""
        part: list[int | None] = [self.byte[b] for b in word]
        after, before = list(range(1, len(part) + 1)), list(range(-1, len(part) - 1))
        heap = []

        def offer(i: int) -> None:
            j = after[i]
            if j < len(part) and (m := self.merge.get((part[i], part[j]))):
                heapq.heappush(heap, (m[0], i, part[i], part[j], m[1]))

        for i in range(len(part)):
            offer(i)
        while heap:
            _, i, a, b, made = heapq.heappop(heap)
            j = after[i]
            if part[i] != a or j >= len(part) or part[j] != b:
                continue   # one side has changed since
            part[i], part[j], after[i] = made, None, after[j]
            if after[i] < len(part):
                before[after[i]] = i
            offer(i)
            if before[i] >= 0:
                offer(before[i])
        return [p for p in part if p is not None]

    def encode_words(self, words: list[bytes]) -> list[bytes]:
        """Token ids of words, as unsigned 32-bit integers in bytes.

        Proposed, checked, and merged exactly where a check fails.  Very long
        words, which have little chance to pass, are merged at once.
        """
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        ends = np.cumsum(sizes)
        text = np.frombuffer(b"".join(words), np.uint8).astype(np.int64)
        short = np.flatnonzero((sizes <= LONG) & (sizes > 0))
        proposed = self.propose(text, (ends - sizes)[short], ends[short])
        where = np.flatnonzero(proposed >= 0)
        owner, flat = np.searchsorted(ends, where, "right"), proposed[where]
        inner = np.flatnonzero(owner[:-1] == owner[1:])
        good = np.zeros(len(words), bool)
        good[short] = True
        good[owner[inner[~self.compatible(flat[inner], flat[inner + 1])]]] = False
        flat, cuts = flat.astype("<u4").tobytes(), np.searchsorted(owner, np.arange(len(words) + 1)).tolist()
        out = [flat[4 * a:4 * b] for a, b in zip(cuts, cuts[1:])]
        failed = short[~good[short]]
        for size in np.unique(sizes[failed]):
            same = failed[sizes[failed] == size]
            merged = self.merge_together(text[(ends[same] - size)[:, None] + np.arange(size)])
            counts, flat = np.cumsum((merged >= 0).sum(1)).tolist(), merged[merged >= 0].astype("<u4").tobytes()
            for i, a, b in zip(same.tolist(), [0, *counts], counts):
                out[i] = flat[4 * a:4 * b]
        for i in np.flatnonzero(sizes > LONG):
            out[i] = np.array(self.merge_exactly(words[i]), "<u4").tobytes()
        return out

    def _learn(self, chunks: set[str]) -> None:
        words = [(ASCII_WORDS if c.isascii() else WORDS).findall(c) for c in chunks]
        # A word by itself is a chunk of one word, so words are remembered like chunks.
        # In order, neighbours look up the same parts of the vocabulary.
        new = sorted(set(chain.from_iterable(words)).difference(self.known))
        self.known.update(zip(new, self.encode_words([w.encode("utf-8", "replace") for w in new])))
        self.known.update((c, b"".join(map(self.known.__getitem__, ws))) for c, ws in zip(chunks, words) if len(ws) > 1)

    def _plain(self, texts: list[str]) -> list[bytes]:
        cut = list(map(chunks, texts))
        if len(self.known) > REMEMBERED:
            self.known = {"": b""}
        if new := set().union(*cut).difference(self.known):
            self._learn(new)
        return [b"".join(itemgetter(*c)(self.known)) if len(c) > 1 else self.known[c[0]] for c in cut]

    def encode(self, texts: Iterable[str | None]) -> list[np.ndarray]:
        """Ids of each text; null is empty.  Special tokens' strings give their ids."""
        pieces, owner = [], []
        marks = re.compile("(" + "|".join(map(re.escape, self.special)) + ")") if self.special else None
        texts = [t or "" for t in texts]
        for i, t in enumerate(texts):
            cut = marks.split(t) if marks and any(s in t for s in self.special) else [t]
            pieces += cut
            owner += [i] * len(cut)
        out, start, size = [[] for _ in texts], 0, 0
        for end, p in enumerate(pieces, 1):
            size += len(p)
            if size > BATCH or end == len(pieces):
                batch = pieces[start:end]
                coded = self._plain(["" if x in self.special else x for x in batch])
                for i, x, c in zip(owner[start:end], batch, coded):
                    out[i].append(np.array([self.special[x]], "<u4").tobytes() if x in self.special else c)
                start, size = end, 0
        return [np.frombuffer(b"".join(o), "<u4") for o in out]

    def decode(self, ids: Iterable[int]) -> str:
        """The text of token ids; bytes that aren't valid UTF-8 become replacement characters."""
        if not hasattr(self, "pieces"):
            self.pieces = list(self.tokens)
            for text, i in self.special.items():
                self.pieces[i] = text.encode()
        return b"".join(map(self.pieces.__getitem__, ids)).decode("utf-8", "replace")


@lru_cache(maxsize=2)
def load_encoder(path: str) -> BytePairEncoder:
    """One encoder per process and file."""
    return BytePairEncoder(path)


def vocabulary(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def encode_text(text: Column, path: str) -> Column:
    """Token ids of a text column, as ``array<int>``; null and empty texts give none."""
    @F.pandas_udf(T.ArrayType(T.IntegerType()))
    def encode(texts: pd.Series) -> pd.Series:
        return pd.Series([i.view("<i4") for i in load_encoder(path).encode(texts)], dtype=object)
    # A function taken for deterministic would run again wherever the ids are used.
    return encode.asNondeterministic()(text)


def decode_ids(ids: Column, path: str) -> Column:
    """The text of a column of token ids; null gives an empty text."""
    @F.pandas_udf(T.StringType())
    def decode(rows: pd.Series) -> pd.Series:
        encoder = load_encoder(path)
        return pd.Series([encoder.decode(() if r is None else r.tolist()) for r in rows], dtype=object)
    return decode(ids)
