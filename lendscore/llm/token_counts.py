"""Token counts of whole texts, without keeping the tokens.

Texts reach the tokenizer in batches of equal size in characters, and texts
longer than a batch are cut before words, where no token reaches across.  A
batch is encoded once per distinct piece, and only lengths are returned.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lendscore.llm.byte_pair_encoding import chunks

#: Characters encoded together.
BATCH = 2_000_000
#: Distinct pieces whose counts a process remembers; emptied when full.
REMEMBERED = 1_000_000


class TokenCounter:
    """Counts tokens with a vocabulary file of ``tokenizers`` (.json) or ``sentencepiece`` (.model).

    Counts include no begin, end or padding tokens.  Strings of special tokens
    inside a text are treated as the library does by default.
    """

    def __init__(self, path: str):
        self.known: dict[str, int] = {"": 0}
        if path.endswith(".model"):
            import sentencepiece
            model = sentencepiece.SentencePieceProcessor(model_file=path)
            self.lengths = lambda texts: [len(i) for i in model.encode(texts, num_threads=1)]
            self.cut = lambda text: [text]   # its pieces depend on what stands before them
        else:
            import tokenizers
            model = tokenizers.Tokenizer.from_file(path)
            model.no_truncation()
            model.no_padding()
            self.lengths = lambda texts: list(map(len, model.encode_batch_fast(texts, add_special_tokens=False)))
            # A special token may hold a space; then only whole texts are safe.
            spaced = any(" " in t.content for t in model.get_added_tokens_decoder().values())
            self.cut = (lambda text: [text]) if spaced else chunks

    def count(self, pieces: list[list[str]]) -> list[int]:
        """Tokens in each list of pieces."""
        if len(self.known) > REMEMBERED:
            self.known = {"": 0}
        if new := list(set().union(*pieces) - self.known.keys()):
            self.known.update(zip(new, self.lengths(new)))
        return [sum(map(self.known.__getitem__, p)) for p in pieces]


@lru_cache(maxsize=2)
def load_counter(path: str) -> TokenCounter:
    """One counter per process and file."""
    return TokenCounter(path)


def balanced(pieces: Iterator[tuple[int, list[str]]], limit: int) -> Iterator[list[tuple[int, list[str]]]]:
    """Group (row, pieces) into batches of about ``limit`` characters, cutting long rows between pieces."""
    batch, size = [], 0
    for row, parts in pieces:
        start = 0
        for end, part in enumerate(parts, 1):
            size += len(part)
            if size >= limit:
                yield [*batch, (row, parts[start:end])]
                batch, size, start = [], 0, end
        if start < len(parts):
            batch.append((row, parts[start:]))
    if batch:
        yield batch


def count_tokens(text: Column, path: str) -> Column:
    """Number of tokens of a text column; null and empty texts have none."""
    @F.pandas_udf(T.LongType())
    def count(texts: pd.Series) -> pd.Series:
        counter, out = load_counter(path), [0] * len(texts)
        for batch in balanced(((i, counter.cut(t or "")) for i, t in enumerate(texts)), BATCH):
            for (row, _), n in zip(batch, counter.count([parts for _, parts in batch])):
                out[row] += n
        return pd.Series(out, dtype="int64")
    return count(text)
