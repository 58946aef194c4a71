"""Packing documents into fixed-length training sequences, related ones together.

Each document's hashed token counts are projected to three dimensions and
placed on a Hilbert curve.  Documents are range-sorted along the curve and cut
into sequences in that order, so a sequence mostly holds related texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lendscore.llm.byte_pair_encoding import WORDS, BytePairEncoder
from lendscore.llm.storage import store

#: Buckets of the hashed token counts, dimensions of the curve, bits of each.
BUCKETS = 4096
DIMENSIONS = 3
BITS = 16
SEED = 5
PIECES = ("id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary")


@lru_cache(maxsize=2)
def fast_encoder(path: str) -> tiktoken.Encoding:
    """The vocabulary in the tiktoken library, which is quicker on whole texts.

    It takes a token's id for the rank of its merge, so ids must follow the
    merges, as they do in byte-level vocabularies.
    """
    tables = BytePairEncoder(path)      # not kept: only the library's own tables stay in memory
    if (np.diff(tables.made) <= 0).any():
        raise ValueError(f"token ids of {path} don't follow the order of its merges")
    ranks = {t: i for i, t in enumerate(tables.tokens) if t}
    return tiktoken.Encoding("packing", pat_str=WORDS.pattern, mergeable_ranks=ranks, special_tokens=tables.special)


@lru_cache(maxsize=1)
def projection() -> np.ndarray:
    """Random directions, one row per bucket of the hashed counts."""
    return np.random.default_rng(SEED).normal(size=(BUCKETS, DIMENSIONS))


def curve_point(ids: np.ndarray) -> np.ndarray:
    """Grid position of a document: its unit vector of hashed counts, projected."""
    counts = np.sqrt(np.bincount(ids % BUCKETS, minlength=BUCKETS))
    flat = counts @ projection() / max(np.sqrt(len(ids)), 1)
    share = 0.5 + np.arctan(flat) / np.pi            # from the line to 0..1
    return np.minimum((share * (1 << BITS)).astype(np.int64), (1 << BITS) - 1)


def hilbert_keys(points: np.ndarray, bits: int = BITS) -> np.ndarray:
    """Position of each grid point (a row) along the Hilbert curve.

    Walks from the coarsest bit to the finest, undoing the curve's reflections
    and exchanges of axes, and Gray-decodes what remains.
    """
    x = points.astype(np.int64).T.copy()
    for bit in range(bits - 1, 0, -1):
        low = (1 << bit) - 1
        for axis in range(len(x)):
            high = (x[axis] >> bit) & 1 == 1
            swap = np.where(high, 0, (x[0] ^ x[axis]) & low)
            x[0] = np.where(high, x[0] ^ low, x[0] ^ swap)
            x[axis] ^= swap
    for axis in range(1, len(x)):
        x[axis] ^= x[axis - 1]
    flip = np.zeros_like(x[0])
    for bit in range(bits - 1, 0, -1):
        flip ^= np.where((x[-1] >> bit) & 1 == 1, (1 << bit) - 1, 0)
    x ^= flip
    key = np.zeros_like(x[0])
    for bit in range(bits - 1, -1, -1):
        for axis in range(len(x)):
            key = (key << 1) | ((x[axis] >> bit) & 1)
    return key


def _tokens_udf(path: str, end_id: int, width: str):
    kind = T.StructType([T.StructField("key", T.LongType()), T.StructField("ids", T.BinaryType())])

    @F.pandas_udf(kind)
    def tokens(texts: pd.Series) -> pd.DataFrame:
        encoder = fast_encoder(path)
        ids = [np.array(encoder.encode(t or "", allowed_special="all") + [end_id], width) for t in texts]
        points = np.array([curve_point(i) for i in ids]).reshape(-1, DIMENSIONS)
        return pd.DataFrame({"key": hilbert_keys(points), "ids": [i.tobytes() for i in ids]})
    return tokens


def id_type(path: str) -> str:
    """The smallest unsigned integer that holds every id of the vocabulary."""
    return "<u2" if BytePairEncoder(path).size <= 1 << 16 else "<u4"


def lay_out(lengths: np.ndarray, total: int, size: int) -> list[tuple[int, int, int, int, int]]:
    """(document, start, length, sequence, offset) of pieces for documents in order.

    ``total`` is the number of tokens.  All sequences are full but for the
    rest, which fills sequences whose lengths are falling powers of two, so
    that none needs padding.
    """
    rest = total % size
    tail = [1 << b for b in range(rest.bit_length() - 1, -1, -1) if rest >> b & 1]
    room = np.array([size] * (total // size) + tail, np.int64)
    opens = np.concatenate([[0], np.cumsum(room)])            # where each sequence begins
    begins = np.concatenate([[0], np.cumsum(lengths)])        # where each document begins
    cuts = np.union1d(opens, begins)[:-1]
    ends = np.append(cuts[1:], total)
    doc, seq = np.searchsorted(begins, cuts, "right") - 1, np.searchsorted(opens, cuts, "right") - 1
    return list(zip(doc.tolist(), (cuts - begins[doc]).tolist(), (ends - cuts).tolist(), seq.tolist(),
                    (cuts - opens[seq]).tolist()))


def pack_documents(docs: DataFrame, path: str, end_id: int, size: int = 2048, id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """(id, start, length, doc_tokens, sequence_id, offset, ids): the pieces of all training sequences.

    Every document is encoded and followed by ``end_id``.  Each of its tokens
    lies in exactly one piece; ``ids`` holds the piece's tokens as unsigned
    32-bit integers.  Sequences have ``size`` tokens, except at the end of a
    sorted range, where the rest fills shorter sequences of a power of two.

    Null and empty texts are the end token alone.  Rows may repeat an id or
    have none: each row is packed.  Other columns are ignored, and an empty
    table gives no pieces.
    """
    width = id_type(path)
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    coded = docs.select("id", _tokens_udf(path, end_id, width)("text").alias("t")).select("id", "t.*")
    coded = store(docs.sparkSession, coded, "token-ids")

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from pyspark import TaskContext
        base = TaskContext.get().partitionId() << 40          # sequences of a range stay together
        carry: list[tuple[object, int, int, np.ndarray]] = []   # id, start, tokens of its document, rest

        def flush(last: bool) -> pd.DataFrame:
            nonlocal base, carry
            lengths = np.array([len(c[3]) for c in carry], np.int64)
            total = int(lengths.sum())
            use = total if last else total - total % size
            rows, kept = [], np.cumsum(lengths) - use            # tokens beyond the last full sequence
            inside = np.clip(lengths - np.maximum(kept, 0), 0, None)
            for d, start, length, seq, offset in lay_out(inside[inside > 0], use, size) if use else ():
                i, before, whole, ids = carry[d]
                rows.append((i, before + start, length, whole, base + seq, offset,
                             ids[start:start + length].astype("<u4").tobytes()))
            base += use // size
            carry = [(i, b + int(n), w, ids[int(n):]) for (i, b, w, ids), n in zip(carry, inside) if n < len(ids)]
            return pd.DataFrame(rows, columns=["id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"])

        for batch in batches:
            for i, ids in zip(batch["id"].astype(object), batch["ids"]):
                ids = np.frombuffer(ids, width)
                carry.append((None if pd.isna(i) else i, 0, len(ids), ids))
            yield flush(last=False)
        yield flush(last=True)

    # Copies share a key; the id spreads them over ranges.
    ordered = coded.repartitionByRange("key", "id").sortWithinPartitions("key", "id").select("id", "ids")
    return ordered.mapInPandas(pack, PIECES).withColumnRenamed("id", id_col)
