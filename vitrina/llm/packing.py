"""Packing documents into training sequences of a fixed number of tokens.

Only lengths decide how well sequences fill, and there are no more lengths
than a sequence has tokens.  So the plan is made on the number of pieces of
each length, a table of that bounded size, whatever the corpus:

1. Each document is encoded, ended and, if too long for one sequence, cut.
   A piece is numbered among those of its length in its partition.
2. ``plan_sequences`` opens a sequence with the longest piece left and looks
   up which single length, pair or triple of lengths fills the gap exactly.
   As many copies of that sequence as the counts allow are taken at once.
   Where nothing fills a gap exactly, the longest piece that fits goes in and
   the smaller gap is looked up again.
3. Each piece finds its place from its length and its number among all
   pieces of that length, so pieces are never gathered by length.

A null text is empty and gives one piece that holds the end token alone.
Repeated rows are packed as often as they stand; columns other than the id
and the text are not read.
"""

from __future__ import annotations

import base64
import os
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf

from vitrina.llm.byte_bpe import SPLIT
from vitrina.llm.corpus import kept, read_table

RANKS_FILE = "byte_bpe_50k.tiktoken"
#: Text that stands for a token of its own, as in the vocabulary's own settings.
SPECIAL = {"<|endoftext|>": 50256}
CAPACITY = 1024
END_ID = 2
#: Tokens handed back to Spark together.
_TOKENS_AT_ONCE = 2_000_000


@lru_cache(maxsize=1)
def encoding(ranks: bytes) -> tiktoken.Encoding:
    by_bytes = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
    return tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=by_bytes, special_tokens=SPECIAL)


def piece_starts(n_tokens: int, capacity: int) -> range | list[int]:
    """Where the pieces of a document start; the first takes what full pieces leave over."""
    left = n_tokens % capacity
    return range(0, n_tokens, capacity) if not left else [0, *range(left, n_tokens, capacity)]


def document_pieces(docs: DataFrame, ranks_path: str, capacity: int = CAPACITY, end_id: int = END_ID,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, piece, start, length, ids, part, nth): ids packed as 4-byte little-endian numbers.

    ``nth`` counts the pieces of one length within the partition ``part``.
    """
    with open(ranks_path, "rb") as f:
        ranks = f.read()

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoding(ranks).encode
        part = TaskContext.get().partitionId()
        seen = [0] * (capacity + 1)

        def batch(keys, rows):
            row, piece, start, length, ids, nth = zip(*rows)
            return pa.RecordBatch.from_arrays(
                [keys.take(pa.array(row, pa.int64())), pa.array(piece, pa.int32()), pa.array(start, pa.int64()),
                 pa.array(length, pa.int64()), pa.array(ids, pa.binary()), pa.array([part] * len(row), pa.int32()),
                 pa.array(nth, pa.int64())],
                names=["doc_id", "piece", "start", "length", "ids", "part", "nth"])

        for b in batches:
            keys, rows, tokens = b.column(0), [], 0
            for i, text in enumerate(b.column(1)):
                ids = np.array([*encode(text.as_py() or "", allowed_special="all"), end_id], "<u4")
                starts = piece_starts(len(ids), capacity)
                for k, (start, stop) in enumerate(zip(starts, [*starts[1:], len(ids)])):
                    rows.append((i, k, start, stop - start, ids[start:stop].tobytes(), seen[stop - start]))
                    seen[stop - start] += 1
                tokens += len(ids)
                if tokens > _TOKENS_AT_ONCE:
                    yield batch(keys, rows)
                    rows, tokens = [], 0
            if rows:
                yield batch(keys, rows)

    schema = T.StructType([T.StructField("doc_id", docs.schema[id_col].dataType), T.StructField("piece", T.IntegerType()),
                           T.StructField("start", T.LongType()), T.StructField("length", T.LongType()),
                           T.StructField("ids", T.BinaryType()), T.StructField("part", T.IntegerType()),
                           T.StructField("nth", T.LongType())])
    return docs.select(F.col(id_col), F.col(text_col)).mapInArrow(pieces, schema)


class _Lengths:
    """How many pieces of each length are left, and which sums two of them can make."""

    def __init__(self, counts: np.ndarray):
        self.left = counts.astype(np.int64)
        self._pairs: tuple[bytes, np.ndarray] | None = None

    def pair_sums(self) -> np.ndarray:
        there = self.left > 0
        key = there.tobytes()
        if self._pairs is None or self._pairs[0] != key:
            self._pairs = key, np.convolve(there.astype(np.float32), there.astype(np.float32)) > 0.5
        return self._pairs[1]

    def pair(self, total: int, free: np.ndarray) -> list[int] | None:
        """Two lengths that make ``total``, the longer as long as possible."""
        longer = np.arange(total - 1, (total - 1) // 2, -1)
        fits = (free[longer] > 0) & (free[total - longer] > 0)
        if total % 2 == 0 and len(fits) and free[total // 2] < 2:
            fits[-1] = False
        return [int(longer[fits.argmax()]), int(total - longer[fits.argmax()])] if fits.any() else None

    def filling(self, gap: int, free: np.ndarray) -> list[int] | None:
        """One, two or three lengths that fill ``gap`` exactly; ``free`` counts what the sequence has not used."""
        if free[gap] > 0:
            return [gap]
        if found := self.pair(gap, free):
            return found
        longest = np.arange(gap - 2, (gap - 1) // 3, -1)
        for first in longest[(free[longest] > 0) & self.pair_sums()[gap - longest]].tolist():
            free[first] -= 1
            found = self.pair(gap - first, free)
            free[first] += 1
            if found:
                return [first, *found]
        return None


def plan_sequences(counts: np.ndarray) -> list[tuple[int, list[int]]]:
    """(copies, lengths) of the sequences that hold ``counts[n]`` pieces of each length n.

    Each entry uses up at least one length but for a remainder smaller than
    what one sequence takes of it, so the plan stays short.
    """
    lengths = _Lengths(counts)
    left, capacity, plan = lengths.left, len(counts) - 1, []
    longest = capacity
    while longest:
        if not left[longest]:
            longest -= 1
            continue
        made, gap = [longest], capacity - longest
        free = left.copy()
        free[longest] -= 1
        while gap:
            more = lengths.filling(gap, free)
            if more is None:
                fits = np.flatnonzero(free[1:gap + 1])
                if not len(fits):
                    break
                more = [int(fits[-1]) + 1]
            made += more
            gap -= sum(more)
            np.subtract.at(free, more, 1)
        made.sort(reverse=True)
        uses = Counter(made)
        copies = min(int(left[n]) // k for n, k in uses.items())
        for n, k in uses.items():
            left[n] -= copies * k
        plan.append((copies, made))
    return plan


def _places(plan: list[tuple[int, list[int]]], capacity: int) -> np.ndarray:
    """Rows (length, first, uses, sequence, offset): from its ``first`` piece on, a length takes these places."""
    rows, used, sequence = [], [0] * (capacity + 1), 0
    for copies, made in plan:
        offset = 0
        for n, k in Counter(made).items():
            rows.append((n, used[n], k, sequence, offset))
            used[n] += copies * k
            offset += n * k
        sequence += copies
    return np.array(sorted(rows), np.int64).reshape(-1, 5)


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """``pieces`` with a sequence_id and an offset in place of ``part`` and ``nth``.

    ``pieces`` is a stored table with columns length (1 to ``capacity``),
    part and nth as ``document_pieces`` gives them, and any others.
    """
    per_part = kept(pieces.groupBy("part", "length").count())
    counts = np.zeros(capacity + 1, np.int64)
    for r in per_part.groupBy("length").agg(F.sum("count").alias("n")).collect():  # at most one row a length
        counts[r["length"]] = r["n"]
    length, first, uses, sequence, offset = _places(plan_sequences(counts), capacity).T.copy()

    @pandas_udf("sequence_id long, offset long")
    def place(lengths: pd.Series, ranks: pd.Series) -> pd.DataFrame:
        n, rank = lengths.to_numpy(), ranks.to_numpy()
        at = np.searchsorted(length * 2 ** 48 + first, n * 2 ** 48 + rank, "right") - 1
        copy, turn = np.divmod(rank - first[at], uses[at])
        return pd.DataFrame({"sequence_id": sequence[at] + copy, "offset": offset[at] + turn * n})

    earlier = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = per_part.select("part", "length", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("_before"))
    others = [c for c in pieces.columns if c not in ("part", "nth")]
    placed = pieces.join(before, ["part", "length"]).select(*others, place("length", F.col("_before") + F.col("nth")).alias("_at"))
    return placed.select(*others, "_at.*")


def pack_documents(docs: DataFrame, ranks_path: str, capacity: int = CAPACITY, end_id: int = END_ID) -> DataFrame:
    """(doc_id, piece, start, length, ids, sequence_id, offset) of every piece of every document."""
    return pack(kept(document_pieces(docs, ranks_path, capacity, end_id)), capacity)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every piece of every document stands among the packed sequences, with a checksum of its ids."""
    out = pack_documents(read_table(spark, data_dir, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE))
    return out.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset")
