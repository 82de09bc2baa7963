"""Byte-level BPE encoding by replaying the merges over a corpus, and decoding.

A text is split by the tokenizer's pattern and each match is encoded by
itself.  Matches repeat a lot, so each task encodes the distinct ones of a
batch together.  An index gives the merge rank of the pair at every place;
the merges are replayed in rank order, in all pieces at once, and each merge
only looks at the two neighbours of the place it touches.  Results are
remembered for the task's later batches.

Token ids travel as one binary value, 4 bytes each, little-endian.
"""

from __future__ import annotations

import base64
import heapq
import os
import struct
from collections import defaultdict
from functools import lru_cache

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from vitrina.llm.corpus import read_table

#: The split pattern published with the rank files.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANKS_FILE = "byte_bpe_multi_50k.tiktoken"
#: Encoded pieces that a Python process remembers, and texts whose pieces are encoded together.
_REMEMBERED = 250_000
_TEXTS_AT_ONCE = 500
#: Longer pieces are encoded by ``encode_pieces``, whose work grows with their length and not its square.
_SHORT = 64
_NO_PAIR = np.iinfo(np.int64).max


def encode_pieces(pieces: list[bytes], ranks: dict[bytes, int]) -> list[bytes]:
    """The ids of each piece, packed.  Pieces are encoded together, merge by merge; one that is a token stays whole."""
    whole = [ranks.get(p) for p in pieces]
    text = b"".join([p for p, r in zip(pieces, whole) if r is None])
    token: list[bytes | None] = [text[i:i + 1] for i in range(len(text))]
    ends = np.cumsum([len(p) for p, r in zip(pieces, whole) if r is None], dtype=np.int64).tolist()
    # The live neighbours of each place; 0 and len(text) + 1 stand for none, so places count from 1.
    after, before = list(range(1, len(text) + 2)), list(range(-1, len(text)))
    token = [None, *token, None]
    after.append(0)
    before.append(len(text))
    closed = set(ends)  # places after which a piece ends
    places: defaultdict[int, list[int]] = defaultdict(list)
    get = ranks.get
    for i in range(1, len(text)):
        rank = get(text[i - 1:i + 1])
        if rank is not None and i not in closed:
            places[rank].append(i)
    order = list(places)
    heapq.heapify(order)
    while order:
        rank = heapq.heappop(order)
        todo = sorted(places.pop(rank))
        for k, i in enumerate(todo):
            left = token[i]
            if left is None or i in closed:
                continue
            j = after[i]
            pair = left + token[j]
            if get(pair) != rank:
                continue  # a neighbour has taken part of this pair
            token[i], token[j] = pair, None
            after[i] = beyond = after[j]
            before[beyond] = i
            lower = False
            if j in closed:
                closed.add(i)
            elif (made := get(pair + token[beyond])) is not None:
                if made not in places:
                    heapq.heappush(order, made)
                places[made].append(i)
                lower = made < rank
            h = before[i]
            if h > 0 and h not in closed and (made := get(token[h] + pair)) is not None:
                if made not in places:
                    heapq.heappush(order, made)
                places[made].append(h)
                lower |= made < rank
            if lower and k + 1 < len(todo):  # an earlier merge became possible and goes first
                if rank not in places:
                    heapq.heappush(order, rank)
                places[rank] += todo[k + 1:]
                break
    out, start = [], 0
    live = iter(ends)
    for rank in whole:
        if rank is not None:
            out.append(rank.to_bytes(4, "little"))
        else:
            end = next(live)
            ids = [ranks[t] for t in token[start + 1:end + 1] if t is not None]
            out.append(struct.pack(f"<{len(ids)}I", *ids))
            start = end
    return out


class PairRanks:
    """The merge rank of two neighbouring tokens, for arrays of them."""

    def __init__(self, ranks: dict[bytes, int]):
        halves = (n for t, rank in ranks.items() for i in range(1, len(t)) if t[:i] in ranks and t[i:] in ranks
                  for n in (ranks[t[:i]] << 32 | ranks[t[i:]], rank))
        pairs = np.fromiter(halves, np.int64).reshape(-1, 2)
        pairs = np.concatenate([pairs[np.argsort(pairs[:, 0])], [[_NO_PAIR, _NO_PAIR]]])
        self.pairs, self.merged = pairs.T.copy()
        self.of_byte = np.array([ranks[bytes([i])] for i in range(256)], np.int64)

    def find(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        wanted = left << 32 | right
        at = np.searchsorted(self.pairs, wanted)
        return np.where(self.pairs[at] == wanted, self.merged[at], _NO_PAIR)

    def encode(self, pieces: list[bytes]) -> list[bytes]:
        """The ids of each piece, packed.  Each round applies the next merge of every piece: its lowest rank, leftmost first."""
        piece = np.repeat(np.arange(len(pieces)), np.fromiter(map(len, pieces), np.int64, len(pieces)))
        token = self.of_byte[np.frombuffer(b"".join(pieces), np.uint8)]
        rank = np.full(len(token), _NO_PAIR)
        self._look_up(rank, token, piece, np.arange(len(token)))
        done = []
        while len(token):
            starts = np.flatnonzero(np.diff(piece, prepend=-1))
            lowest = np.repeat(np.minimum.reduceat(rank, starts), np.diff(starts, append=len(piece)))
            live = lowest != _NO_PAIR
            done.append((piece[~live], token[~live]))
            piece, token, rank, lowest = piece[live], token[live], rank[live], lowest[live]
            place = np.flatnonzero(rank == lowest)
            place = place[np.diff(piece[place], prepend=-1) != 0]
            token[place] = rank[place]
            left = np.ones(len(token), bool)
            left[place + 1] = False
            piece, token, rank = piece[left], token[left], rank[left]
            place -= np.arange(len(place))
            self._look_up(rank, token, piece, np.concatenate([place, place[place > 0] - 1]))
        piece, token = (np.concatenate(part) for part in zip(*done)) if done else (piece, token)
        packed = token[np.argsort(piece, kind="stable")].astype("<u4").tobytes()
        ends = np.cumsum(np.bincount(piece, minlength=len(pieces)) * 4).tolist()
        return [packed[a:b] for a, b in zip([0, *ends], ends)]

    def _look_up(self, rank: np.ndarray, token: np.ndarray, piece: np.ndarray, place: np.ndarray) -> None:
        """Set the rank of the pairs that begin at ``place``."""
        rank[place] = _NO_PAIR
        place = place[place + 1 < len(token)]
        place = place[piece[place] == piece[place + 1]]
        rank[place] = self.find(token[place], token[place + 1])


class _Codec:
    """One rank file in one Python process, with what has been encoded there."""

    def __init__(self, data: bytes, split: str):
        self.ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, data.splitlines())}
        self.by_id = {i: b for b, i in self.ranks.items()}
        self.find = regex.compile(split).findall
        self.pair_ranks = PairRanks(self.ranks)
        self.known: dict[str, bytes] = {}
        self.known_before: dict[str, bytes] = {}

    def _learn(self, new: list[str]) -> None:
        """Add pieces to the known ones: from the generation before, or encoded."""
        unknown = []
        for piece in new:
            if (found := self.known_before.get(piece)) is not None:
                self.known[piece] = found
            else:
                unknown.append(piece)
        short, long = [], []
        for piece in unknown:
            data = piece.encode("utf-8", "replace")
            if (whole := self.ranks.get(data)) is not None:
                self.known[piece] = whole.to_bytes(4, "little")
            else:
                (short if len(data) <= _SHORT else long).append((piece, data))
        for some, encode in ((short, self.pair_ranks.encode), (long, lambda data: encode_pieces(data, self.ranks))):
            if some:
                pieces, data = zip(*some)
                self.known.update(zip(pieces, encode(list(data))))

    def encode(self, texts: list[str | None]) -> list[bytes]:
        out = []
        for at in range(0, len(texts), _TEXTS_AT_ONCE):
            if len(self.known) > _REMEMBERED:  # pieces still in use return from the generation before
                self.known_before, self.known = self.known, {}
            split = [self.find(t or "") for t in texts[at:at + _TEXTS_AT_ONCE]]
            self._learn(list(set().union(*split) - self.known.keys()))
            out += [b"".join(map(self.known.__getitem__, pieces)) for pieces in split]
        return out

    def decode(self, packed: bytes) -> bytes:
        return b"".join(map(self.by_id.__getitem__, np.frombuffer(packed, "<u4").tolist()))


@lru_cache(maxsize=2)
def codec(data: bytes, split: str = SPLIT) -> _Codec:
    return _Codec(data, split)


class ByteBpe:
    """The column functions of one rank file; only the file's bytes (under 1 MB) go to the tasks."""

    def __init__(self, ranks_path: str, split: str = SPLIT):
        with open(ranks_path, "rb") as f:
            self.data = f.read()
        self.split = split

    def encode(self, text: Column) -> Column:
        """Packed ids of a text; a null text has none."""
        data, split = self.data, self.split

        @pandas_udf("binary")
        def encoded(texts: pd.Series) -> pd.Series:
            return pd.Series(codec(data, split).encode(texts.to_list()), dtype=object)

        return encoded(text)

    def decode(self, ids: Column) -> Column:
        """The bytes that packed ids stand for; null stays null."""
        data, split = self.data, self.split

        @pandas_udf("binary")
        def decoded(packed: pd.Series) -> pd.Series:
            decode = codec(data, split).decode
            return pd.Series([None if p is None else decode(p) for p in packed], dtype=object)

        return decoded(ids)


def encode_documents(docs: DataFrame, ranks_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, n_tokens, ids, decoded) for every row: the packed ids and the bytes they decode to."""
    bpe = ByteBpe(ranks_path)
    ids = docs.select(F.col(id_col).alias("doc_id"), bpe.encode(F.col(text_col)).alias("ids"))
    return ids.select("doc_id", (F.octet_length("ids") / 4).cast("bigint").alias("n_tokens"), "ids",
                      bpe.decode(F.col("ids")).alias("decoded"))


def default_ranks_path() -> str:
    """The multilingual rank file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE)


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts of every document, with digests of its ids and of the bytes they decode to."""
    out = encode_documents(read_table(spark, data_dir, "documents"), default_ranks_path())
    return out.select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"),
                      F.sha2("decoded", 256).alias("decoded_sha256"))
