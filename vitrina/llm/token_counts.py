"""Token counts under a unigram vocabulary, without making the tokens.

The best segmentation of a text has the highest sum of piece scores.  An
Aho-Corasick automaton lists the vocabulary pieces that end at each
character; a table over the characters carries the best score so far and
the number of pieces that reach it, and nothing else.

Ties follow the usual unigram tokenizers: among equal scores the piece that
starts first stays.  A character that no piece covers alone may stand as
unknown, 10 below the lowest score, and counts as its UTF-8 bytes when the
vocabulary has byte pieces, else as one piece for a run of unknowns.

Pieces hold the word mark only at their start, so words are counted one by
one, and each task remembers the counts of words it has seen.
"""

from __future__ import annotations

import os
import re
from functools import lru_cache

import ahocorasick
import pandas as pd
import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from vitrina.llm.corpus import read_table

MODEL_FILE = "piece_bpe_32k.model"
_MARK = "▁"
_WORD = re.compile(f"{_MARK}*[^{_MARK}]+|{_MARK}+")
_REMEMBERED = 1_000_000


class UnigramCounter:
    """Counts for one vocabulary file; its scores are taken as they are."""

    def __init__(self, model: bytes):
        self.normaliser = sentencepiece.SentencePieceProcessor(model_proto=model)
        sp = self.normaliser
        self.automaton = ahocorasick.Automaton()
        ids = range(sp.get_piece_size())
        self.bytes_for_unknown = any(sp.is_byte(i) for i in ids)
        self.whole_texts = False
        lowest = 0.0
        for i in ids:
            if sp.is_unknown(i) or sp.is_control(i) or sp.is_byte(i) or sp.is_unused(i):
                continue
            piece, score = sp.id_to_piece(i), sp.get_score(i)
            self.automaton.add_word(piece, (len(piece), score))
            self.whole_texts |= _MARK in piece.lstrip(_MARK)
            lowest = min(lowest, score)
        self.automaton.make_automaton()
        self.unknown_score = lowest - 10
        self.known: dict[str, int] = {}

    def count_pieces(self, text: str) -> int:
        """The number of pieces of the best segmentation of normalised text."""
        n = len(text)
        best, count, single = [0.0] + [float("-inf")] * n, [0] * (n + 1), 0
        for end, (length, score) in self.automaton.iter(text):  # ends ascend; at each, the longest piece comes first
            start = end + 1 - length
            single += length == 1
            if best[start] + score > best[end + 1]:
                best[end + 1] = best[start] + score
                count[end + 1] = count[start] + 1
        return count[n] if single == n else self._count_with_unknowns(text)

    def _count_with_unknowns(self, text: str) -> int:
        """The same for text in which some character is no piece of its own."""
        n = len(text)
        ending: list[list[tuple[int, float]]] = [[] for _ in range(n + 1)]
        for end, match in self.automaton.iter(text):
            ending[end + 1].append(match)
        best, count, unknown = [0.0] + [float("-inf")] * n, [0] * (n + 1), [False] * (n + 1)
        for end in range(1, n + 1):
            for length, score in ending[end]:
                if best[end - length] + score > best[end]:
                    best[end], count[end] = best[end - length] + score, count[end - length] + 1
            if all(length > 1 for length, _ in ending[end]) and best[end - 1] + self.unknown_score > best[end]:
                best[end], unknown[end] = best[end - 1] + self.unknown_score, True
                size = len(text[end - 1].encode("utf-8", "replace")) if self.bytes_for_unknown else int(not unknown[end - 1])
                count[end] = count[end - 1] + size
        return count[n]

    def count(self, text: str | None) -> int:
        ready = self.normaliser.normalize(text or "")
        if self.whole_texts:
            return self.count_pieces(ready)
        if len(self.known) > _REMEMBERED:
            self.known.clear()
        total = 0
        for word in _WORD.findall(ready):
            n = self.known.get(word)
            if n is None:
                n = self.known[word] = self.count_pieces(word)
            total += n
        return total


@lru_cache(maxsize=2)
def counter(model: bytes) -> UnigramCounter:
    """One counter for each vocabulary and Python process."""
    return UnigramCounter(model)


def count_tokens(text: Column, model_path: str) -> Column:
    """The number of tokens of a text; 0 for null and empty texts."""
    with open(model_path, "rb") as f:
        model = f.read()

    @pandas_udf("bigint")
    def counted(texts: pd.Series) -> pd.Series:
        count = counter(model).count
        return pd.Series([count(t) for t in texts], dtype="int64")

    return counted(text)


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The token count of every document, for budgets and sequence packing."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE)
    return read_table(spark, data_dir, "documents").select("doc_id", count_tokens(F.col("text"), path).alias("n_tokens"))
