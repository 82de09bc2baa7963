"""A hierarchical Pitman-Yor language model, trained by Gibbs sampling, and text scores under it.

Each restaurant serves its dishes (words) in proportion to their customers,
less a discount for each table, and what the discounts free goes to its
parent's distribution.  There is one restaurant for each preceding word.
They share one parent, whose own parent chooses evenly among the words of the
training texts and one unknown word.

Every customer who opens a table is also a customer of the parent.  Seats are
drawn again in each Gibbs sweep, given the parent's predictions, and the
numbers of tables are averaged over the sweeps.

Words, pairs of words and their seats are distributed tables, and all pairs
are kept.  A pair that occurs once has one table whatever is drawn, so only
the others are seated anew.  In scoring, words of at least ``WORD_SHARE`` and
pairs of at least ``PAIR_SHARE`` of all tokens are looked up in the tasks and
only rarer ones are joined, so no join key is hot; the scores don't depend on
these shares.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from vitrina.llm.corpus import fold, kept, read_table, words

PAIR_SHARE = 1 / 5_000_000
WORD_SHARE = 1 / 2_000_000
SWEEPS = 4
_STRENGTH = 0.5
#: The end of a text is a token of its own: the empty word.  It also stands before the first word.
END = b""


def seat(customers: np.ndarray, opens: np.ndarray, discount: float, rng: np.random.Generator) -> np.ndarray:
    """Tables of one dish after its ``customers`` sit down, ``opens`` being the weight of a new table.

    The first opens a table.  Later ones are seated one by one up to the
    16th and then in groups of a sixteenth of those seated, so a dish with
    a billion customers takes some hundred steps.
    """
    tables = np.minimum(customers, 1).astype(np.float64)
    left = np.flatnonzero(customers > 1)
    seated = 1
    while len(left):
        group = np.minimum(max(1, seated // 16), customers[left] - seated).astype(np.int64)
        chance = opens[left] / (seated - discount * tables[left] + opens[left])
        tables[left] += rng.binomial(group, np.clip(chance, 0, 1))
        seated += max(1, seated // 16)
        left = left[customers[left] > seated]
    return tables


def estimated_discount(once: int, twice: int) -> float:
    """The usual estimate from the number of dishes with one and with two customers."""
    return float(np.clip(once / max(1, once + 2 * twice), 0.05, 0.95))


def _count_words(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        seen, trained = Counter(), Counter()
        for text, held_out in zip(batch["text"], batch["held_out"]):
            (seen if held_out else trained).update([*words(text), END])
        every = list(trained.keys() | seen.keys())
        yield pd.DataFrame({"word": every, "trained": [trained[w] for w in every], "seen": [trained[w] + seen[w] for w in every]})


class _Keys(dict):
    """The keys of the words asked for."""

    def __missing__(self, word: bytes) -> int:
        self[word] = key = _key(word)
        return key


def _pair_keys(before: np.ndarray, word: np.ndarray) -> np.ndarray:
    """One key for each pair of word keys; ``_pair_key`` is the same in SQL."""
    return before ^ (word << 1 | (word >> 63 & 1))


def _pair_key() -> Column:
    return F.col("b").bitwiseXOR(F.shiftleft("w", 1).bitwiseOR(F.shiftrightunsigned("w", 63)))


def _count_pairs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Counts of (preceding word, word), both as keys."""
    for batch in batches:
        keys = _Keys()
        texts = [np.array([keys[t] for t in (END, *words(text), END)], np.int64) for text in batch["text"]]
        if texts:
            before, word = np.concatenate([t[:-1] for t in texts]), np.concatenate([t[1:] for t in texts])
            _, first, n = np.unique(_pair_keys(before, word), return_index=True, return_counts=True)
            yield pd.DataFrame({"b": before[first], "w": word[first], "n": n})


def _sums(tables: DataFrame) -> DataFrame:
    """(key, guests, opened): the tables at which each word is served, and those in the restaurant after it."""
    none = F.lit(0.0)
    served = F.struct(F.col("w").alias("key"), F.col("tables").alias("guests"), none.alias("opened"))
    holds = F.struct(F.col("b").alias("key"), none.alias("guests"), F.col("tables").alias("opened"))
    return (tables.select(F.explode(F.array(served, holds)).alias("x")).groupBy("x.key")
            .agg(F.sum("x.guests").alias("guests"), F.sum("x.opened").alias("opened")))


def common_words(lexicon: DataFrame, least: float) -> pd.DataFrame:
    """The words seen at least ``least`` times, most frequent first; a word's place here is its number."""
    return lexicon.where(F.col("seen") >= least).toArrow().sort_by([("seen", "descending"), ("word", "ascending")]).to_pandas()


@dataclass
class LanguageModel:
    """Stored tables of log10 values: a token's probability is its ``root`` + ``left`` of the word before + ``gain`` of the pair."""

    lexicon: DataFrame  # (word, trained, seen, base, root, left) for every word of the corpus
    pairs: DataFrame  # (pair, n, gain) for every pair of the training texts
    train_tokens: int
    seen_tokens: int


def train(docs: DataFrame, held_out: Column, text_col: str = "text") -> LanguageModel:
    """A model of the rows for which ``held_out`` is false.  Words of the other rows are listed, not learned."""
    texts = docs.select(F.col(text_col).alias("text"), held_out.alias("held_out"))
    counts = (texts.mapInPandas(_count_words, "word binary, trained bigint, seen bigint")
              .groupBy("word").agg(F.sum("trained").alias("trained"), F.sum("seen").alias("seen")))
    counts = kept(counts)
    size = counts.agg(F.count_if(F.col("trained") > 0).alias("v"), F.coalesce(F.sum("trained"), F.lit(0)).alias("n"),
                      F.coalesce(F.sum("seen"), F.lit(0)).alias("seen"),
                      F.count_if(F.col("trained") == 1).alias("once"), F.count_if(F.col("trained") == 2).alias("twice")).first()
    n, v = size["n"], size["v"]
    top = estimated_discount(size["once"], size["twice"])
    pairs = kept(texts.where("not held_out").select("text").mapInPandas(_count_pairs, "b bigint, w bigint, n bigint")
                 .groupBy("b", "w").agg(F.sum("n").alias("n")))
    own = estimated_discount(*pairs.agg(F.count_if(F.col("n") == 1), F.count_if(F.col("n") == 2)).first())

    @pandas_udf("double")
    def seated(key: pd.Series, guests: pd.Series) -> pd.Series:
        """The mean number of the word's tables in the parent restaurant."""
        customers = guests.to_numpy().astype(np.int64)
        rng = np.random.default_rng(int(key.iloc[0]) & 0xFFFFFFFF if len(key) else 0)
        return pd.Series(np.mean([seat(customers, np.full(len(customers), top), top, rng) for _ in range(SWEEPS)], axis=0))

    @pandas_udf("double")
    def reseated(key: pd.Series, customers: pd.Series, opens: pd.Series) -> pd.Series:
        rng = np.random.default_rng(int(key.iloc[0]) & 0xFFFFFFFF if len(key) else 0)
        return pd.Series(seat(customers.to_numpy(np.int64), opens.to_numpy(), own, rng))

    single = pairs.where("n = 1").withColumn("tables", F.lit(1.0))
    single_sums = kept(_sums(single))

    def restaurants(tables: DataFrame) -> tuple[DataFrame, float]:
        """(key, root, opens) for each word, given the seats of repeated pairs, and the root of an unknown word."""
        sums = (_sums(tables).unionByName(single_sums).groupBy("key")
                .agg(F.sum("guests").alias("guests"), F.sum("opened").alias("opened")))
        sums = kept(sums.withColumn("top", seated("key", "guests")))
        guests, top_tables = sums.agg(F.coalesce(F.sum("guests"), F.lit(0.0)), F.coalesce(F.sum("top"), F.lit(0.0))).first()
        fresh = (_STRENGTH + top * top_tables) / (v + 1)
        root = (F.greatest(F.col("guests") - top * F.col("top"), F.lit(0.0)) + fresh) / (_STRENGTH + guests)
        return sums.select("key", root.alias("root"), (_STRENGTH + own * F.col("opened")).alias("opens")), fresh / (_STRENGTH + guests)

    def seen_by(tables: DataFrame, words_now: DataFrame) -> DataFrame:
        """``tables`` with ``opens``, the weight of a new table for the pair."""
        return (tables.join(words_now.select(F.col("key").alias("w"), "root"), "w")
                .join(words_now.select(F.col("key").alias("b"), F.col("opens").alias("after")), "b")
                .withColumn("opens", F.col("after") * F.col("root")))

    # All start from one table for each pair, which isn't averaged; ``past`` sums the sweeps before the last.
    tables = pairs.where("n > 1").withColumns({"tables": F.lit(1.0), "past": F.lit(-1.0)})
    for _ in range(SWEEPS):
        tables = kept(seen_by(tables, restaurants(tables)[0]).select(
            "b", "w", "n", (F.col("past") + F.col("tables")).alias("past"), reseated("w", "n", "opens").alias("tables")))
    mean = tables.select("b", "w", "n", ((F.col("past") + F.col("tables")) / SWEEPS).alias("tables"))
    trained, unknown = restaurants(mean)
    gain = F.log10(1 + (F.col("n") - own * F.col("tables")) / F.col("opens"))
    gains = kept(seen_by(mean.unionByName(single), trained).select(_pair_key().alias("pair"), "n", gain.alias("gain")))
    base = F.log10((F.col("trained") + 0.1) / F.lit(n + 0.1 * (v + 1)))
    left = F.log10(F.coalesce("opens", F.lit(_STRENGTH)) / (_STRENGTH + F.col("trained")))
    lexicon = (counts.withColumn("key", F.xxhash64("word")).join(trained, "key", "left")
               .select("word", "trained", "seen", base.alias("base"), F.log10(F.coalesce("root", F.lit(unknown))).alias("root"), left.alias("left")))
    return LanguageModel(kept(lexicon), gains, n, size["seen"])


def score_texts(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, n_tokens, n_known, base_score, score), one row for each row of ``docs``.

    All words must be in the model's lexicon.  A null or empty text is the
    end token alone.
    """
    common = model.seen_tokens * WORD_SHARE, model.train_tokens * PAIR_SHARE
    top = common_words(model.lexicon, common[0])
    stored = model.pairs.where(F.col("n") >= common[1]).select("pair", "gain").toArrow().sort_by("pair")
    # The last row of each array stands for what isn't found.
    values = np.stack([(top["trained"] > 0).to_numpy(float), top["base"].to_numpy(float), (top["root"] + top["left"]).to_numpy(float)], 1)
    shared = docs.sparkSession.sparkContext.broadcast((
        {w: i for i, w in enumerate(top["word"])}, np.array([*map(_key, top["word"]), 0], np.int64), np.vstack([values, np.zeros(3)]),
        np.append(stored["pair"].to_numpy(), np.iinfo(np.int64).max), np.append(stored["gain"].to_numpy(), 0.0)))

    @pandas_udf("struct<tokens:bigint,known:double,base:double,score:double,rare:array<bigint>,times:array<int>>")
    def looked_up(texts: pd.Series) -> pd.DataFrame:
        place, keys, value, pairs, gain = shared.value
        rows = []
        for text in texts:
            tokens = [*words(text), END]
            at = np.fromiter((place.get(t, -1) for t in tokens), np.int64, len(tokens))
            known, base, score = value[at].sum(0)
            key, rare = keys[at], np.flatnonzero(at < 0)
            key[rare] = [_key(tokens[i]) for i in rare]
            pair = _pair_keys(np.roll(key, 1), key)  # the end token also stands before the first word
            spot = np.searchsorted(pairs, pair)
            found = pairs[spot] == pair
            joined, times = np.unique(np.concatenate([key[rare], pair[~found]]), return_counts=True)
            rows.append((len(at), known, base, score + gain[spot[found]].sum(), joined, times.astype(np.int32)))
        return pd.DataFrame(rows, columns=["tokens", "known", "base", "score", "rare", "times"])

    # One row carries a text's common words and pairs, under a key of its own that no word has; one more for each rare one.
    first = docs.select(F.col(id_col).alias("doc_id"), F.monotonically_increasing_id().alias("row"), looked_up(F.col(text_col)).alias("x"))
    head = F.struct(F.xxhash64("row", F.lit(" ")).alias("key"), F.lit(0).alias("times"))
    tail = F.transform(F.arrays_zip("x.rare", "x.times"), lambda r: F.struct(r["rare"].alias("key"), r["times"].alias("times")))
    parts = first.select("doc_id", "row", "x.tokens", "x.known", "x.base", "x.score", F.posexplode(F.concat(F.array(head), tail)).alias("i", "w"))
    only_first = lambda c: F.when(F.col("i") == 0, F.col(c)).otherwise(0).alias(c)
    parts = parts.select("doc_id", "row", *map(only_first, ("tokens", "known", "base", "score")), F.col("w.key").alias("key"), F.col("w.times").alias("times"))
    rare_words = model.lexicon.where(F.col("seen") < common[0]).select(
        F.xxhash64("word").alias("key"), (F.col("trained") > 0).cast("int").alias("k"), F.col("base").alias("b"), (F.col("root") + F.col("left")).alias("s"))
    rare_pairs = model.pairs.where(F.col("n") < common[1]).select(
        F.col("pair").alias("key"), F.lit(0).alias("k"), F.lit(0.0).alias("b"), F.col("gain").alias("s"))
    add = lambda own, word: F.sum(F.col(own) + F.col("times") * F.coalesce(word, F.lit(0))).alias(own)
    return (parts.join(rare_words.unionByName(rare_pairs), "key", "left").groupBy("row", "doc_id")
            .agg(F.sum("tokens").alias("n_tokens"), add("known", "k"), add("base", "b"), add("score", "s"))
            .select("doc_id", "n_tokens", F.col("known").cast("bigint").alias("n_known"), F.col("base").alias("base_score"), "score"))


def _key(word: bytes) -> int:
    """The 64-bit hash that ``xxhash64`` gives a binary column, signed."""
    h = xxhash.xxh64_intdigest(word, 42)
    return h - (1 << 64) if h >> 63 else h


def document_log_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's log10 probability, under the model and under smoothed word counts; a tenth is held out."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    model = train(docs, fold(F.col("doc_id"), 10) == 0)
    scored = score_texts(docs, model)
    return scored.select("doc_id", (fold(F.col("doc_id"), 10) == 0).alias("held_out"), "n_tokens", "n_known",
                         F.lit(model.train_tokens).cast("bigint").alias("train_tokens"), "base_score", "score")
