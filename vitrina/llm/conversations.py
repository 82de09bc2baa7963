"""Finding faults in chat conversations and repairing their structure at the least cost.

A sound conversation has an optional system turn, then user and assistant in
turn, ending with the assistant.  A row may be kept, given another role or
deleted, and turns without text may be inserted; the cheapest set of edits
is wanted, and of equally cheap ones the first in the alphabet.

1. Rows are stored in conversation order, cut into ranges of rows, so that a
   conversation of any length spreads over many tasks.
2. What the repair needs of a row are two letters: the initial of its role
   and its fault.  These alone are brought together by conversation.
3. ``cheapest_edits`` searches depth first for the edits.  Many conversations
   share their letters, and each process remembers what it has solved.
4. The edits return to the stored rows by row number.

Rows with the same turn are ordered by role and text, and a null turn comes
first.  Null roles and texts count as empty.  Repeated rows are duplicates of
the first.  Columns other than the four named are not read.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf

from vitrina.llm.corpus import kept

RELABEL_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 2, 3, 2, 1
#: Faults of a row; the first that holds counts.
FINE, BLANK, DUPLICATE, TRUNCATED = "-", "b", "d", "t"
#: Edits: keep, delete, relabel as user or assistant, insert a user or assistant turn; and their audit letters.
EDITS, AUDIT = "kduaUA", "KDRRII"
_SPACE = r"\x20\x09-\x0D"
#: What may come next: nothing yet, after the system turn, an assistant, a user (or the end).
_START, _SYSTEM, _ASSISTANT, _USER = range(4)
_AFTER = {"s": _SYSTEM, "u": _ASSISTANT, "a": _USER}
_EXPECTED = {_START: "su", _SYSTEM: "u", _ASSISTANT: "a", _USER: "u"}
_MAKES = {_START: "u", _SYSTEM: "u", _ASSISTANT: "a", _USER: "u"}
#: A row number holds the number of its range above these bits.
_RANGE_BITS = 33


def _row_moves(initial: str, fault: str, state: int) -> list[tuple[int, str, int]]:
    """(cost, edit, next state) of what can be done with a row, by audit letter."""
    moves = [(DELETE_COST, "d", state)]
    if fault not in (BLANK, DUPLICATE):
        extra = TRUNCATED_COST if fault == TRUNCATED else 0
        if initial in _EXPECTED[state]:
            moves.append((extra, "k", _AFTER[initial]))
        moves.append((extra + RELABEL_COST, _MAKES[state], _AFTER[_MAKES[state]]))
    return moves


_MOVES = {(i, f, q): _row_moves(i, f, q) for i in "suao" for f in (FINE, BLANK, DUPLICATE, TRUNCATED) for q in range(4)}


def _with_inserts(costs: list[int]) -> list[int]:
    for _ in range(2):
        costs = [min(c, INSERT_COST + costs[_AFTER[_MAKES[q]]]) for q, c in enumerate(costs)]
    return costs


def _suffix_bounds(rows: list[tuple[str, str]]) -> list[list[int]]:
    """The least that the rows from each place on can cost, by state."""
    bounds = [_with_inserts([0, 1 << 60, 1 << 60, 0])]
    for initial, fault in reversed(rows):
        rest = bounds[-1]
        bounds.append(_with_inserts([min(c + rest[to] for c, _, to in _MOVES[initial, fault, q]) for q in range(4)]))
    return bounds[::-1]


@lru_cache(maxsize=100_000)
def cheapest_edits(signs: str) -> tuple[str, int]:
    """(edits, cost) for a conversation given as two letters a row.

    Branches are tried in the order of their audit letters, so among equal
    costs the first found stands.  A branch ends when its cost and the bound
    of what is left exceed the best known, or when its node was reached
    before at no higher cost.  As the bounds are tight, the first full path
    is the best one, and the work grows with the number of rows.
    """
    rows = list(zip(signs[::2], signs[1::2]))
    bounds = _suffix_bounds(rows)
    best_cost, best = bounds[0][_START], None
    reached: dict[tuple[int, int], int] = {}
    path: list[str] = []
    stack = [(0, _START, 0, 0, "")]
    while stack:
        at, state, cost, depth, edit = stack.pop()
        if cost + bounds[at][state] > best_cost or reached.get((at, state), cost + 1) <= cost:
            continue
        reached[at, state] = cost
        del path[depth:]
        path.append(edit)
        if at == len(rows) and state in (_START, _USER) and (best is None or cost < best_cost):
            best_cost, best = cost, "".join(path)
            continue
        insert = (INSERT_COST, _MAKES[state].upper(), _AFTER[_MAKES[state]], at)
        moves = [(*m, at + 1) for m in _MOVES[(*rows[at], state)]] if at < len(rows) else []
        for price, edit, to, place in reversed([*moves[:1], insert, *moves[1:]]):
            stack.append((place, to, cost + price, len(path), edit))
    return best or "", best_cost


@pandas_udf(T.StructType([T.StructField("edits", T.StringType()), T.StructField("cost", T.LongType())]))
def _repair(signs: pd.Series) -> pd.DataFrame:
    return pd.DataFrame([cheapest_edits(s) for s in signs], columns=["edits", "cost"])


def _ordered(turns: DataFrame) -> DataFrame:
    """Stored rows (conv_id, turn, role, text, digest, row): row numbers follow the conversations."""
    rows = turns.select("conv_id", "turn", *[F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")])
    rows = rows.withColumn("digest", F.unhex(F.sha2("text", 256))).withColumn("_tie", F.monotonically_increasing_id())
    order = ["conv_id", "turn", "role", "digest", "_tie"]  # the tie spreads even equal rows over several ranges
    return kept(rows.repartitionByRange(*order).sortWithinPartitions(*order).drop("_tie")
                .withColumn("row", F.monotonically_increasing_id()))


def _signs(rows: DataFrame) -> DataFrame:
    """(conv_id, ranges, signs): for each range of rows its first row, number of rows and signs; and all signs joined."""
    seen_first = rows.groupBy("conv_id", "role", "digest").agg(F.min("row").alias("row")).select("row", F.lit(True).alias("_new"))
    text = F.col("text")
    fault = (F.when(~text.rlike(f"[^{_SPACE}]"), BLANK).when(F.col("_new").isNull(), DUPLICATE)
             .when(~text.rlike(rf"[.!?][{_SPACE}]*\z"), TRUNCATED).otherwise(FINE))
    initial = F.substring("role", 1, 1)
    sign = F.concat(F.when(initial.isin("s", "u", "a"), initial).otherwise("o"), fault)
    per_range = (rows.join(seen_first, "row", "left")
                 .select("conv_id", "row", sign.alias("sign"), F.shiftright("row", _RANGE_BITS).alias("_range"))
                 .groupBy("conv_id", "_range").agg(F.sort_array(F.collect_list(F.struct("row", "sign"))).alias("_rows"))
                 .select("conv_id", F.struct(F.col("_rows")[0]["row"].alias("first"), F.size("_rows").alias("n"),
                                             F.array_join(F.col("_rows.sign"), "").alias("signs")).alias("_range")))
    return (per_range.groupBy("conv_id").agg(F.sort_array(F.collect_list("_range")).alias("ranges"))
            .withColumn("signs", F.array_join("ranges.signs", "")))


def repair_conversations(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(report, repaired) for rows (conv_id, turn, role, text).

    ``report`` has a row for each conversation: gaps in its turn numbers,
    rows by fault, illegal changes of role, the cost of the cheapest repair
    and its audit letters.  ``repaired`` has the rows afterwards: conv_id,
    row and place (their order), role and text.
    """
    rows = _ordered(turns)
    solved = kept(_signs(rows).withColumn("_repair", _repair("signs")).select("*", "_repair.*").drop("_repair"))
    numbers = rows.groupBy("conv_id").agg(F.min("turn").alias("_low"), F.max("turn").alias("_high"), F.count_distinct("turn").alias("_n"))
    gaps = F.coalesce(F.try_subtract(F.try_subtract("_high", "_low"), F.col("_n") - 1), F.lit(0))
    signs = F.col("signs")

    def having(fault: str):
        return F.regexp_count(signs, F.lit(fault)).cast("bigint")

    legal = F.regexp_count(signs, F.lit("s(?=.u)|u(?=.a)|a(?=.u)"))
    report = solved.join(numbers, solved["conv_id"].eqNullSafe(numbers["conv_id"])).select(
        solved["conv_id"], gaps.alias("gaps"), having(BLANK).alias("blank"), having(DUPLICATE).alias("duplicate"),
        having(TRUNCATED).alias("truncated"), (F.length(signs) / 2 - 1 - legal).cast("bigint").alias("illegal"), "cost",
        F.translate("edits", EDITS, AUDIT).alias("audit"))
    return report, _edited(rows, solved)


def _edited(rows: DataFrame, solved: DataFrame) -> DataFrame:
    """The stored rows after their edits, with the inserted ones."""
    # A row's edits are the inserts before it and its own; the last row also takes those behind it.
    per_row = F.regexp_extract_all("edits", F.lit("([UA]*[kdua](?:[UA]*$)?)"), F.lit(1))
    ranges = solved.select(F.posexplode("ranges").alias("_i", "_range"), "ranges", per_row.alias("_all"))
    before = F.aggregate(F.slice("ranges", F.lit(1), F.col("_i")), F.lit(0), lambda n, r: n + r["n"])
    edits = (ranges.select(F.col("_range.first").alias("_first"), F.slice("_all", before + 1, F.col("_range.n")).alias("_all"))
             .select("_first", F.posexplode("_all").alias("_k", "_edits"))
             .select((F.col("_first") + F.col("_k")).alias("row"), F.posexplode(F.split("_edits", "")).alias("place", "_edit"))
             .where(F.col("_edit").isin(*"kuaUA")))
    edit = F.col("_edit")
    role = F.when(F.lower(edit) == "u", "user").when(F.lower(edit) == "a", "assistant").otherwise(F.col("role"))
    return edits.join(rows, "row").select("conv_id", "row", "place", role.alias("role"),
                                          F.when(edit.isin("U", "A"), "").otherwise(F.col("text")).alias("text"))


def conversation_digests(repaired: DataFrame) -> DataFrame:
    """(conv_id, sha256) over the lines ``role:text`` of each conversation, joined by newlines.

    A digest reads its lines one after the other; they stream through, so a
    long conversation takes time but no memory.
    """
    lines = (repaired.select("conv_id", "row", "place", F.concat("role", F.lit(":"), "text").alias("line"))
             .repartition("conv_id").sortWithinPartitions("conv_id", "row", "place").select("conv_id", "line"))

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def batch(done):
            return pa.RecordBatch.from_arrays([pa.array([k for k, _ in done], kind), pa.array([d for _, d in done], pa.string())],
                                              names=["conv_id", "sha256"])

        current, digest, kind = None, None, None
        for b in batches:
            done, kind = [], b.schema.field(0).type
            for key, line in zip(b.column(0).to_pylist(), b.column(1).to_pylist()):
                if digest is None or key != current:
                    if digest is not None:
                        done.append((current, digest.hexdigest()))
                    current, digest = key, hashlib.sha256()
                else:
                    digest.update(b"\n")
                digest.update(line.encode("utf-8", "replace"))
            yield batch(done)
        if digest is not None:
            yield batch([(current, digest.hexdigest())])

    schema = T.StructType([T.StructField("conv_id", repaired.schema["conv_id"].dataType), T.StructField("sha256", T.StringType())])
    return lines.mapInArrow(digests, schema)
