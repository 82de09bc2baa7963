"""Reordering texts for fill-in-the-middle training, and restoring them.

A text is cut at two token borders into prefix, middle and suffix, and the
middle moves to the end, each part behind a marker.  Where the cuts lie and
which form a text takes follow from a digest of its id, so reruns agree.

A whole batch is one run of bytes.  Token borders are found on all of it at
once; a difference array holds, at the first byte of each part, by how much
the part's displacement differs from the one before; its running sum tells
every byte where it goes, and one scatter writes the batch.  ``restored``
reads the markers back from an output and gathers the bytes the other way
round.

Nulls and empty texts stay empty, with no tokens.  A text that contains a
marker stays as it is, since its parts could not be told apart again.  Every
row is handled by itself, so repeated rows give repeated results; columns
other than the id and the text are not read.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import arrow_udf

from vitrina.llm.corpus import read_table

#: What stands before the prefix, the suffix and the middle.
MARKERS = (b"<P>", b"<S>", b"<M>")
PLAIN, PREFIX_FIRST, SUFFIX_FIRST = "plain", "psm", "spm"
_FORMS = np.array([PLAIN, PREFIX_FIRST, SUFFIX_FIRST], dtype=object)
_MARK = 3
#: Bytes worked on together; a longer text is taken alone.
_BYTES_AT_ONCE = 4_000_000
_CUT_TYPE = T.StructType([T.StructField("n", T.LongType()), T.StructField("form", T.StringType()),
                          T.StructField("prefix_chars", T.LongType()), T.StructField("middle_chars", T.LongType()),
                          T.StructField("output", T.StringType())])


def _batch(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a column of texts, and where each text starts (one more entry for the end)."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    _, at, data = values.buffers()
    ends = np.frombuffer(at, np.int64)[values.offset:values.offset + len(values) + 1] if len(values) else np.zeros(1, np.int64)
    found = np.frombuffer(data, np.uint8)[ends[0]:ends[-1]] if data is not None else np.zeros(0, np.uint8)
    return found, ends - ends[0]


def _column(data: np.ndarray, starts: np.ndarray) -> pa.Array:
    return pa.StringArray.from_buffers(len(starts) - 1, pa.py_buffer(starts.astype(np.int32)), pa.py_buffer(data))


def _slices(values: pa.Array) -> Iterator[slice]:
    """Runs of rows that hold about ``_BYTES_AT_ONCE`` together."""
    _, starts = _batch(values)
    at = 0
    while at < len(values):
        end = max(at + 1, int(np.searchsorted(starts, starts[at] + _BYTES_AT_ONCE, "right")) - 1)
        yield slice(at, end)
        at = end


def _token_ends(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Where tokens end.  A token is a word with the space before it; space behind the last word is one more."""
    space = (data == 32) | ((data >= 9) & (data <= 13))
    last = ~space
    last[:-1] &= space[1:]
    last[starts[1:][starts[1:] > starts[:-1]] - 1] = True
    return np.flatnonzero(last) + 1


def _markers(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(place, row) of every marker."""
    if len(data) < _MARK:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    kinds = [m[1] for m in MARKERS]
    place = np.flatnonzero((data[:-2] == ord("<")) & (data[2:] == ord(">")) & np.isin(data[1:-1], kinds))
    row = np.searchsorted(starts, place, "right") - 1
    inside = place + _MARK <= starts[row + 1]
    return place[inside], row[inside]


def _displacement(firsts: np.ndarray, shifts: np.ndarray, size: int) -> np.ndarray:
    """The shift of each of ``size`` bytes, given each part's first byte and shift, in order."""
    change = np.zeros(size + 1, np.int64)
    np.add.at(change, firsts, np.diff(shifts, prepend=0))
    return np.cumsum(change[:-1])


def cut_batch(texts: pa.Array, first: np.ndarray, second: np.ndarray, form: np.ndarray) -> pa.StructArray:
    """Tokens, form, part lengths and output of each text.

    ``first`` and ``second`` are any non-negative numbers; modulo one more
    than a text's tokens they say after how many tokens to cut.  ``form`` is
    0 for plain, 1 for prefix first, 2 for suffix first.
    """
    data, starts = _batch(texts)
    a, d = starts[:-1], starts[1:]
    ends = _token_ends(data, starts)
    before = np.searchsorted(ends, starts, "right")
    n = np.diff(before)
    form = np.where(a == d, 0, form)
    form[np.unique(_markers(data, starts)[1])] = 0
    moved, from_suffix = form > 0, form == 2

    def cut(tokens):
        inner = np.append(ends, 0)[before[:-1] + tokens - 1]
        return np.where(moved, np.where(tokens == 0, a, inner), d)

    first, second = first % (n + 1), second % (n + 1)
    b, c = cut(np.minimum(first, second)), cut(np.maximum(first, second))
    out_starts = starts + np.concatenate([[0], np.cumsum(moved)]) * _MARK * len(MARKERS)
    at = out_starts[:-1]
    # Where each marker goes; its part follows.  A plain text is all prefix and has no marker.
    mark_p = np.where(from_suffix, at + _MARK + (d - c), at)
    mark_s = np.where(from_suffix, at, at + _MARK + (b - a))
    mark_m = at + 2 * _MARK + (b - a) + (d - c)
    to = [np.where(moved, mark + _MARK, at) for mark in (mark_p, mark_m, mark_s)]
    shift = _displacement(np.stack([a, b, c], 1).ravel(), np.stack([to[0] - a, to[1] - b, to[2] - c], 1).ravel(), len(data))
    out = np.empty(out_starts[-1], np.uint8)
    out[np.arange(len(data)) + shift] = data
    for mark, sign in zip((mark_p, mark_s, mark_m), MARKERS):
        for i, byte in enumerate(sign):
            out[mark[moved] + i] = byte
    chars = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
    return pa.StructArray.from_arrays(
        [pa.array(n, pa.int64()), pa.array(_FORMS[form], pa.string()),
         pa.array(chars[b] - chars[a], pa.int64(), mask=~moved), pa.array(chars[c] - chars[b], pa.int64(), mask=~moved),
         _column(out, out_starts)],
        names=["n", "form", "prefix_chars", "middle_chars", "output"])


def restore_batch(outputs: pa.Array, forms: pa.Array) -> pa.Array:
    """The texts that ``cut_batch`` was given, from its outputs and forms alone."""
    data, starts = _batch(outputs)
    form = np.array(forms.to_pylist(), dtype=object)
    moved, from_suffix = form != PLAIN, form == SUFFIX_FIRST
    place, row = _markers(data, starts)
    place = place[moved[row]].reshape(-1, len(MARKERS))
    x, y, z = (np.zeros(len(form), np.int64) for _ in range(3))
    x[moved], y[moved], z[moved] = place.T
    end = starts[1:]
    earlier, later = (x + _MARK, y), (y + _MARK, z)
    prefix = [np.where(moved, np.where(from_suffix, s, p), q) for s, p, q in zip(later, earlier, (starts[:-1], end))]
    suffix = [np.where(moved, np.where(from_suffix, p, s), end) for s, p in zip(later, earlier)]
    middle = [np.where(moved, z + _MARK, end), end]
    text_starts = starts - np.concatenate([[0], np.cumsum(moved)]) * _MARK * len(MARKERS)
    a = text_starts[:-1]
    b = a + prefix[1] - prefix[0]
    c = b + middle[1] - middle[0]
    shift = _displacement(np.stack([a, b, c], 1).ravel(),
                          np.stack([prefix[0] - a, middle[0] - b, suffix[0] - c], 1).ravel(), text_starts[-1])
    return _column(data[np.arange(text_starts[-1]) + shift], text_starts)


@arrow_udf(_CUT_TYPE)
def _cut(text: pa.Array, first: pa.Array, second: pa.Array, form: pa.Array) -> pa.Array:
    first, second, form = (c.to_numpy(zero_copy_only=False) for c in (first, second, form))
    parts = [cut_batch(text[s], first[s], second[s], form[s]) for s in _slices(text)]
    return pa.concat_arrays(parts) if parts else cut_batch(text, first, second, form)


@arrow_udf(T.StringType())
def restored(output: pa.Array, form: pa.Array) -> pa.Array:
    """The original text of an output and its form."""
    parts = [restore_batch(output[s], form[s]) for s in _slices(output)]
    return pa.concat_arrays(parts) if parts else restore_batch(output, form)


def fill_in_middle(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", seed: int = 42,
                   moved_percent: int = 50, suffix_first_percent: int = 80) -> DataFrame:
    """(doc_id, n, form, prefix_chars, middle_chars, output) of every document.

    ``moved_percent`` of the texts are reordered, ``suffix_first_percent`` of
    those with the suffix in front.  The lengths are code points, null for a
    plain text.
    """
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id_col).cast("string"), F.lit(""))), 256)

    def draw(i: int) -> Column:
        return F.conv(F.substring(digest, 1 + 8 * i, 8), 16, 10).cast("bigint")

    form = F.when(draw(2) % 100 >= moved_percent, 0).when(draw(3) % 100 < suffix_first_percent, 2).otherwise(1)
    cut = docs.select(F.col(id_col).alias("doc_id"), _cut(F.col(text_col), draw(0), draw(1), form).alias("cut"))
    return cut.select("doc_id", "cut.*")


def reordered_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The form and part lengths of every document, with digests of its output and of the text restored from it."""
    out = fill_in_middle(read_table(spark, data_dir, "documents"))
    return out.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
                      F.sha2(restored("output", "form"), 256).alias("restored_sha256"))
