"""Reordering, packing and conversation repair against brute force.

All texts and chat turns below are made up for these tests.
"""

import hashlib
import heapq
import itertools
import os
import random
import re

import numpy as np
import pytest
from tokenizers import Tokenizer

from vitrina.llm import conversations, fill_middle, packing

SPACE = r"\x20\x09-\x0D"
TOKEN = re.compile(f"[{SPACE}]*[^{SPACE}]+|[{SPACE}]+")


def texts():
    rng = random.Random(7)
    parts = ["a", "größe", " ", "\n", "\t ", "漢字", "🎉", "<P", ">", "<", "S>", "x.", "\x1c", " "]
    odd = ["", None, " ", " \n", "a", " a", "a ", "has <M> inside", "<P>", "<", "P>", "ab" * 30_000, "w " * 40_000]
    return odd + ["".join(rng.choice(parts) for _ in range(rng.randint(1, 40))) for _ in range(300)] + ["a b c", "a b c"]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "x", 1) for i, t in enumerate(texts())]
    return spark.createDataFrame([*rows, rows[14], (None, "no id", "x", 1)], "doc_id bigint, text string, output string, n int").repartition(3)


def expected_form(key, text):
    digest = hashlib.sha256(f"42:{'' if key is None else key}".encode()).hexdigest()
    h = [int(digest[i:i + 8], 16) for i in range(0, 32, 8)]
    tokens = TOKEN.findall(text)
    first, second = sorted(x % (len(tokens) + 1) for x in h[:2])
    p, m, s = ("".join(t) for t in (tokens[:first], tokens[first:second], tokens[second:]))
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 50:
        return len(tokens), "plain", None, None, text
    return (len(tokens), "spm", len(p), len(m), f"<S>{s}<P>{p}<M>{m}") if h[3] % 100 < 80 else (len(tokens), "psm", len(p), len(m), f"<P>{p}<S>{s}<M>{m}")


def test_reordered_texts_equal_the_rule_and_return(docs):
    out = fill_middle.fill_in_middle(docs)
    rows = out.withColumn("back", fill_middle.restored("output", "form")).collect()
    text = dict(enumerate(texts())) | {None: "no id"}
    assert len(rows) == len(texts()) + 2 and {r.form for r in rows} == {"plain", "psm", "spm"}
    for r in rows:
        original = text[r.doc_id] or ""
        assert (r.n, r.form, r.prefix_chars, r.middle_chars, r.output) == expected_form(r.doc_id, original)
        assert r.back == original


def test_reordering_an_empty_table(docs):
    out = fill_middle.fill_in_middle(docs.where("false"))
    assert out.select(fill_middle.restored("output", "form")).count() == 0


def packed(docs, **how):
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], packing.RANKS_FILE), **how).toPandas()


def test_packed_pieces_hold_every_token_without_gaps(docs):
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    got = packed(docs.where("doc_id is not null").dropDuplicates(["doc_id"]), capacity=64)
    for key, text in enumerate(texts()):
        pieces = got[got.doc_id == key].sort_values("piece")
        ids = np.concatenate([np.frombuffer(b, "<u4") for b in pieces.ids])
        assert ids.tolist() == library.encode(text or "", add_special_tokens=False).ids + [packing.END_ID]
        assert pieces.start.tolist() == [0, *pieces.length.cumsum()[:-1]] and (pieces.length[1:] == 64).all()
    rows = got.sort_values(["sequence_id", "offset"])
    ends = rows.groupby("sequence_id").length.cumsum()
    assert (rows.offset == ends - rows.length).all() and ends.max() <= 64
    assert packed(docs.where("false")).empty


def test_special_text_is_one_token(spark):
    docs = spark.createDataFrame([(1, "a<|endoftext|>b")], "doc_id int, text string")
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    ids = np.frombuffer(packed(docs).ids[0], "<u4").tolist()
    assert ids == library.encode("a<|endoftext|>b", add_special_tokens=False).ids + [packing.END_ID] and 50256 in ids


def fewest_sequences(lengths, capacity):
    """Tries every way to put pieces together."""
    best = len(lengths)

    def place(rest, bins):
        nonlocal best
        if len(bins) >= best:
            return
        if not rest:
            best = len(bins)
            return
        for i in range(len(bins)):
            if bins[i] + rest[0] <= capacity:
                place(rest[1:], bins[:i] + [bins[i] + rest[0]] + bins[i + 1:])
        place(rest[1:], [*bins, rest[0]])

    place(sorted(lengths, reverse=True), [])
    return best


def test_plan_uses_each_piece_once_and_few_sequences():
    rng = random.Random(3)
    for _ in range(40):
        lengths = [rng.randint(1, 12) for _ in range(8)]
        plan = packing.plan_sequences(np.bincount(lengths, minlength=13))
        assert sorted(n for copies, made in plan for n in made * copies) == sorted(lengths)
        assert all(sum(made) <= 12 for _, made in plan)
        assert sum(copies for copies, _ in plan) <= fewest_sequences(lengths, 12) + 1
    many = np.random.default_rng(1).integers(0, 10 ** 9, 1025)
    many[0] = 0
    plan = packing.plan_sequences(many)
    total = int((many * np.arange(1025)).sum())
    assert sum(copies * sum(made) for copies, made in plan) == total and len(plan) < 5000
    assert sum(copies for copies, _ in plan) * 1024 < total * 1.01


def cheapest(rows, faults):
    """The first of the cheapest edit sequences, by trying them in order of cost and audit."""
    heap, done = [(0, "", 0, "", ())], set()
    while True:
        cost, audit, i, state, out = heapq.heappop(heap)
        if (i, state) in done:
            continue
        done.add((i, state))
        if i == len(rows) and state in ("", "a"):
            return cost, audit, list(out)
        made = "assistant" if state == "u" else "user"
        heapq.heappush(heap, (cost + 2, audit + "I", i, made[0], (*out, (made, ""))))
        if i < len(rows):
            role, text = rows[i]
            heapq.heappush(heap, (cost + 3, audit + "D", i + 1, state, out))
            if faults[i] not in "bd":
                price = cost + (faults[i] == "t")
                if role[:1] == made[0] or (state == "" and role[:1] == "s"):
                    heapq.heappush(heap, (price, audit + "K", i + 1, role[:1], (*out, rows[i])))
                heapq.heappush(heap, (price + 2, audit + "R", i + 1, made[0], (*out, (made, text))))


def faults_of(rows):
    seen, out = set(), []
    for row in rows:
        shown = re.sub(f"[{SPACE}]", "", row[1])
        out.append("b" if not shown else "d" if row in seen else "-" if shown[-1] in ".!?" else "t")
        seen.add(row)
    return "".join(out)


def test_every_short_conversation_gets_its_cheapest_repair():
    for n in range(5):
        for signs in itertools.product([r + f for r in "suao" for f in "-bt"], repeat=n):
            edits, cost = conversations.cheapest_edits("".join(signs))
            want = cheapest([(s[0], "") for s in signs], "".join(s[1] for s in signs))
            assert (cost, edits.translate(str.maketrans(conversations.EDITS, conversations.AUDIT))) == want[:2]


def test_long_conversation_is_solved_in_one_pass():
    edits, cost = conversations.cheapest_edits("u-a-" * 100_000 + "u-")
    assert cost == 2 and edits == "k" * 200_001 + "A"


def test_conversations_equal_brute_force(spark):
    rng = random.Random(5)
    made = {}
    for c in range(60):
        size = 400 if c == 0 else rng.randint(1, 9)
        made[c] = [(rng.choice([None, i, i, i + 3]), rng.choice(["system", "user", "assistant", "assistant", "tool", None]),
                    rng.choice(["Hi.", "Why?", "no end", " ", None, f"turn {i}!", "Done. \n", "été.\n\x0b"])) for i in range(size)]
    made[1] = made[1] * 3  # repeated rows
    rows = [(c, *r, "x") for c, rs in made.items() for r in rs]
    turns = spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string, row string").repartition(5)
    report, repaired = conversations.repair_conversations(turns)
    got = {r.conv_id: r for r in report.collect()}
    digests = dict(conversations.conversation_digests(repaired).collect())
    lines = {}
    for r in repaired.orderBy("row", "place").collect():
        lines.setdefault(r.conv_id, []).append((r.role, r.text))
    assert got.keys() == made.keys()
    for c, rs in made.items():
        rs = [(t, r or "", x or "") for t, r, x in rs]
        rs.sort(key=lambda r: (r[0] is not None, r[0] or 0, r[1], hashlib.sha256(r[2].encode()).digest()))
        said = [r[1:] for r in rs]
        faults = faults_of(said)
        cost, audit, out = cheapest(said, faults)
        turns_seen = {r[0] for r in rs if r[0] is not None}
        gaps = max(turns_seen) - min(turns_seen) + 1 - len(turns_seen) if turns_seen else 0
        illegal = sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in zip(said, said[1:]))
        g = got[c]
        assert (g.gaps, g.blank, g.duplicate, g.truncated, g.illegal, g.cost, g.audit) == (
            gaps, faults.count("b"), faults.count("d"), faults.count("t"), illegal, cost, audit)
        assert lines.get(c, []) == out
        if out:
            assert digests[c] == hashlib.sha256("\n".join(f"{r}:{x}" for r, x in out).encode()).hexdigest()
    assert conversations.repair_conversations(turns.where("false"))[0].count() == 0
