"""Persons behind customer records, and groups of linked sales, against plain union-find."""

import re
from collections import defaultdict

import pytest

from vitrina.operators.components import connected_components
from vitrina.plans import persons
from vitrina.sources.tables import read_table


def groups(vertices, links):
    """Each vertex with the smallest one it is linked to."""
    parent = {v: v for v in vertices}

    def root(v):
        while parent[v] != v:
            parent[v] = parent[parent[v]]
            v = parent[v]
        return v

    for a, b in links:
        a, b = sorted((root(a), root(b)))
        parent[b] = a
    return {v: root(v) for v in parent}


def by_value(pairs):
    """Links between all owners of one value."""
    first = {}
    return [(owner, first.setdefault(value, owner)) for value, owner in pairs]


def test_long_chain_and_star_take_few_rounds(spark, monkeypatch):
    chain = [(i, i + 1) for i in range(700, 1700)]
    star = [(5000, i) for i in range(3000, 3500)]
    edges = spark.createDataFrame([(b, a) if a % 3 else (a, b) for a, b in chain + star] + [(9, 9)], "src bigint, dst bigint")
    written = []
    checkpoint = type(edges).checkpoint
    monkeypatch.setattr(type(edges), "checkpoint", lambda df, *a: written.append(1) or checkpoint(df, *a))
    got = {r.vertex: r.component for r in connected_components(edges).collect()}
    assert got == groups([*range(700, 1701), *range(3000, 3500), 5000, 9], chain + star)
    assert len(written) < 20


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_customer_value(spark, data_root, folder):
    d = f"{data_root}/{folder}"
    rows = read_table(spark, d, "clientes").collect()
    shared = [((k, re.sub(r"^\s+|\s+$", "", r[k]).lower()), r.id) for r in rows for k in persons.IDENTIFYING if r[k] is not None]
    person = groups([r.id for r in rows], by_value([(v, i) for v, i in shared if v[1].strip("0")]))
    people = defaultdict(lambda: [0, 0, 0, None])
    for p in person.values():
        people[p][0] += 1
    for s in read_table(spark, d, "ventas").collect():
        if s.cliente_id in person:
            p = people[person[s.cliente_id]]
            p[1:] = [p[1] + 1, p[2] + (s.total or 0), max([x for x in (p[3], s.fecha_venta) if x], default=None)]
    totals = sorted((p[2] for p in people.values()), reverse=True)
    place = {t: n for n, t in reversed([*enumerate(totals, 1)])}
    got = persons.customer_value(spark, d).collect()
    assert {r.persona_id: tuple(r)[1:] for r in got} == {k: (*p, place[p[2]]) for k, p in people.items()}
    assert len(got) == len(people)
