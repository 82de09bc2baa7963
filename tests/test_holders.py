"""The lowest holder of a value at a turn, with few and with very many spans of turns."""

import random

import pytest

from vitrina.operators.holders import lowest_holders


@pytest.mark.parametrize("crowded", [None, [], ["a"]])
@pytest.mark.parametrize("stretch", [1, 10 ** 10])
def test_lowest_holders_whatever_the_number_of_spans(spark, crowded, stretch):
    rnd = random.Random(3)
    holds = []
    for who in range(60):
        since = rnd.choice([0, rnd.randrange(1, 90)])
        holds.append((rnd.choice("ab"), who, since * stretch, rnd.choice([None, (since + rnd.randrange(1, 60)) * stretch])))
    probes = [(k, t * stretch) for k in "abc" for t in range(1, 151)]
    want = {(k, t, min(ids)) for k, t in probes
            if (ids := [w for key, w, since, until in holds if key == k and since < t and (until is None or t <= until)])}
    got = lowest_holders(spark.createDataFrame(holds, "key string, who bigint, since bigint, until bigint"),
                         spark.createDataFrame(probes, "key string, turn bigint"), 150 * stretch, 7, crowded)
    assert {tuple(r) for r in got.collect()} == want
