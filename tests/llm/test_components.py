"""Connected components on graphs made up here."""

import re

import pytest

from barsmith.llm import components as module


@pytest.fixture()
def rounds(monkeypatch):
    """Counts the lookups; three or four make a round."""
    calls, plain = [], module.look_up
    monkeypatch.setattr(module, "look_up", lambda *a: calls.append(1) or plain(*a))
    return calls


def test_a_long_chain_a_star_and_a_pair(spark, rounds):
    chain, star = [(i, i + 1) for i in range(400)], [(1000, i) for i in range(1001, 3000)]
    edges = spark.createDataFrame([*chain, *star, (5001, 5000)], "a long, b long")
    found = {r["node"]: r["root"] for r in module.components(edges).collect()}
    assert found == {**{i: 0 for i in range(401)}, **{i: 1000 for i in range(1000, 3000)}, 5000: 5000, 5001: 5000}
    assert len(rounds) <= 4 * 10


def test_frequent_keys_lose_no_rows(spark, monkeypatch):
    monkeypatch.setattr(module, "FEW_ROWS", 0)
    rows = spark.createDataFrame([(0 if i % 2 else i, i) for i in range(5000)], "k long, v long").checkpoint()
    table = spark.createDataFrame([(i, -i) for i in range(0, 5000, 4)], "k long, w long")
    expected = {(0 if i % 2 else i, i) for i in range(5000)}
    assert {(r["k"], r["v"]) for r in module.look_up(rows, table, "k", "left").collect()} == expected
    assert {(r["k"], r["v"], r["w"]) for r in module.look_up(rows, table, "k").collect()} == {(k, v, -k) for k, v in expected if k % 4 == 0}


def test_the_expected_size_does_not_grow_with_the_rounds(spark, capsys):
    edges = spark.range(3000).selectExpr("id as a", "id + 1 as b")
    module.components(edges).explain("cost")
    powers = [int(power) for power in re.findall(r"sizeInBytes=[^,)]*E\+(\d+)", capsys.readouterr().out)]
    # Each round may add some digits. It must not multiply their number, which gives thousands here.
    assert max(powers, default=0) < 500
