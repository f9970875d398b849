"""Peers of similar size, against a comparison of all pairs. All rows are made up for the test."""

import random

import pytest

from letralake.operators import peers
from tests.landing import build, rows_of


def test_peers_equal_those_of_all_pairs(spark):
    rng = random.Random(11)
    rows = [(f"{1000000 + i}", 2024, float(rng.choice((0, 1, 9, 10, 11, 90, 99, 100, 110, rng.randrange(2000), -5))),
             float(rng.choice((50, 60, 101, rng.randrange(100))))) for i in range(300)]
    found = peers.peer_comparison(spark.createDataFrame(
        rows, "co_municipio string, ano int, qt_alunos_avaliados double, taxa_alfabetizacao double"))
    expected = {}
    for code, year, size, rate in rows:
        near = [r for c, _, p, r in rows if c != code and 10 * abs(p - size) <= size]
        expected[code] = (year, size, rate, len(near), pytest.approx(sum(near) / len(near)) if near else None,
                          sum(r > rate for r in near))
    assert {r[0]: tuple(r)[1:] for r in found.collect()} == expected


def test_only_the_latest_file_of_the_latest_year_counts(spark):
    header = "co_municipio;no_municipio;uf;ano;taxa_alfabetizacao;qt_alunos_avaliados"
    files = {"a": ["1000001;Vila;SP;2020;80;100", "1000002;Mar;SP;2020;70;105", "1000003;Rio;SP;2019;1;100"],
             "b": ["1000001;Vila;SP;2020;60;100"]}
    tables = build(spark, [(f"landing/indicador_alfabetizacao/{n}.csv", header, rows_of(header, lines))
                           for n, lines in files.items()])
    assert sorted(tuple(r) for r in peers.peer_comparison(peers.latest_results(tables)).collect()) == [
        ("1000001", 2020, 100.0, 60.0, 1, 70.0, 1), ("1000002", 2020, 105.0, 70.0, 1, 60.0, 0)]
    assert peers.peer_comparison(peers.latest_results(build(spark, [
        ("landing/indicador_alfabetizacao/e.csv", header, rows_of(header, ["1;x;SP;2020;1;1"]))]))).collect() == []
