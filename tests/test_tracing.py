"""Provenance, recovered codes, implausible rates and model features. All rows are made up for the test."""

import pytest

from letralake.operators import tracing as T
from letralake.plans import pipeline as P
from tests.landing import build, rows_of

HEADER = "co_municipio;no_municipio;uf;ano;taxa_alfabetizacao"
RESULTS, TARGETS = "landing/indicador_alfabetizacao", "landing/metas_compromisso"


def _file(name, *lines):
    return f"{RESULTS}/{name}.csv", HEADER, rows_of(HEADER, lines)


def _targets(name, *lines):
    header = "co_municipio;ano;meta_alfabetizacao"
    return f"{TARGETS}/{name}.csv", header, rows_of(header, lines)


def _rows(frame):
    return sorted((tuple(r) for r in frame.collect()), key=str)


def test_provenance_of_observed_and_filled_values(spark):
    tables = build(spark, [
        _file("a", "1000001;Vila;SP;2020;80", "1000002;Serra;SP;2020;NA", "1000003;Mar;RJ;2020;NA",
              "1000001;Vila;SP;2020;60", "12;Curto;SP;2020;1"),
        _file("b", "1000001;Vila;SP;2020;NA"),
        _targets("m", "1000001;2020;50", "1000002;2020;NA", "1000009;2020;70"),
        _targets("n", "1000003;2020;NA")])
    a, b, m, n = (f"{RESULTS}/a.csv", f"{RESULTS}/b.csv", f"{TARGETS}/m.csv", f"{TARGETS}/n.csv")
    found = T.result_provenance(tables)
    # File a's state median is that of 60 and 1; its file median also counts the filled value.
    assert _rows(found) == sorted([
        (a, 4, m, 1, "1000001", 2020, 60.0, "observada", 50.0, "observada"),
        (a, 2, m, 2, "1000002", 2020, 30.5, "mediana_uf", 60.0, "mediana_arquivo"),
        (a, 3, n, 1, "1000003", 2020, 30.5, "mediana_arquivo", None, "ausente"),
        (b, 1, m, 1, "1000001", 2020, None, "ausente", 50.0, "observada")], key=str)
    silver = P.silver_rows(tables).select("co_municipio", "ano", "taxa_alfabetizacao", "meta_alfabetizacao")
    assert _rows(silver) == _rows(found.select(*silver.columns))


def test_codes_recovered_by_name_and_state(spark):
    tables = build(spark, [
        _file("a", "1000001;Vila;SP;2020;80", "1000001;VILA ;SP;2021;80", "1000002;Serra;SP;2020;1",
              "1000003;Serra;SP;2020;1", "1000004;Serra;RJ;2020;1"),
        _file("b", "12; vila;sp;2020;1", "12;Vila;SP;2022;1", ";Vila;SP;x;1", "100000A;Serra;SP;2020;1",
              "1000004.0;Serra;RJ;2020;1", "9;Vila;RJ;2020;1", "8;;SP;2020;1", " 1000001 ;Vila;SP;2020;1")])
    found = {r.line_no: tuple(r)[2:] for r in T.recover_invalid_codes(tables).collect()}
    assert found.pop(3)[1:] == (None, 1, "1000001", None)
    assert found == {
        1: ("12", 2020, 1, "1000001", True), 2: ("12", 2022, 1, "1000001", False), 4: ("100000A", 2020, 2, None, None),
        5: ("1000004.0", 2020, 1, "1000004", True), 6: ("9", 2020, 0, None, None), 7: ("8", 2020, 0, None, None)}


def test_rates_out_of_line_with_their_history(spark):
    steady = [f"1000001;Vila;SP;{2010 + i};{rate}" for i, rate in enumerate((50, 51, 52, 53, 90))]
    flat = [f"1000002;Mar;SP;{2010 + i};{rate}" for i, rate in enumerate((40, 40, 40, 40.5))]
    few = ["1000003;Rio;SP;2010;1", "1000003;Rio;SP;2011;99"]
    tables = build(spark, [_file("a", *steady, *flat, *few), _file("b", "1000001;Vila;SP;2010;10"),
                           _file("c", "1000001;Vila;SP;2013;54")])
    assert _rows(T.implausible_results(tables)) == [
        ("1000001", 2010, 10.0, 52.0, 2.0, f"{RESULTS}/b.csv"), ("1000001", 2014, 90.0, 52.0, 2.0, f"{RESULTS}/a.csv"),
        ("1000002", 2013, 40.5, 40.0, 0.0, f"{RESULTS}/a.csv")]


def test_features_use_earlier_years_only(spark):
    def features(last_rate):
        tables = build(spark, [
            _file("a", "1000001;Vila;SP;2018;40", "1000001;Vila;SP;2020;60", f"1000001;Vila;SP;2021;{last_rate}",
                  "1000002;Serra;SP;2020;80"),
            _targets("m", "1000001;2018;50", "1000001;2020;55", "1000001;2021;70", "1000001;2022;75", "1000009;2021;5")])
        return {(r.co_municipio, r.ano): tuple(r)[2:] for r in T.attainment_features(tables).collect()}

    found = features(65)
    assert found == {
        ("1000001", 2018): (50.0, False, 0, None, None, None, 0, 0, None),
        ("1000001", 2020): (55.0, True, 1, 2018, 40.0, 40.0, 1, 0, None),
        ("1000001", 2021): (70.0, False, 2, 2020, 60.0, 50.0, 2, 1, 70.0),
        ("1000001", 2022): (75.0, None, 3, 2021, 65.0, pytest.approx(55.0), 3, 1, 65.0),
        ("1000009", 2021): (5.0, None, 0, None, None, None, 0, 0, None)}
    changed = features(90)
    assert {k for k in found if found[k][2:] != changed[k][2:]} == {("1000001", 2022)}
