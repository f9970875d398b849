"""The inventory tells refreshed Silver partitions from those left by the first run."""

from datetime import datetime, timezone

from letralake.plans import pipeline as P
from letralake.sources.landed import load_landing

CUTOFF = datetime(2025, 7, 1, tzinfo=timezone.utc)


def test_inventory_names_the_partitions_of_the_second_run(spark, data_dir, scratch):
    tables = load_landing(spark, f"{data_dir}/sf0.001")
    inventory = P.refreshed_partitions(tables, f"{scratch}/lake", CUTOFF).collect()
    rows = {}
    for r in P.read_silver(spark, f"{scratch}/lake").select("ano", "uf", "co_municipio").collect():
        rows.setdefault((r.ano, r.uf), []).append(r.co_municipio)
    assert {(r.ano, r.uf): (r.linhas, r.municipios) for r in inventory} == {
        key: (len(codes), len(set(codes))) for key, codes in rows.items()}
    second = P.build_silver(P.files_landed(tables, after=CUTOFF), f"{scratch}/second")
    expected = {(r.ano, r.uf) for r in second.select("ano", "uf").distinct().collect()}
    assert {(r.ano, r.uf) for r in inventory if r.renovada} == expected
    assert len(inventory) == len(rows)
