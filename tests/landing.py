"""Build small landing tables in memory for tests.

All rows here are made up for the tests.
"""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from letralake.sources.landed import LandingTables

IND_COLS = ("co_municipio", "no_municipio", "uf", "ano", "taxa_alfabetizacao", "observacao",
            "qt_alunos_avaliados", "tx_participacao", "media_proficiencia")
TGT_COLS = ("co_municipio", "ano", "meta_alfabetizacao")

LANDED_DDL = ("file_id bigint, path string, size_bytes bigint, modified_at timestamp, "
              "header_line string, file_format string")
ARCHIVE_DDL = "file_id bigint, member_path string, is_dir boolean, size_bytes bigint, modified_at timestamp"
IND_DDL = "source_file string, line_no bigint, file_id bigint, " + ", ".join(f"{c} string" for c in IND_COLS)
TGT_DDL = "source_file string, line_no bigint, file_id bigint, " + ", ".join(f"{c} string" for c in TGT_COLS)

T0 = datetime(2024, 1, 1, tzinfo=timezone.utc)


def build(spark, files, archives=()):
    """``files``: list of (path, header_line, rows) where rows are dicts of
    normalised column name -> text. Returns LandingTables."""
    landed, ind, tgt = [], [], []
    for i, (path, header, rows) in enumerate(files, start=1):
        fmt = path.rsplit(".", 1)[-1]
        size = 0 if header is None and not rows else 100 + 10 * len(rows)
        landed.append((i, path, size, T0 + timedelta(days=i), header, fmt))
        for n, row in enumerate(rows, start=1):
            if "metas_compromisso" in path and "indicador_alfabetizacao" not in path:
                tgt.append((path, n, i) + tuple(row.get(c) for c in TGT_COLS))
            else:
                ind.append((path, n, i) + tuple(row.get(c) for c in IND_COLS))
    return LandingTables(
        landed=spark.createDataFrame(landed, LANDED_DDL),
        archives=spark.createDataFrame(list(archives), ARCHIVE_DDL),
        indicator_rows=spark.createDataFrame(ind, IND_DDL),
        target_rows=spark.createDataFrame(tgt, TGT_DDL),
    )


def rows_of(header: str, lines: list[str]) -> list[dict]:
    """Rows of a ';' CSV body under ``header`` (already normalised names)."""
    names = header.split(";")
    out = []
    for line in lines:
        values = line.split(";")
        out.append({n: v for n, v in zip(names, values)})
    return out
