"""Column names and layouts of the literacy lake.

The jobs are written against these specs rather than literal names, so the
same cleaning chain serves the indicator and the target files.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass, field, replace

# Branch labels given by routing on the file path.
INDICATOR = "indicador"
TARGETS = "metas"
IGNORED = "ignorado"

# Path substrings that route a landed CSV to each branch; the indicator test wins.
INDICATOR_MARKER = "indicador_alfabetizacao"
TARGETS_MARKER = "metas_compromisso"

CODE = "co_municipio"
YEAR = "ano"
STATE = "uf"
NAME = "no_municipio"
RATE = "taxa_alfabetizacao"
TARGET = "meta_alfabetizacao"
GAP = "diferenca_meta"
MET = "atingiu_meta"
PROCESSED = "processado_em"

# Helper columns attached at the scan and dropped once a file is cleaned.
SOURCE_FILE = "source_file"
LINE_NO = "line_no"
FILE_ID = "file_id"

# Names of the Silver table and the four Gold datasets.
SILVER_TABLE = "alfabetizacao_integrado"
GOLD_MUNICIPALITY_YEAR = "indicador_municipio_ano"
GOLD_STATE_TREND = "evolucao_temporal_uf"
GOLD_TARGET_COMPARISON = "comparacao_meta_resultado"
GOLD_RANKING = "ranking_municipios"
GOLD_DATASETS = (
    GOLD_MUNICIPALITY_YEAR, GOLD_STATE_TREND, GOLD_TARGET_COMPARISON, GOLD_RANKING,
)

# Status labels of the target comparison.
STATUS_MET = "META_ATINGIDA"
STATUS_BELOW = "ABAIXO_DA_META"
STATUS_UNKNOWN = "SEM_META"


@dataclass(frozen=True)
class FileSpec:
    """What one kind of landed CSV holds and how it is cleaned."""

    branch: str
    columns: tuple[str, ...]          # text columns of the raw row table, in order
    measures: tuple[str, ...]         # numeric measures, imputed with medians
    categorical: tuple[str, ...]      # text columns filled with NOT_INFORMED
    group: str | None                 # column of the first (per-group) median pass
    output: tuple[str, ...] = field(default=())  # cleaned columns, in order


INDICATOR_SPEC = FileSpec(
    branch=INDICATOR,
    columns=(CODE, NAME, STATE, YEAR, RATE, "observacao", "qt_alunos_avaliados",
             "tx_participacao", "media_proficiencia"),
    measures=(RATE, "qt_alunos_avaliados", "tx_participacao", "media_proficiencia"),
    categorical=(NAME, STATE, "observacao"),
    group=STATE,
    output=(CODE, NAME, STATE, YEAR, RATE, "observacao", "qt_alunos_avaliados",
            "tx_participacao", "media_proficiencia", PROCESSED),
)

TARGET_SPEC = FileSpec(
    branch=TARGETS,
    columns=(CODE, YEAR, TARGET),
    measures=(TARGET,),
    categorical=(),
    group=None,
    output=(CODE, YEAR, TARGET, PROCESSED),
)

# Results as delivered in raw files, which may carry further columns.
DELIVERED_RESULTS_SPEC = FileSpec(
    branch=INDICATOR,
    columns=(CODE, NAME, STATE, YEAR, RATE, "observacao", "tx_aprovacao", "rede"),
    measures=(RATE, "tx_aprovacao"),
    categorical=(NAME, STATE, "observacao", "rede"),
    group=STATE,
    output=(CODE, NAME, STATE, YEAR, RATE, "observacao", "tx_aprovacao", "rede", PROCESSED),
)

# Columns whose names start like this hold measures; all others hold text.
MEASURE_PREFIXES = ("taxa_", "tx_", "qt_", "media_", "meta_")


def with_extra_columns(spec: FileSpec, names: Iterable[str]) -> FileSpec:
    """``spec`` with the columns in ``names`` that it lacks: measures first, then
    texts. Names that the lake itself gives to columns are left out."""
    own = {SOURCE_FILE, LINE_NO, FILE_ID, PROCESSED, GAP, MET}
    extra = sorted(set(names) - set(spec.columns) - own)
    measures = tuple(n for n in extra if n.startswith(MEASURE_PREFIXES))
    texts = tuple(n for n in extra if n not in measures)
    return replace(spec, columns=spec.columns + measures + texts, measures=spec.measures + measures,
                   categorical=spec.categorical + texts,
                   output=spec.output[:-1] + measures + texts + spec.output[-1:])


def with_columns_only(spec: FileSpec, names: Iterable[str]) -> FileSpec:
    """``spec`` for results that need only these of its columns. Its keys and the
    column that groups its medians stay."""
    wanted = {CODE, YEAR, PROCESSED, spec.group, *names}
    kept = {f: tuple(c for c in getattr(spec, f) if c in wanted)
            for f in ("columns", "measures", "categorical", "output")}
    return replace(spec, **kept)


# What analyses of literacy rates need of the results.
RATE_SPEC = with_columns_only(INDICATOR_SPEC, [RATE])

SPECS = {INDICATOR: INDICATOR_SPEC, TARGETS: TARGET_SPEC}

# Silver columns, in order, as produced by the integration join.
SILVER_COLUMNS = (
    CODE, NAME, STATE, YEAR, RATE, "observacao", "qt_alunos_avaliados",
    "tx_participacao", "media_proficiencia", f"{PROCESSED}_indicador", TARGET,
    f"{PROCESSED}_meta", GAP, MET,
)

SILVER_DDL = (
    "co_municipio string, no_municipio string, uf string, ano int, "
    "taxa_alfabetizacao double, observacao string, qt_alunos_avaliados double, "
    "tx_participacao double, media_proficiencia double, "
    "processado_em_indicador timestamp, meta_alfabetizacao double, "
    "processado_em_meta timestamp, diferenca_meta double, atingiu_meta boolean"
)
