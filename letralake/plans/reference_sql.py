"""DuckDB statements stating what the jobs return, used as tests.

Each statement runs over the landing tables registered as views under their
names (``landed_files``, ``archive_entries``, ``literacy_rows``,
``target_rows``). They are written independently of the Spark plans — row
by row with window medians and joins — so that agreement is evidence.
"""

from __future__ import annotations

from letralake.functions.text import ACCENTED, NULL_TOKENS, PLAIN

_TOKENS = ", ".join("'" + t.replace("'", "''") + "'" for t in NULL_TOKENS)
_NUM = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?"
_MEASURES = ("taxa_alfabetizacao", "qt_alunos_avaliados", "tx_participacao", "media_proficiencia")
_IND_COLS = ("co_municipio", "no_municipio", "uf", "ano", "taxa_alfabetizacao", "observacao",
             "qt_alunos_avaliados", "tx_participacao", "media_proficiencia")
_TEXT_FILL = ("no_municipio", "uf", "observacao")


def _tok(c: str) -> str:
    return f"CASE WHEN {c} IN ({_TOKENS}) THEN NULL ELSE {c} END"


def _strip(x: str) -> str:
    return f"regexp_replace({x}, '^\\s+|\\s+$', '', 'g')"


def _isnum(x: str) -> str:
    return f"regexp_full_match({x}, '{_NUM}')"


def _parse(x: str) -> str:
    return (f"CASE WHEN {_isnum(x)} AND isfinite(TRY_CAST({x} AS DOUBLE)) "
            f"THEN TRY_CAST({x} AS DOUBLE) END")


def _year(x: str) -> str:
    return f"TRY_CAST(trunc({_parse(_strip(x))}) AS INTEGER)"


def _norm(x: str) -> str:
    return (f"regexp_replace(translate(replace(lower({_strip(x)}), ' ', '_'), "
            f"'{ACCENTED}', '{PLAIN}'), '[^a-z0-9_]', '_', 'g')")

_FILES = f"""
files AS (
  SELECT file_id, path, modified_at, size_bytes, header_line,
         CASE WHEN contains(path, 'indicador_alfabetizacao') THEN 'indicador'
              WHEN contains(path, 'metas_compromisso') THEN 'metas' ELSE 'ignorado' END AS ramo,
         CASE WHEN header_line IS NOT NULL
              THEN list_transform(string_split(header_line, ';'), lambda x: {_norm('x')}) END AS cols
  FROM landed_files WHERE suffix(path, '.csv')),
acc AS (
  SELECT * FROM files
  WHERE size_bytes > 0 AND header_line IS NOT NULL
    AND list_contains(cols, 'co_municipio') AND list_contains(cols, 'ano'))"""


def _ind_chain(decimal_comma: bool = False) -> str:
    num = _NUM.replace(r"\.", "[.,]") if decimal_comma else _NUM

    def isnum(x: str) -> str:
        return f"regexp_full_match({x}, '{num}')"

    def parse(x: str) -> str:
        v = f"replace({x}, ',', '.')" if decimal_comma else x
        return (f"CASE WHEN {isnum(x)} AND isfinite(TRY_CAST({v} AS DOUBLE)) "
                f"THEN TRY_CAST({v} AS DOUBLE) END")

    raw_cols = ", ".join(f"{_tok('r.' + c)} AS {c}" for c in _IND_COLS)
    flags = ", ".join(f"list_contains(a.cols, '{c}') AS h_{c}" for c in _TEXT_FILL)
    types = ", ".join(f"bool_and({m} IS NULL OR {isnum(m)}) AS n_{m}" for m in _MEASURES)
    keyed_cols = ", ".join(
        f"{_strip('co_municipio')} AS co_municipio" if c == "co_municipio"
        else f"{_year('ano')} AS ano" if c == "ano" else c for c in _IND_COLS)
    parsed_cols = ", ".join(parse(c) + f" AS {c}" if c in _MEASURES else c for c in _IND_COLS)
    med1 = ", ".join(f"median({m}) AS g_{m}" for m in _MEASURES)
    fill1 = ", ".join(
        f"coalesce(p.{c}, CASE WHEN t.n_{c} THEN g.g_{c} END) AS {c}" if c in _MEASURES else f"p.{c}"
        for c in _IND_COLS)
    med2 = ", ".join(f"median({m}) AS f_{m}" for m in _MEASURES)
    fill2 = ", ".join(
        f"coalesce(p.{c}, CASE WHEN t.n_{c} THEN h.f_{c} END) AS {c}" if c in _MEASURES else f"p.{c}"
        for c in _IND_COLS)
    text = ", ".join(
        f"CASE WHEN {c} IS NULL AND h_{c} THEN 'NAO_INFORMADO' ELSE {c} END AS {c}"
        if c in _TEXT_FILL else c for c in _IND_COLS)
    hcols = ", ".join(f"p.h_{c}" for c in _TEXT_FILL)
    return f"""{_FILES},
ind_raw AS (
  SELECT r.source_file, r.line_no, {raw_cols}, {flags}
  FROM literacy_rows r JOIN acc a ON r.file_id = a.file_id WHERE a.ramo = 'indicador'),
ind_types AS (SELECT source_file, {types} FROM ind_raw GROUP BY source_file),
ind_keyed AS (SELECT source_file, line_no, {keyed_cols}, h_no_municipio, h_uf, h_observacao FROM ind_raw),
ind_dd AS (
  SELECT * FROM ind_keyed
  QUALIFY row_number() OVER (PARTITION BY source_file, co_municipio, ano ORDER BY line_no DESC) = 1),
ind_p AS (SELECT source_file, line_no, {parsed_cols}, h_no_municipio, h_uf, h_observacao FROM ind_dd),
ind_g AS (SELECT source_file, uf, {med1} FROM ind_p WHERE uf IS NOT NULL GROUP BY source_file, uf),
ind_f1 AS (
  SELECT p.source_file, p.line_no, {fill1}, {hcols}
  FROM ind_p p JOIN ind_types t ON p.source_file = t.source_file
  LEFT JOIN ind_g g ON p.source_file = g.source_file AND p.uf = g.uf),
ind_h AS (SELECT source_file, {med2} FROM ind_f1 GROUP BY source_file),
ind_f2 AS (
  SELECT p.source_file, p.line_no, {fill2}, {hcols}
  FROM ind_f1 p JOIN ind_types t ON p.source_file = t.source_file
  JOIN ind_h h ON p.source_file = h.source_file),
ind_text AS (SELECT source_file, line_no, {text} FROM ind_f2),
ind_clean AS (
  SELECT * FROM ind_text
  WHERE regexp_full_match(co_municipio, '[0-9]{{7}}') AND ano IS NOT NULL)"""


_TGT_CHAIN = f"""
tgt_raw AS (
  SELECT r.source_file, r.line_no, {_tok('r.co_municipio')} AS co_municipio, {_tok('r.ano')} AS ano,
         {_tok('r.meta_alfabetizacao')} AS meta_alfabetizacao
  FROM target_rows r JOIN acc a ON r.file_id = a.file_id WHERE a.ramo = 'metas'),
tgt_types AS (
  SELECT source_file, bool_and(meta_alfabetizacao IS NULL OR {_isnum('meta_alfabetizacao')}) AS num
  FROM tgt_raw GROUP BY source_file),
tgt_dd AS (
  SELECT source_file, line_no, {_strip('co_municipio')} AS co_municipio, {_year('ano')} AS ano,
         {_parse('meta_alfabetizacao')} AS meta_alfabetizacao
  FROM tgt_raw
  QUALIFY row_number() OVER (PARTITION BY source_file, {_strip('co_municipio')}, {_year('ano')}
                             ORDER BY line_no DESC) = 1),
tgt_h AS (SELECT source_file, median(meta_alfabetizacao) AS med FROM tgt_dd GROUP BY source_file),
tgt_clean AS (
  SELECT d.source_file, d.line_no, d.co_municipio, d.ano,
         coalesce(d.meta_alfabetizacao, CASE WHEN t.num THEN h.med END) AS meta_alfabetizacao
  FROM tgt_dd d JOIN tgt_types t ON d.source_file = t.source_file
  JOIN tgt_h h ON d.source_file = h.source_file
  WHERE regexp_full_match(d.co_municipio, '[0-9]{{7}}') AND d.ano IS NOT NULL)"""

_SILVER_CHAIN = f"""{_ind_chain()},{_TGT_CHAIN},
silver AS (
  SELECT i.co_municipio, i.no_municipio, i.uf, i.ano, i.taxa_alfabetizacao, i.observacao,
         i.qt_alunos_avaliados, i.tx_participacao, i.media_proficiencia,
         t.meta_alfabetizacao,
         i.taxa_alfabetizacao - t.meta_alfabetizacao AS diferenca_meta,
         coalesce(i.taxa_alfabetizacao - t.meta_alfabetizacao >= 0, false) AS atingiu_meta
  FROM ind_clean i LEFT JOIN tgt_clean t ON i.co_municipio = t.co_municipio AND i.ano = t.ano
  WHERE EXISTS (SELECT 1 FROM tgt_clean)),
latest AS (SELECT * FROM silver WHERE ano = (SELECT max(ano) FROM silver))"""


def _round2(x: str) -> str:
    return f"round_even(({x}) * 100, 0) / 100"


CLEAN_INDICATOR_SQL = f"""WITH {_ind_chain()}
SELECT co_municipio, no_municipio, uf, ano, taxa_alfabetizacao, observacao, qt_alunos_avaliados,
       tx_participacao, media_proficiencia, CAST(NULL AS TIMESTAMP) AS processado_em
FROM ind_clean"""

CLEAN_INDICATOR_DECIMAL_COMMA_SQL = f"""WITH {_ind_chain(decimal_comma=True)}
SELECT co_municipio, no_municipio, uf, ano, taxa_alfabetizacao, observacao, qt_alunos_avaliados,
       tx_participacao, media_proficiencia, CAST(NULL AS TIMESTAMP) AS processado_em
FROM ind_clean"""

CLEAN_TARGETS_SQL = f"""WITH {_FILES},{_TGT_CHAIN}
SELECT co_municipio, ano, meta_alfabetizacao, CAST(NULL AS TIMESTAMP) AS processado_em FROM tgt_clean"""

DEDUPE_KEEP_LAST_SQL = f"""WITH {_ind_chain()}
SELECT source_file, line_no, {", ".join(_IND_COLS)} FROM ind_dd"""

VALIDATE_CODE_SQL = f"""WITH {_ind_chain()}
SELECT source_file, line_no, {", ".join(_IND_COLS)} FROM ind_clean"""

INTEGRATE_TARGETS_SQL = f"""WITH {_SILVER_CHAIN}
SELECT co_municipio, no_municipio, uf, ano, taxa_alfabetizacao, observacao, qt_alunos_avaliados,
       tx_participacao, media_proficiencia, CAST(NULL AS TIMESTAMP) AS processado_em_indicador,
       meta_alfabetizacao, CAST(NULL AS TIMESTAMP) AS processado_em_meta, diferenca_meta, atingiu_meta
FROM silver"""

GOLD_MUNICIPALITY_YEAR_SQL = f"""WITH {_SILVER_CHAIN}
SELECT co_municipio, no_municipio, uf, ano, taxa_alfabetizacao, meta_alfabetizacao,
       diferenca_meta, atingiu_meta FROM silver"""

GOLD_STATE_TREND_SQL = f"""WITH {_SILVER_CHAIN}
SELECT uf, ano, {_round2('CAST(avg(CAST(taxa_alfabetizacao AS DECIMAL(38,10))) AS DOUBLE)')} AS taxa_media,
       min(taxa_alfabetizacao) AS taxa_minima, max(taxa_alfabetizacao) AS taxa_maxima,
       CAST(count(DISTINCT co_municipio) AS BIGINT) AS qtd_municipios,
       CAST(count(*) FILTER (WHERE atingiu_meta) AS BIGINT) AS municipios_na_meta
FROM silver WHERE uf IS NOT NULL AND ano IS NOT NULL GROUP BY uf, ano ORDER BY uf, ano"""

NATIONAL_TREND_SQL = f"""WITH {_SILVER_CHAIN}
SELECT ano, {_round2('CAST(avg(CAST(taxa_alfabetizacao AS DECIMAL(38,10))) AS DOUBLE)')} AS taxa_media,
       min(taxa_alfabetizacao) AS taxa_minima, max(taxa_alfabetizacao) AS taxa_maxima,
       CAST(count(DISTINCT co_municipio) AS BIGINT) AS qtd_municipios,
       CAST(count(*) FILTER (WHERE atingiu_meta) AS BIGINT) AS municipios_na_meta
FROM silver WHERE ano IS NOT NULL GROUP BY ano ORDER BY ano"""

GOLD_TARGET_COMPARISON_SQL = f"""WITH {_SILVER_CHAIN}
SELECT co_municipio, no_municipio, uf, ano, taxa_alfabetizacao, meta_alfabetizacao, diferenca_meta,
       CASE WHEN atingiu_meta THEN 'META_ATINGIDA' WHEN NOT atingiu_meta THEN 'ABAIXO_DA_META'
            ELSE 'SEM_META' END AS status
FROM latest ORDER BY diferenca_meta ASC NULLS LAST, co_municipio"""

GOLD_TARGET_COMPARISON_UNKNOWN_NULL_SQL = f"""WITH {_SILVER_CHAIN}
SELECT co_municipio, no_municipio, uf, ano, taxa_alfabetizacao, meta_alfabetizacao, diferenca_meta,
       CASE WHEN diferenca_meta >= 0 THEN 'META_ATINGIDA' WHEN diferenca_meta < 0 THEN 'ABAIXO_DA_META'
            ELSE 'SEM_META' END AS status
FROM latest ORDER BY diferenca_meta ASC NULLS LAST, co_municipio"""

GOLD_RANKING_SQL = f"""WITH {_SILVER_CHAIN}
SELECT co_municipio, no_municipio, uf, ano, taxa_alfabetizacao, observacao, qt_alunos_avaliados,
       tx_participacao, media_proficiencia, CAST(NULL AS TIMESTAMP) AS processado_em_indicador,
       meta_alfabetizacao, CAST(NULL AS TIMESTAMP) AS processado_em_meta, diferenca_meta, atingiu_meta,
       CASE WHEN taxa_alfabetizacao IS NOT NULL THEN CAST(rank() OVER (
            PARTITION BY taxa_alfabetizacao IS NULL ORDER BY taxa_alfabetizacao DESC) AS BIGINT) END
         AS ranking_nacional,
       CASE WHEN taxa_alfabetizacao IS NOT NULL AND uf IS NOT NULL THEN CAST(rank() OVER (
            PARTITION BY uf, taxa_alfabetizacao IS NULL ORDER BY taxa_alfabetizacao DESC) AS BIGINT) END
         AS ranking_estadual
FROM latest ORDER BY ranking_nacional ASC NULLS LAST, co_municipio"""

RANK_ALL_YEARS_SQL = f"""WITH {_SILVER_CHAIN}
SELECT co_municipio, uf, ano, taxa_alfabetizacao,
       CASE WHEN taxa_alfabetizacao IS NOT NULL THEN CAST(rank() OVER (
            PARTITION BY ano, taxa_alfabetizacao IS NULL ORDER BY taxa_alfabetizacao DESC) AS BIGINT) END
         AS ranking_nacional,
       CASE WHEN taxa_alfabetizacao IS NOT NULL AND uf IS NOT NULL THEN CAST(rank() OVER (
            PARTITION BY ano, uf, taxa_alfabetizacao IS NULL ORDER BY taxa_alfabetizacao DESC) AS BIGINT) END
         AS ranking_estadual
FROM silver"""

STATE_ATTAINMENT_SHARE_SQL = f"""WITH {_SILVER_CHAIN}
SELECT uf, ano, CAST(count(meta_alfabetizacao) AS BIGINT) AS com_meta,
       CAST(count(*) FILTER (WHERE atingiu_meta) AS BIGINT) AS na_meta,
       CASE WHEN count(meta_alfabetizacao) > 0
            THEN 100.0 * count(*) FILTER (WHERE atingiu_meta) / count(meta_alfabetizacao) END AS percentual
FROM silver WHERE uf IS NOT NULL AND ano IS NOT NULL GROUP BY uf, ano"""

TARGET_COVERAGE_BY_STATE_SQL = f"""WITH {_SILVER_CHAIN}
SELECT uf, ano, count(DISTINCT co_municipio) AS com_resultado,
       count(DISTINCT co_municipio) FILTER (WHERE meta_alfabetizacao IS NOT NULL) AS com_meta,
       100.0 * count(DISTINCT co_municipio) FILTER (WHERE meta_alfabetizacao IS NOT NULL)
           / count(DISTINCT co_municipio) AS percentual
FROM silver WHERE uf IS NOT NULL AND ano IS NOT NULL AND taxa_alfabetizacao IS NOT NULL GROUP BY uf, ano"""

RATE_CORRELATIONS_SQL = f"""WITH {_SILVER_CHAIN},
pairs AS (SELECT ano, co_municipio, taxa_alfabetizacao AS x, unnest([
              {{'medida': 'qt_alunos_avaliados', 'y': qt_alunos_avaliados}},
              {{'medida': 'tx_participacao', 'y': tx_participacao}},
              {{'medida': 'media_proficiencia', 'y': media_proficiencia}}], recursive := true) FROM silver),
points AS (SELECT ano, medida, co_municipio, avg(x) AS x, avg(y) AS y FROM pairs
           WHERE x IS NOT NULL AND y IS NOT NULL GROUP BY ALL)
SELECT ano, medida, count(*) AS municipios,
       CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) END AS correlacao
FROM points GROUP BY ano, medida"""

MUNICIPALITY_REGISTER_SQL = f"""WITH {_ind_chain()},
forms AS (SELECT co_municipio, ano, upper({_strip("no_municipio")}) AS nome, upper({_strip("uf")}) AS estado
          FROM ind_clean),
names AS (SELECT co_municipio, nome, count(*) AS n FROM forms
          WHERE nome NOT IN ('', 'NAO_INFORMADO') GROUP BY ALL),
states AS (SELECT co_municipio, estado, count(*) AS n FROM forms
           WHERE estado NOT IN ('', 'NAO_INFORMADO') GROUP BY ALL)
SELECT co_municipio,
       (SELECT nome FROM names n WHERE n.co_municipio = f.co_municipio ORDER BY n.n DESC, nome LIMIT 1) AS no_municipio,
       (SELECT estado FROM states s WHERE s.co_municipio = f.co_municipio ORDER BY s.n DESC, estado LIMIT 1) AS uf,
       (SELECT count(*) FROM names n WHERE n.co_municipio = f.co_municipio) AS nomes,
       (SELECT count(*) FROM states s WHERE s.co_municipio = f.co_municipio) AS ufs,
       min(ano) AS primeiro_ano, max(ano) AS ultimo_ano
FROM forms f GROUP BY co_municipio"""

MUNICIPALITY_RATE_CHANGE_SQL = f"""WITH {_SILVER_CHAIN},
yr AS (SELECT co_municipio, ano, avg(taxa_alfabetizacao) AS taxa FROM silver
       WHERE taxa_alfabetizacao IS NOT NULL GROUP BY co_municipio, ano)
SELECT co_municipio, ano, taxa,
       lag(ano) OVER (PARTITION BY co_municipio ORDER BY ano) AS ano_anterior,
       taxa - lag(taxa) OVER (PARTITION BY co_municipio ORDER BY ano) AS variacao
FROM yr"""

UNMATCHED_TARGETS_SQL = f"""WITH {_ind_chain()},{_TGT_CHAIN}
SELECT t.co_municipio, t.ano, t.meta_alfabetizacao FROM tgt_clean t
WHERE NOT EXISTS (SELECT 1 FROM ind_clean i WHERE i.co_municipio = t.co_municipio AND i.ano = t.ano)"""

STATE_RATE_GINI_SQL = f"""WITH {_SILVER_CHAIN},
v AS (SELECT uf, ano, co_municipio, avg(taxa_alfabetizacao) AS x FROM silver
      WHERE uf IS NOT NULL AND ano IS NOT NULL AND taxa_alfabetizacao IS NOT NULL
      GROUP BY uf, ano, co_municipio),
s AS (SELECT uf, ano, x, row_number() OVER (PARTITION BY uf, ano ORDER BY x) AS i,
             count(*) OVER (PARTITION BY uf, ano) AS n, avg(x) OVER (PARTITION BY uf, ano) AS mean
      FROM v)
SELECT uf, ano, CAST(max(n) AS BIGINT) AS n,
       CASE WHEN max(n) = 1 THEN 0.0 WHEN max(mean) = 0 THEN NULL
            ELSE sum((2 * i - n - 1) * x) / (max(n) * max(n) * max(mean)) END AS gini
FROM s GROUP BY uf, ano"""

FORECAST_NEXT_YEAR_RATE_SQL = f"""WITH {_SILVER_CHAIN},
yr AS (SELECT co_municipio, ano, avg(taxa_alfabetizacao) AS taxa FROM silver
       WHERE taxa_alfabetizacao IS NOT NULL GROUP BY co_municipio, ano),
fit AS (SELECT co_municipio, count(*) AS anos, regr_slope(taxa, ano) AS b, regr_intercept(taxa, ano) AS a
        FROM yr GROUP BY co_municipio HAVING count(*) >= 3)
SELECT co_municipio, CAST(anos AS BIGINT) AS anos, b AS inclinacao,
       CAST((SELECT max(ano) FROM silver) + 1 AS INTEGER) AS ano_previsto,
       a + b * ((SELECT max(ano) FROM silver) + 1) AS previsao
FROM fit"""

CLEANING_AUDIT_SQL = f"""WITH {_ind_chain()},{_TGT_CHAIN},
ind AS (
  SELECT source_file, count(*) AS lidas FROM ind_raw GROUP BY source_file),
ind_k AS (
  SELECT source_file, count(*) AS dd,
         count(*) FILTER (WHERE regexp_full_match(co_municipio, '[0-9]{{7}}') AND ano IS NOT NULL) AS ok
  FROM ind_dd GROUP BY source_file),
tgt AS (SELECT source_file, count(*) AS lidas FROM tgt_raw GROUP BY source_file),
tgt_k AS (
  SELECT source_file, count(*) AS dd,
         count(*) FILTER (WHERE regexp_full_match(co_municipio, '[0-9]{{7}}') AND ano IS NOT NULL) AS ok
  FROM tgt_dd GROUP BY source_file)
SELECT source_file, 'indicador' AS ramo, CAST(lidas AS BIGINT) AS linhas_lidas,
       CAST(lidas - dd AS BIGINT) AS duplicatas, CAST(dd - ok AS BIGINT) AS invalidos,
       CAST(ok AS BIGINT) AS mantidas
FROM ind JOIN ind_k USING (source_file)
UNION ALL
SELECT source_file, 'metas', CAST(lidas AS BIGINT), CAST(lidas - dd AS BIGINT),
       CAST(dd - ok AS BIGINT), CAST(ok AS BIGINT)
FROM tgt JOIN tgt_k USING (source_file)"""

ROUTE_BY_PATH_SQL = f"""WITH {_FILES} SELECT path, ramo FROM files"""

NORMALIZE_HEADERS_SQL = f"""
SELECT file_id, CAST(pos AS INTEGER) AS posicao, nome_original,
       {_norm('nome_original')} AS nome
FROM (SELECT file_id, generate_subscripts(string_split(header_line, ';'), 1) AS pos,
             unnest(string_split(header_line, ';')) AS nome_original
      FROM landed_files WHERE suffix(path, '.csv') AND header_line IS NOT NULL)"""

ISOLATE_BAD_FILES_SQL = f"""WITH {_FILES}
SELECT path, ramo,
       CASE WHEN size_bytes = 0 OR header_line IS NULL THEN 'vazio'
            WHEN NOT list_contains(cols, 'co_municipio') THEN 'sem_co_municipio'
            ELSE 'sem_ano' END AS motivo
FROM files
WHERE ramo IN ('indicador', 'metas')
  AND (size_bytes = 0 OR header_line IS NULL OR NOT list_contains(cols, 'co_municipio')
       OR NOT list_contains(cols, 'ano'))"""

DISCOVER_FILES_SQL = """
SELECT path, size_bytes, modified_at FROM landed_files
WHERE starts_with(path, 'landing/') AND (suffix(path, '.csv') OR suffix(path, '.xlsx'))"""

EXPAND_ARCHIVES_SQL = """
SELECT regexp_replace(regexp_extract(l.path, '[^/]*$'), '\\.zip$', '') AS fonte,
       a.member_path AS membro, a.size_bytes AS tamanho_bytes
FROM archive_entries a JOIN landed_files l ON a.file_id = l.file_id
WHERE l.file_format = 'zip' AND NOT a.is_dir"""

HEADER_VARIANTS_REPORT_SQL = f"""WITH {_FILES}
SELECT ramo, array_to_string(cols, ';') AS cabecalho, CAST(count(*) AS BIGINT) AS arquivos,
       list_contains(cols, 'co_municipio') AND list_contains(cols, 'ano') AS completo,
       min(modified_at) AS primeiro
FROM files WHERE header_line IS NOT NULL
GROUP BY ramo, array_to_string(cols, ';'), list_contains(cols, 'co_municipio') AND list_contains(cols, 'ano')"""

CAST_YEAR_SQL = f"""WITH {_FILES}
SELECT r.source_file, r.line_no, {_tok('r.ano')} AS ano_texto, {_year(_tok('r.ano'))} AS ano
FROM literacy_rows r JOIN files f ON r.file_id = f.file_id WHERE f.ramo = 'indicador'
UNION ALL
SELECT r.source_file, r.line_no, {_tok('r.ano')}, {_year(_tok('r.ano'))}
FROM target_rows r JOIN files f ON r.file_id = f.file_id WHERE f.ramo = 'metas'"""

COERCE_NUMERIC_SQL = f"""WITH {_FILES}
SELECT r.source_file, r.line_no, {_parse(_tok('r.taxa_alfabetizacao'))} AS taxa_alfabetizacao
FROM literacy_rows r JOIN files f ON r.file_id = f.file_id WHERE f.ramo = 'indicador'"""

READ_INDICATOR_FILES_SQL = f"""WITH {_FILES}
SELECT r.source_file, r.line_no, {", ".join(f"{_tok('r.' + c)} AS {c}" for c in _IND_COLS)}
FROM literacy_rows r JOIN files f ON r.file_id = f.file_id WHERE f.ramo = 'indicador'"""

RAW_QUALITY_PROFILE_SQL = f"""WITH {_FILES},
r AS (SELECT r.source_file, {_tok('r.co_municipio')} AS co, {_tok('r.ano')} AS ano,
             {_tok('r.taxa_alfabetizacao')} AS taxa
      FROM literacy_rows r JOIN files f ON r.file_id = f.file_id WHERE f.ramo = 'indicador')
SELECT source_file, CAST(count(*) AS BIGINT) AS linhas,
       CAST(count(*) - count(DISTINCT (co, ano)) AS BIGINT) AS chaves_repetidas,
       CAST(count(*) FILTER (WHERE co IS NULL OR NOT regexp_full_match(co, '[0-9]{{7}}')) AS BIGINT)
         AS codigos_invalidos,
       CAST(count(*) FILTER (WHERE taxa IS NULL) AS BIGINT) AS taxa_nula,
       CAST(count(*) FILTER (WHERE taxa IS NOT NULL AND NOT {_isnum('taxa')}) AS BIGINT) AS taxa_nao_numerica,
       CAST(count(*) FILTER (WHERE {_parse('taxa')} < 0 OR {_parse('taxa')} > 100) AS BIGINT) AS taxa_fora_faixa
FROM r GROUP BY source_file"""

READ_TARGET_FILES_SQL = f"""WITH {_FILES}
SELECT r.source_file, r.line_no, {_tok('r.co_municipio')} AS co_municipio, {_tok('r.ano')} AS ano,
       {_tok('r.meta_alfabetizacao')} AS meta_alfabetizacao
FROM target_rows r JOIN files f ON r.file_id = f.file_id WHERE f.ramo = 'metas'"""

DEDUPE_TARGETS_KEEP_LAST_SQL = f"""WITH {_FILES},{_TGT_CHAIN}
SELECT d.source_file, d.line_no, d.co_municipio, d.ano, r.meta_alfabetizacao
FROM tgt_dd d JOIN tgt_raw r ON d.source_file = r.source_file AND d.line_no = r.line_no"""

INFER_COLUMN_TYPES_SQL = f"""WITH {_ind_chain()},{_TGT_CHAIN},
ind_cols AS (SELECT a.path AS source_file, a.cols FROM acc a WHERE a.ramo = 'indicador'),
tgt_cols AS (SELECT a.path AS source_file, a.cols FROM acc a WHERE a.ramo = 'metas'),
typed AS (
""" + "\nUNION ALL\n".join(
    f"""  SELECT r.source_file, '{m}' AS coluna, bool_and(r.{m} IS NULL OR {_isnum('r.' + m)}) AS numerica,
         CAST(count(*) FILTER (WHERE r.{m} IS NULL) AS BIGINT) AS nulos
  FROM ind_raw r JOIN ind_cols c ON r.source_file = c.source_file
  WHERE list_contains(c.cols, '{m}') GROUP BY r.source_file"""
    for m in _MEASURES) + f"""
UNION ALL
  SELECT r.source_file, 'meta_alfabetizacao', bool_and(r.meta_alfabetizacao IS NULL OR {_isnum('r.meta_alfabetizacao')}),
         CAST(count(*) FILTER (WHERE r.meta_alfabetizacao IS NULL) AS BIGINT)
  FROM tgt_raw r JOIN tgt_cols c ON r.source_file = c.source_file
  WHERE list_contains(c.cols, 'meta_alfabetizacao') GROUP BY r.source_file)
SELECT source_file, coluna, numerica, nulos FROM typed"""

WORST_GAPS_PER_STATE_SQL = f"""WITH {_SILVER_CHAIN}
SELECT uf, CAST(posicao AS INTEGER) AS posicao, co_municipio, diferenca_meta FROM (
  SELECT uf, co_municipio, diferenca_meta,
         row_number() OVER (PARTITION BY uf ORDER BY diferenca_meta, co_municipio) AS posicao
  FROM latest WHERE diferenca_meta IS NOT NULL)
WHERE posicao <= 10"""

CROSS_FILE_KEY_CONFLICTS_SQL = f"""WITH {_ind_chain()}
SELECT i.co_municipio, i.ano, CAST(count(DISTINCT i.source_file) AS BIGINT) AS arquivos,
       CAST(count(*) AS BIGINT) AS linhas,
       CAST(count(DISTINCT i.taxa_alfabetizacao) AS BIGINT) AS taxas_distintas,
       min(i.taxa_alfabetizacao) AS taxa_min, max(i.taxa_alfabetizacao) AS taxa_max,
       first(i.source_file ORDER BY l.modified_at DESC, i.source_file DESC) AS ultimo_arquivo
FROM ind_clean i LEFT JOIN landed_files l ON l.path = i.source_file
GROUP BY i.co_municipio, i.ano HAVING count(DISTINCT i.source_file) >= 2"""

def _silver_check(rows: str) -> str:
    return f"""WITH {_SILVER_CHAIN},
counts AS (
  SELECT count(*) AS n,
         count(*) - count(DISTINCT (co_municipio, ano)) AS dup,
         count(*) FILTER (WHERE co_municipio IS NULL OR NOT regexp_full_match(co_municipio, '[0-9]{{7}}')) AS bad,
         count(*) FILTER (WHERE co_municipio IS NULL) AS nul_co,
         count(*) FILTER (WHERE ano IS NULL) AS nul_ano,
         count(*) FILTER (WHERE taxa_alfabetizacao IS NULL) AS nul_taxa,
         count(*) FILTER (WHERE taxa_alfabetizacao < 0 OR taxa_alfabetizacao > 100) AS out_taxa,
         count(*) FILTER (WHERE meta_alfabetizacao < 0 OR meta_alfabetizacao > 100) AS out_meta
  FROM silver),
checks AS ({rows})
SELECT 'silver' AS layer, c AS "check", CAST(observed AS BIGINT) AS observed, passed FROM checks"""


CHECK_SILVER_NONEMPTY_SQL = _silver_check("SELECT 'nonempty' AS c, n AS observed, n > 0 AS passed FROM counts")

CHECK_UNIQUE_KEY_SQL = _silver_check(
    "SELECT 'unique_key' AS c, dup AS observed, dup = 0 AS passed FROM counts WHERE n > 0")

CHECK_CODE_PATTERN_SQL = _silver_check(
    "SELECT 'code_pattern' AS c, bad AS observed, bad = 0 AS passed FROM counts WHERE n > 0")

CHECK_NOT_NULL_SQL = _silver_check(
    "SELECT 'not_null_co_municipio' AS c, nul_co AS observed, nul_co = 0 AS passed FROM counts WHERE n > 0 "
    "UNION ALL SELECT 'not_null_ano', nul_ano, nul_ano = 0 FROM counts WHERE n > 0 "
    "UNION ALL SELECT 'not_null_taxa_alfabetizacao', nul_taxa, nul_taxa = 0 FROM counts WHERE n > 0")

CHECK_RANGE_SQL = _silver_check(
    "SELECT 'range_taxa_alfabetizacao' AS c, out_taxa AS observed, out_taxa = 0 AS passed FROM counts WHERE n > 0 "
    "UNION ALL SELECT 'range_meta_alfabetizacao', out_meta, out_meta = 0 FROM counts WHERE n > 0")

_BRONZE_OBJECTS = """
objects AS (
  SELECT regexp_extract(path, '([^/]+)/[^/]+$', 1) AS fonte, regexp_extract(path, '[^/]+$') AS arquivo,
         size_bytes, modified_at
  FROM landed_files WHERE file_format IN ('csv', 'xlsx')
  UNION ALL
  SELECT regexp_replace(regexp_extract(l.path, '[^/]+$'), '\\.zip$', ''), a.member_path, a.size_bytes,
         a.modified_at
  FROM archive_entries a JOIN landed_files l ON a.file_id = l.file_id
  WHERE l.file_format = 'zip' AND NOT a.is_dir),
stored AS (
  SELECT * FROM objects
  QUALIFY row_number() OVER (PARTITION BY fonte, arquivo ORDER BY modified_at DESC) = 1)"""

CHECK_FILES_PRESENT_SQL = f"""WITH {_BRONZE_OBJECTS}
SELECT 'bronze' AS layer, 'files_present' AS "check", CAST(count(*) AS BIGINT) AS observed,
       count(*) > 0 AS passed
FROM stored"""

CHECK_FILES_NONEMPTY_SQL = f"""WITH {_BRONZE_OBJECTS}
SELECT 'bronze' AS layer, 'files_nonempty' AS "check",
       CAST(count(*) FILTER (WHERE size_bytes = 0) AS BIGINT) AS observed,
       count(*) FILTER (WHERE size_bytes = 0) = 0 AS passed
FROM stored"""


RESULT_VERSION_HISTORY_SQL = f"""WITH {_ind_chain()},
seen AS (
  SELECT c.co_municipio, c.ano, c.taxa_alfabetizacao, c.source_file, f.modified_at,
         lag(c.taxa_alfabetizacao) OVER w AS before, row_number() OVER w AS n
  FROM ind_clean c JOIN files f ON c.source_file = f.path
  WINDOW w AS (PARTITION BY c.co_municipio, c.ano ORDER BY f.modified_at, f.path))
SELECT co_municipio, ano, row_number() OVER v AS versao, taxa_alfabetizacao, modified_at AS valido_de,
       lead(modified_at) OVER v AS valido_ate, source_file
FROM seen WHERE n = 1 OR taxa_alfabetizacao IS DISTINCT FROM before
WINDOW v AS (PARTITION BY co_municipio, ano ORDER BY modified_at, source_file)"""

ORACLES: dict[str, str] = {
    "result_version_history": RESULT_VERSION_HISTORY_SQL,
    "clean_indicator": CLEAN_INDICATOR_SQL,
    "clean_indicator_decimal_comma": CLEAN_INDICATOR_DECIMAL_COMMA_SQL,
    "clean_targets": CLEAN_TARGETS_SQL,
    "dedupe_keep_last": DEDUPE_KEEP_LAST_SQL,
    "validate_code": VALIDATE_CODE_SQL,
    "integrate_targets": INTEGRATE_TARGETS_SQL,
    "build_silver": INTEGRATE_TARGETS_SQL,
    "gold_municipality_year": GOLD_MUNICIPALITY_YEAR_SQL,
    "gold_state_trend": GOLD_STATE_TREND_SQL,
    "national_trend": NATIONAL_TREND_SQL,
    "gold_target_comparison": GOLD_TARGET_COMPARISON_SQL,
    "gold_target_comparison_unknown_null": GOLD_TARGET_COMPARISON_UNKNOWN_NULL_SQL,
    "gold_ranking": GOLD_RANKING_SQL,
    "rank_all_years": RANK_ALL_YEARS_SQL,
    "state_attainment_share": STATE_ATTAINMENT_SHARE_SQL,
    "municipality_rate_change": MUNICIPALITY_RATE_CHANGE_SQL,
    "unmatched_targets": UNMATCHED_TARGETS_SQL,
    "forecast_next_year_rate": FORECAST_NEXT_YEAR_RATE_SQL,
    "state_rate_gini": STATE_RATE_GINI_SQL,
    "cleaning_audit": CLEANING_AUDIT_SQL,
    "route_by_path": ROUTE_BY_PATH_SQL,
    "normalize_headers": NORMALIZE_HEADERS_SQL,
    "isolate_bad_files": ISOLATE_BAD_FILES_SQL,
    "discover_files": DISCOVER_FILES_SQL,
    "expand_archives": EXPAND_ARCHIVES_SQL,
    "header_variants_report": HEADER_VARIANTS_REPORT_SQL,
    "cast_year": CAST_YEAR_SQL,
    "coerce_numeric": COERCE_NUMERIC_SQL,
    "read_indicator_files": READ_INDICATOR_FILES_SQL,
    "raw_quality_profile": RAW_QUALITY_PROFILE_SQL,
    "read_target_files": READ_TARGET_FILES_SQL,
    "dedupe_targets_keep_last": DEDUPE_TARGETS_KEEP_LAST_SQL,
    "infer_column_types": INFER_COLUMN_TYPES_SQL,
    "worst_gaps_per_state": WORST_GAPS_PER_STATE_SQL,
    "cross_file_key_conflicts": CROSS_FILE_KEY_CONFLICTS_SQL,
    "target_coverage_by_state": TARGET_COVERAGE_BY_STATE_SQL,
    "rate_correlations": RATE_CORRELATIONS_SQL,
    "municipality_register": MUNICIPALITY_REGISTER_SQL,
    "check_silver_nonempty": CHECK_SILVER_NONEMPTY_SQL,
    "check_unique_key": CHECK_UNIQUE_KEY_SQL,
    "check_code_pattern": CHECK_CODE_PATTERN_SQL,
    "check_not_null": CHECK_NOT_NULL_SQL,
    "check_range": CHECK_RANGE_SQL,
    "check_files_present": CHECK_FILES_PRESENT_SQL,
    "check_files_nonempty": CHECK_FILES_NONEMPTY_SQL,
}
