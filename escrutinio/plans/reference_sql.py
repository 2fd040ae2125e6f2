"""DuckDB statements of what some queries return, used to test the Spark jobs.

Each statement reads the input tables as views named after them and states
the result directly, without the Spark plan's structure. Shared building
blocks (the cleaned station rows) are common table expressions.
"""


def _pad(col: str, width: int) -> str:
    return (f"CASE WHEN length(trim({col})) < {width} THEN lpad(trim({col}), {width}, '0') "
            f"ELSE trim({col}) END")


def _int(col: str) -> str:
    return f"CASE WHEN regexp_full_match(trim({col}), '[+-]?[0-9]+') THEN try_cast(trim({col}) AS BIGINT) END"


def _norm(col: str) -> str:
    return f"lower(trim(regexp_replace({col}, '\\s+', ' ', 'g')))"


CLEAN_STATION_ROWS = f"""
rows AS (
  SELECT DISTINCT
    trim(tipo_eleccion) AS tipo_eleccion, trim(anno) AS anno, trim(mes) AS mes,
    {_pad('codigo_ccaa', 2)} AS codigo_ccaa, {_pad('codigo_provincia', 2)} AS codigo_provincia,
    {_pad('codigo_municipio', 3)} AS codigo_municipio, {_pad('codigo_distrito', 2)} AS codigo_distrito,
    {_pad('codigo_seccion', 4)} AS codigo_seccion, trim(codigo_mesa) AS codigo_mesa, municipio,
    {_int('censo_ine')} AS censo_ine, {_int('votos_candidaturas')} AS votos_candidaturas,
    {_int('votos_blancos')} AS votos_blancos, {_int('votos_nulos')} AS votos_nulos,
    {_norm('siglas')} AS siglas, {_norm('denominacion')} AS denominacion, {_int('votos')} AS votos
  FROM station_results
),
crows AS (SELECT *, coalesce(upper(trim(municipio)) = 'CERA', false) AS overseas FROM rows)"""

STATION = ("tipo_eleccion, anno, mes, codigo_ccaa, codigo_provincia, codigo_municipio, "
           "codigo_distrito, codigo_seccion, codigo_mesa")

STATION_VOTES = f"""
votes AS (
  SELECT {STATION}, siglas, denominacion, CAST(sum(votos) AS BIGINT) AS votos, bool_or(overseas) AS overseas
  FROM crows GROUP BY ALL
)"""

STATION_FIGURES = f"""
st AS (
  SELECT {STATION}, max(censo_ine) AS censo_ine, max(votos_candidaturas) AS cand,
         max(votos_blancos) AS votos_blancos, max(votos_nulos) AS votos_nulos, bool_or(overseas) AS overseas
  FROM crows GROUP BY {STATION}
),
stations AS (
  SELECT {STATION}, censo_ine, cand + votos_blancos AS votos_validos,
         censo_ine - (cand + votos_blancos) - votos_nulos AS abstenciones,
         votos_blancos, votos_nulos, overseas FROM st
)"""

STATION_CLEAN_SQL = f"""WITH {CLEAN_STATION_ROWS}, {STATION_VOTES}
SELECT {STATION}, siglas, denominacion, votos, overseas FROM votes"""

STATION_TURNOUT_SQL = f"""WITH {CLEAN_STATION_ROWS}, {STATION_FIGURES}
SELECT * FROM stations"""

_MEAS = ["censo_ine", "votos_validos", "abstenciones", "votos_blancos", "votos_nulos"]


def _level_union(source: str, extra_keys: str, measures: list[str], final_abst_null: bool) -> str:
    sums = ", ".join(f"CAST(coalesce(sum({m}), 0) AS BIGINT) AS {m}" for m in measures)
    ek = f", {extra_keys}" if extra_keys else ""
    levels = [
        ("seccion", "codigo_ccaa, codigo_provincia, codigo_municipio, codigo_distrito, codigo_seccion",
         "codigo_ccaa, codigo_provincia, codigo_municipio, codigo_distrito, codigo_seccion"),
        ("municipio", "codigo_ccaa, codigo_provincia, codigo_municipio, '99' AS codigo_distrito, '9999' AS codigo_seccion",
         "codigo_ccaa, codigo_provincia, codigo_municipio"),
        ("provincia", "codigo_ccaa, codigo_provincia, '999' AS codigo_municipio, '99' AS codigo_distrito, '9999' AS codigo_seccion",
         "codigo_ccaa, codigo_provincia"),
        ("ccaa", "codigo_ccaa, '99' AS codigo_provincia, '999' AS codigo_municipio, '99' AS codigo_distrito, '9999' AS codigo_seccion",
         "codigo_ccaa"),
    ]
    parts = [f"SELECT tipo_eleccion, anno, mes, '{name}' AS nivel, {sel}{ek}, {sums} FROM {source} "
             f"GROUP BY tipo_eleccion, anno, mes, {grp}{ek}" for name, sel, grp in levels]
    body = "\nUNION ALL\n".join(parts)
    if final_abst_null:
        cols = ", ".join(m if m != "abstenciones" else
                         "CASE WHEN abstenciones >= 0 THEN abstenciones END AS abstenciones" for m in measures)
        return (f"SELECT tipo_eleccion, anno, mes, nivel, codigo_ccaa, codigo_provincia, codigo_municipio, "
                f"codigo_distrito, codigo_seccion{ek}, {cols} FROM ({body})")
    return body


TURNOUT_ROLLUP_SQL = (f"WITH {CLEAN_STATION_ROWS}, {STATION_FIGURES}, "
                      f"res AS (SELECT * FROM stations WHERE NOT overseas)\n"
                      + _level_union("res", "", _MEAS, True))

VOTES_ROLLUP_SQL = (f"WITH {CLEAN_STATION_ROWS}, {STATION_VOTES}, "
                    f"res AS (SELECT * FROM votes WHERE NOT overseas)\n"
                    + _level_union("res", "siglas, denominacion", ["votos"], False))

OVERSEAS_TURNOUT_SQL = f"""WITH {CLEAN_STATION_ROWS}, {STATION_FIGURES}
SELECT tipo_eleccion, anno, mes, codigo_ccaa, codigo_provincia,
  {", ".join(f"CAST(coalesce(sum({m}), 0) AS BIGINT) AS {m}" for m in _MEAS)}
FROM stations WHERE overseas GROUP BY tipo_eleccion, anno, mes, codigo_ccaa, codigo_provincia"""

RESIDUAL_PARTY_VOTES_SQL = f"""WITH {CLEAN_STATION_ROWS}
SELECT {STATION}, max(votos_candidaturas) AS declared, CAST(coalesce(sum(votos), 0) AS BIGINT) AS listed,
       max(votos_candidaturas) - CAST(coalesce(sum(votos), 0) AS BIGINT) AS residual
FROM crows GROUP BY {STATION}"""

STATION_GROUP_TOTALS_SQL = f"""WITH {CLEAN_STATION_ROWS}, {STATION_VOTES}, {STATION_FIGURES},
tot AS (SELECT {STATION}, CAST(sum(votos) AS BIGINT) AS party_total, bool_or(votos IS NULL) AS anynull
        FROM votes GROUP BY {STATION})
SELECT v.tipo_eleccion, v.anno, v.mes, v.codigo_ccaa, v.codigo_provincia, v.codigo_municipio, v.codigo_distrito,
       v.codigo_seccion, v.codigo_mesa, v.siglas, v.denominacion, v.votos, t.party_total,
       CASE WHEN NOT t.anynull THEN t.party_total END AS strict_total,
       s.votos_validos - t.party_total AS blank_derived
FROM votes v JOIN tot t USING ({STATION}) JOIN stations s USING ({STATION})"""

LABEL_VARIANTS_SQL = f"""
SELECT {_norm('siglas')} AS siglas, {_norm('denominacion')} AS denominacion,
       count(DISTINCT (siglas, denominacion)) AS n_spellings, count(*) AS n_rows
FROM station_results GROUP BY 1, 2 HAVING count(DISTINCT (siglas, denominacion)) > 1"""

MUNICIPALITY_NAMES_SQL = f"""
SELECT {_pad('codigo_provincia', 2)} AS codigo_provincia, {_pad('codigo_municipio', 3)} AS codigo_municipio,
       arg_max(trim(municipio), (loaded_at, trim(municipio))) AS municipio
FROM station_results WHERE NOT coalesce(upper(trim(municipio)) = 'CERA', false) GROUP BY 1, 2"""

PATH_FIELDS_SQL = r"""
WITH p AS (SELECT DISTINCT source_file FROM station_results),
m AS (SELECT source_file,
  regexp_full_match(source_file, '^raw/([A-Za-z])([0-9]{4})([0-9]{2})/([^/]+)/mesas_([0-9]+)_([^/]*?)(_reenvio)?\.csv$') AS ok
  FROM p)
SELECT source_file,
  CASE WHEN ok THEN regexp_extract(source_file, '^raw/([A-Za-z])', 1) END AS tipo_eleccion,
  CASE WHEN ok THEN regexp_extract(source_file, '^raw/[A-Za-z]([0-9]{4})', 1) END AS anno,
  CASE WHEN ok THEN regexp_extract(source_file, '^raw/[A-Za-z][0-9]{4}([0-9]{2})', 1) END AS mes,
  CASE WHEN ok THEN regexp_extract(source_file, '^raw/[^/]+/([^/]+)/', 1) END AS codigo_ccaa,
  CASE WHEN ok THEN regexp_extract(source_file, '/mesas_([0-9]+)_', 1) END AS codigo_provincia,
  ok AND source_file LIKE '%\_reenvio.csv' ESCAPE '\' AS redelivered
FROM m"""

TURNOUT_RULE_CHECKS_SQL = f"""WITH f AS ({TURNOUT_ROLLUP_SQL.replace('WITH ', 'WITH ', 1)})
SELECT 'negative_measure' AS rule, 'error' AS severity,
  count(*) FILTER (WHERE censo_ine < 0 OR votos_validos < 0 OR abstenciones < 0 OR votos_blancos < 0 OR votos_nulos < 0) AS violations FROM f
UNION ALL SELECT 'blank_over_valid', 'error', count(*) FILTER (WHERE votos_blancos > votos_validos) FROM f
UNION ALL SELECT 'null_core', 'warning', count(*) FILTER (WHERE censo_ine IS NULL OR votos_validos IS NULL OR abstenciones IS NULL) FROM f
UNION ALL SELECT 'over_electorate', 'warning', count(*) FILTER (WHERE abstenciones + votos_validos > censo_ine) FROM f
UNION ALL SELECT 'spoiled_over_valid', 'warning', count(*) FILTER (WHERE votos_nulos > votos_validos) FROM f"""

VOTES_RULE_CHECKS_SQL = f"""WITH f AS ({STATION_CLEAN_SQL})
SELECT 'both_labels_null' AS rule, 'error' AS severity,
  count(*) FILTER (WHERE siglas IS NULL AND denominacion IS NULL) AS violations FROM f
UNION ALL SELECT 'negative_votes', 'error', count(*) FILTER (WHERE votos < 0) FROM f
UNION ALL SELECT 'null_votes', 'warning', count(*) FILTER (WHERE votos IS NULL) FROM f"""

CATALOGUE = f"""
cat AS (SELECT row_number() OVER () AS ord, recode, agrupacion, {_norm('siglas')} AS siglas,
               {_norm('denominacion')} AS denominacion FROM party_catalogue),
fam0 AS (SELECT recode, arg_min_null(agrupacion, ord) AS agrupacion FROM cat WHERE recode IS NOT NULL GROUP BY recode),
fams AS (SELECT row_number() OVER (ORDER BY f.recode) AS id, f.recode AS partido_recode,
           coalesce(f.agrupacion, 'Otros') AS agrupacion, coalesce(c.bloque, 'Otros') AS bloque,
           coalesce(c.color, '#808080') AS color, coalesce(c.color_pastel, '#D9D9D9') AS color_pastel,
           coalesce(c.color_oscuro, '#595959') AS color_oscuro
         FROM fam0 f LEFT JOIN party_colours c ON c.recode = f.recode),
first_pairs AS (SELECT siglas, denominacion, arg_min_null(recode, ord) AS recode FROM cat GROUP BY siglas, denominacion),
parties AS (SELECT row_number() OVER (ORDER BY p.recode, p.denominacion, p.siglas) AS id, f.id AS partido_recode_id,
              p.siglas, p.denominacion, p.recode AS partido_recode
            FROM first_pairs p LEFT JOIN fams f ON f.partido_recode = p.recode
            WHERE p.siglas IS NOT NULL AND p.denominacion IS NOT NULL AND p.recode IS NOT NULL)"""

PARTY_FAMILIES_DIMENSION_SQL = f"WITH {CATALOGUE} SELECT * FROM fams"
PARTIES_DIMENSION_SQL = f"WITH {CATALOGUE} SELECT * FROM parties"

FAMILY_VOTE_TOTALS_SQL = f"""WITH {CLEAN_STATION_ROWS}, {STATION_VOTES}, {CATALOGUE}
SELECT v.tipo_eleccion, v.anno, v.mes, p.partido_recode, CAST(coalesce(sum(v.votos), 0) AS BIGINT) AS votos
FROM votes v JOIN parties p ON v.siglas IS NOT DISTINCT FROM p.siglas AND v.denominacion IS NOT DISTINCT FROM p.denominacion
WHERE NOT v.overseas
GROUP BY ALL ORDER BY v.anno, v.mes, v.tipo_eleccion, p.partido_recode"""

UNMATCHED_PARTIES_REVIEW_SQL = f"""WITH {CLEAN_STATION_ROWS}, {STATION_VOTES}, {CATALOGUE},
pairs AS (SELECT DISTINCT siglas, denominacion FROM cat)
SELECT tipo_eleccion, anno, mes, siglas, denominacion, CAST(coalesce(sum(votos), 0) AS BIGINT) AS votos,
       count(DISTINCT ({STATION})) AS stations
FROM votes v WHERE NOT EXISTS (SELECT 1 FROM pairs c WHERE c.siglas IS NOT DISTINCT FROM v.siglas
                                AND c.denominacion IS NOT DISTINCT FROM v.denominacion)
GROUP BY tipo_eleccion, anno, mes, siglas, denominacion"""

TOP_UNMATCHED_PARTIES_SQL = f"""WITH u AS ({UNMATCHED_PARTIES_REVIEW_SQL}),
t AS (SELECT siglas, denominacion, CAST(sum(votos) AS BIGINT) AS votos FROM u GROUP BY siglas, denominacion)
SELECT CAST(row_number() OVER (ORDER BY votos DESC NULLS LAST, denominacion ASC NULLS LAST, siglas ASC NULLS LAST) AS INTEGER) AS rank,
       siglas, denominacion, votos
FROM t QUALIFY rank <= 20"""

MERGE_PARTY_ROWS_SQL = f"""WITH {CLEAN_STATION_ROWS}, {STATION_VOTES}, {CATALOGUE},
known AS (SELECT id, siglas, denominacion FROM parties),
totals AS (SELECT siglas, denominacion, coalesce(sum(votos), 0) AS votos FROM votes
           WHERE siglas IS NOT NULL OR denominacion IS NOT NULL GROUP BY siglas, denominacion),
new AS (SELECT t.* FROM totals t WHERE NOT EXISTS (SELECT 1 FROM known k WHERE k.siglas IS NOT DISTINCT FROM t.siglas
                                                   AND k.denominacion IS NOT DISTINCT FROM t.denominacion)),
ext AS (SELECT * FROM known UNION ALL
        SELECT (SELECT coalesce(max(id), 0) FROM known)
               + row_number() OVER (ORDER BY votos DESC, denominacion ASC NULLS LAST, siglas ASC NULLS LAST),
               siglas, denominacion FROM new)
SELECT v.tipo_eleccion, v.anno, v.mes, v.codigo_provincia, e.id AS partido_id,
       CAST(coalesce(sum(v.votos), 0) AS BIGINT) AS votos, CAST(0 AS BIGINT) AS representantes
FROM votes v JOIN ext e ON v.siglas IS NOT DISTINCT FROM e.siglas AND v.denominacion IS NOT DISTINCT FROM e.denominacion
WHERE NOT v.overseas
GROUP BY v.tipo_eleccion, v.anno, v.mes, v.codigo_provincia, e.id"""

UNKNOWN_FAMILY_COLOURS_SQL = """
WITH c AS (SELECT DISTINCT recode FROM party_catalogue WHERE recode IS NOT NULL),
k AS (SELECT DISTINCT recode FROM party_colours)
SELECT recode, 'catalogue_only' AS side FROM c WHERE recode NOT IN (SELECT recode FROM k)
UNION ALL
SELECT recode, 'colours_only' FROM k WHERE recode NOT IN (SELECT recode FROM c)"""

COLOUR_AND_FAMILY_CHECKS_SQL = """
SELECT 'bad_color' AS rule, 'error' AS severity,
  count(*) FILTER (WHERE NOT coalesce(regexp_full_match(color, '#[0-9A-Fa-f]{6}'), false)) AS violations FROM party_colours
UNION ALL SELECT 'bad_color_pastel', 'error',
  count(*) FILTER (WHERE NOT coalesce(regexp_full_match(color_pastel, '#[0-9A-Fa-f]{6}'), false)) FROM party_colours
UNION ALL SELECT 'bad_color_oscuro', 'error',
  count(*) FILTER (WHERE NOT coalesce(regexp_full_match(color_oscuro, '#[0-9A-Fa-f]{6}'), false)) FROM party_colours
UNION ALL SELECT 'empty_bloque', 'warning', count(*) FILTER (WHERE bloque IS NULL OR trim(bloque) = '') FROM party_colours"""

CONSTITUENCY_ASSIGNMENT_SQL = f"""WITH {CLEAN_STATION_ROWS},
munis AS (SELECT DISTINCT codigo_ccaa, codigo_provincia, codigo_municipio FROM crows WHERE NOT overseas),
m AS (SELECT {_pad('codigo_provincia', 2)} AS codigo_provincia, {_pad('codigo_municipio', 3)} AS codigo_municipio,
             min(trim(codigo_circunscripcion)) AS circ
      FROM constituency_map WHERE codigo_municipio IS NOT NULL
        AND {_pad('codigo_municipio', 3)} NOT IN ('999', '990') GROUP BY 1, 2)
SELECT u.codigo_ccaa, u.codigo_provincia, u.codigo_municipio, coalesce(m.circ, u.codigo_provincia) AS codigo_circunscripcion,
       m.circ IS NOT NULL AS mapped
FROM munis u LEFT JOIN m USING (codigo_provincia, codigo_municipio)"""

DUPLICATE_KEY_CHECK_SQL = """
WITH k AS (SELECT source_file, count(*) AS n FROM station_results
           GROUP BY source_file, tipo_eleccion, anno, mes, codigo_ccaa, codigo_provincia, codigo_municipio,
                    codigo_distrito, codigo_seccion, codigo_mesa, siglas, denominacion),
f AS (SELECT source_file, CAST(sum(n - 1) AS BIGINT) AS within_file FROM k GROUP BY source_file),
a AS (SELECT count(*) AS n FROM station_results
      GROUP BY tipo_eleccion, anno, mes, codigo_ccaa, codigo_provincia, codigo_municipio,
               codigo_distrito, codigo_seccion, codigo_mesa, siglas, denominacion)
SELECT source_file, within_file, CAST(NULL AS BIGINT) AS across_files FROM f
UNION ALL
SELECT NULL, (SELECT CAST(sum(within_file) AS BIGINT) FROM f), (SELECT CAST(sum(n - 1) AS BIGINT) FROM a)"""

ODD_SECTION_CODES_SQL = """
WITH r AS (SELECT tipo_eleccion, anno, trim(codigo_ccaa) AS codigo_ccaa, trim(codigo_seccion) AS codigo_seccion
           FROM station_results)
SELECT 'bad_start' AS rule, tipo_eleccion, anno, codigo_ccaa, codigo_seccion, count(*) AS n_rows FROM r
WHERE substr(codigo_seccion, 1, 1) NOT IN ('0', '9') GROUP BY ALL
UNION ALL
SELECT 'bad_end', tipo_eleccion, anno, codigo_ccaa, codigo_seccion, count(*) FROM r
WHERE NOT regexp_full_match(right(codigo_seccion, 1), '[0-9]') GROUP BY ALL"""

MANIFEST_RECONCILE_SQL = r"""
WITH e AS (SELECT trim(regexp_replace(replace(key, '\', '/'), '^\./', '')) AS key, size FROM file_manifest),
eg AS (SELECT key, count(*) AS n, min(size) AS size FROM e GROUP BY key),
a AS (SELECT DISTINCT source_file AS key FROM station_results)
SELECT key,
  CASE WHEN key = '' OR key LIKE '%..%' THEN 'invalid_key' WHEN n > 1 THEN 'duplicate_key'
       WHEN key NOT IN (SELECT key FROM a) THEN 'missing' ELSE 'ok' END AS status,
  CASE WHEN n = 1 THEN size END AS size
FROM eg
UNION ALL
SELECT key, 'unexpected', CAST(NULL AS BIGINT) FROM a WHERE key NOT IN (SELECT key FROM eg)"""

COVERAGE_COUNTS_SQL = f"""WITH t AS ({TURNOUT_ROLLUP_SQL}), v AS ({VOTES_ROLLUP_SQL})
SELECT 'turnout' AS fact, count(*) AS n_rows,
  count(DISTINCT (tipo_eleccion, anno, mes, nivel, codigo_ccaa, codigo_provincia, codigo_municipio, codigo_distrito, codigo_seccion)) AS n_pairs,
  count(DISTINCT (tipo_eleccion, anno, mes)) AS n_elections FROM t
UNION ALL
SELECT 'votes', count(*),
  count(DISTINCT (tipo_eleccion, anno, mes, nivel, codigo_ccaa, codigo_provincia, codigo_municipio, codigo_distrito, codigo_seccion)),
  count(DISTINCT (tipo_eleccion, anno, mes)) FROM v"""

DEVIATING_STATIONS_SQL = f"""WITH {CLEAN_STATION_ROWS}, {STATION_VOTES},
v AS (SELECT * REPLACE (coalesce(votos, 0) AS votos), struct_pack(s := siglas, d := denominacion) AS party
      FROM votes WHERE NOT overseas AND (siglas IS NOT NULL OR denominacion IS NOT NULL)),
s AS (SELECT {STATION}, sum(votos) AS own FROM v GROUP BY ALL),
parties AS (SELECT DISTINCT tipo_eleccion, anno, mes, codigo_ccaa, codigo_provincia, codigo_municipio, party FROM v),
grid AS (SELECT s.*, p.party FROM s JOIN parties p USING (tipo_eleccion, anno, mes, codigo_ccaa, codigo_provincia, codigo_municipio)),
mine AS (SELECT g.*, coalesce(v.votos, 0) AS votos FROM grid g LEFT JOIN v
         ON (g.tipo_eleccion, g.anno, g.mes, g.codigo_ccaa, g.codigo_provincia, g.codigo_municipio, g.codigo_distrito, g.codigo_seccion, g.codigo_mesa)
          = (v.tipo_eleccion, v.anno, v.mes, v.codigo_ccaa, v.codigo_provincia, v.codigo_municipio, v.codigo_distrito, v.codigo_seccion, v.codigo_mesa)
         AND g.party IS NOT DISTINCT FROM v.party),
rest AS (SELECT *, sum(votos) OVER (PARTITION BY tipo_eleccion, anno, mes, codigo_ccaa, codigo_provincia, codigo_municipio, party) - votos AS others FROM mine),
total AS (SELECT *, sum(others) OVER (PARTITION BY {STATION}) AS all_others FROM rest)
SELECT {STATION}, CAST(own AS BIGINT) AS votos, sum(abs(votos / own - others / all_others)) / 2 AS distancia
FROM total WHERE own > 0 AND all_others > 0 GROUP BY {STATION}, own"""


def _release_at(moment: str) -> str:
    """Vote facts over the station rows that landed before a moment."""
    rows = f"FROM (SELECT * FROM station_results WHERE loaded_at < TIMESTAMP '{moment}')"
    return VOTES_ROLLUP_SQL.replace("FROM station_results", rows)


RELEASE_CHANGES_SQL = f"""
WITH a AS ({_release_at('2019-06-05 00:00:00')}), b AS ({_release_at('2019-06-12 00:00:00')}),
sides AS (SELECT *, 'a' AS side FROM a UNION ALL SELECT *, 'b' FROM b),
facts AS (
  SELECT * EXCLUDE (side, votos), count(*) FILTER (side = 'a') AS olds, count(*) FILTER (side = 'b') AS news,
         max(votos) FILTER (side = 'a') AS votos_antes, max(votos) FILTER (side = 'b') AS votos_despues
  FROM sides GROUP BY ALL)
SELECT * EXCLUDE (olds, news, votos_antes, votos_despues),
       CASE WHEN olds = 0 THEN 'added' WHEN news = 0 THEN 'removed' ELSE 'changed' END AS cambio, votos_antes, votos_despues
FROM facts WHERE olds <> news OR votos_antes IS DISTINCT FROM votos_despues"""

ORACLE_SQL: dict[str, str] = {
    "station_clean": STATION_CLEAN_SQL,
    "station_turnout": STATION_TURNOUT_SQL,
    "turnout_rollup": TURNOUT_ROLLUP_SQL,
    "run_national_feed": TURNOUT_ROLLUP_SQL,
    "votes_rollup": VOTES_ROLLUP_SQL,
    "release_changes": RELEASE_CHANGES_SQL,
    "overseas_turnout": OVERSEAS_TURNOUT_SQL,
    "residual_party_votes": RESIDUAL_PARTY_VOTES_SQL,
    "station_group_totals": STATION_GROUP_TOTALS_SQL,
    "label_variants": LABEL_VARIANTS_SQL,
    "municipality_names": MUNICIPALITY_NAMES_SQL,
    "path_fields": PATH_FIELDS_SQL,
    "turnout_rule_checks": TURNOUT_RULE_CHECKS_SQL,
    "votes_rule_checks": VOTES_RULE_CHECKS_SQL,
    "constituency_assignment": CONSTITUENCY_ASSIGNMENT_SQL,
    "duplicate_key_check": DUPLICATE_KEY_CHECK_SQL,
    "odd_section_codes": ODD_SECTION_CODES_SQL,
    "manifest_reconcile": MANIFEST_RECONCILE_SQL,
    "coverage_counts": COVERAGE_COUNTS_SQL,
}


def _pad5(col: str) -> str:
    return _pad(col, 5)


SPLIT_INE_CODE_SQL = f"""
SELECT codigo_ine,
  CASE WHEN length({_pad5('codigo_ine')}) = 5 THEN substr({_pad5('codigo_ine')}, 1, 2) END AS codigo_provincia,
  CASE WHEN length({_pad5('codigo_ine')}) = 5 THEN substr({_pad5('codigo_ine')}, 3, 3) END AS codigo_municipio
FROM (SELECT DISTINCT codigo_ine FROM municipal_counts)"""

MUNICIPAL_ROWS = f"""
mrows AS (
  SELECT ano,
    CASE WHEN length({_pad5('codigo_ine')}) = 5 THEN substr({_pad5('codigo_ine')}, 1, 2) END AS codigo_provincia,
    CASE WHEN length({_pad5('codigo_ine')}) = 5 THEN substr({_pad5('codigo_ine')}, 3, 3) END AS codigo_municipio,
    trim(partido) AS partido, {_int('votos')} AS votos
  FROM (SELECT DISTINCT * FROM municipal_counts)
)"""

PSEUDO_PARTY_MEASURES_SQL = f"""WITH {MUNICIPAL_ROWS},
agg AS (SELECT ano, codigo_provincia, codigo_municipio,
          sum(votos) FILTER (WHERE upper(partido) = 'CENSO') AS censo_ine,
          sum(votos) FILTER (WHERE upper(partido) NOT IN ('CENSO', 'ABSTEN')) AS votos_validos,
          sum(votos) FILTER (WHERE upper(partido) = 'ABSTEN') AS absten,
          count(*) FILTER (WHERE upper(partido) = 'ABSTEN') AS n_absten
        FROM mrows GROUP BY ALL)
SELECT ano, codigo_provincia, codigo_municipio, CAST(censo_ine AS BIGINT) AS censo_ine,
  CAST(votos_validos AS BIGINT) AS votos_validos,
  CAST(CASE WHEN censo_ine IS NULL THEN NULL WHEN n_absten > 0 THEN absten ELSE censo_ine - votos_validos END AS BIGINT)
    AS abstenciones,
  CAST(NULL AS BIGINT) AS votos_blancos, CAST(NULL AS BIGINT) AS votos_nulos
FROM agg"""

ROLLUP_KEEP_UNKNOWN_SQL = f"""WITH m AS ({PSEUDO_PARTY_MEASURES_SQL})
SELECT ano, codigo_provincia, CAST(sum(censo_ine) AS BIGINT) AS censo_ine,
  CAST(sum(votos_validos) AS BIGINT) AS votos_validos, CAST(sum(abstenciones) AS BIGINT) AS abstenciones,
  CAST(sum(votos_blancos) AS BIGINT) AS votos_blancos, CAST(sum(votos_nulos) AS BIGINT) AS votos_nulos
FROM m GROUP BY ano, codigo_provincia"""

RUN_PSEUDO_PARTY_FEED_SQL = f"""WITH {MUNICIPAL_ROWS},
p AS (SELECT ano, codigo_provincia, codigo_municipio, upper(partido) AS siglas, votos FROM mrows
      WHERE upper(partido) NOT IN ('CENSO', 'ABSTEN'))
SELECT ano, 'municipio' AS nivel, codigo_provincia, codigo_municipio, siglas, CAST(sum(votos) AS BIGINT) AS votos
FROM p GROUP BY ano, codigo_provincia, codigo_municipio, siglas
UNION ALL
SELECT ano, 'provincia', codigo_provincia, '999', siglas, CAST(sum(votos) AS BIGINT)
FROM p GROUP BY ano, codigo_provincia, siglas"""

LOCALE_NUMBER_PARSE_SQL = r"""
WITH c AS (SELECT *, trim(value) AS t FROM sheet_cells),
n AS (SELECT *, CASE WHEN regexp_full_match(t, '([0-9]{1,3}(\.[0-9]{3})+|[0-9]+)(,[0-9]+)?|,[0-9]+')
                     THEN CAST(replace(replace(t, '.', ''), ',', '.') AS DOUBLE) END AS number FROM c)
SELECT file_path, sheet, row_no, col_no, value, number, CAST(trunc(number) AS BIGINT) AS as_integer FROM n"""

ORACLE_SQL.update({
    "split_ine_code": SPLIT_INE_CODE_SQL,
    "pseudo_party_measures": PSEUDO_PARTY_MEASURES_SQL,
    "rollup_keep_unknown": ROLLUP_KEEP_UNKNOWN_SQL,
    "run_pseudo_party_feed": RUN_PSEUDO_PARTY_FEED_SQL,
    "locale_number_parse": LOCALE_NUMBER_PARSE_SQL,
})

_MONTHS = ("['enero','febrero','marzo','abril','mayo','junio','julio','agosto','septiembre',"
           "'octubre','noviembre','diciembre']")

SPANISH_DATE_PARSE_SQL = f"""
WITH c AS (SELECT *, lower(trim(regexp_replace(fecha, '\\s+', ' ', 'g'))) AS t FROM election_calendar),
p AS (SELECT *, regexp_extract(t, '^([0-9]{{1,2}}) de ([a-z]+) de ([0-9]{{4}})$', ['d', 'm', 'y']) AS x FROM c)
SELECT tipo_eleccion, ccaa, fecha,
  CASE WHEN regexp_full_match(t, '[0-9]{{1,2}} de [a-z]+ de [0-9]{{4}}')
       THEN try_cast(try_strptime(x.y || '-' ||
            CAST(CASE WHEN x.m = 'setiembre' THEN 9 ELSE list_position({_MONTHS}, x.m) END AS VARCHAR)
            || '-' || x.d, '%Y-%m-%d') AS DATE) END AS fecha_parsed
FROM p"""

_REGION_CASE = """CASE translate(lower(trim(regexp_replace(ccaa, '\\s+', ' ', 'g'))), 'áéíóúàèìòùäëïöü', 'aeiouaeiouaeiou')
  WHEN 'nacional' THEN '99' WHEN 'andalucia' THEN '01' WHEN 'aragon' THEN '02' WHEN 'asturias' THEN '03'
  WHEN 'illes balears' THEN '04' WHEN 'canarias' THEN '05' WHEN 'cantabria' THEN '06'
  WHEN 'castilla y leon' THEN '07' WHEN 'castilla-la mancha' THEN '08' WHEN 'catalunya' THEN '09'
  WHEN 'comunitat valenciana' THEN '10' WHEN 'extremadura' THEN '11' WHEN 'galicia' THEN '12'
  WHEN 'comunidad de madrid' THEN '13' WHEN 'region de murcia' THEN '14' WHEN 'navarra' THEN '15'
  WHEN 'pais vasco' THEN '16' WHEN 'la rioja' THEN '17' END"""

_TYPE_CASE = """CASE translate(lower(trim(tipo_eleccion)), 'áéíóú', 'aeiou')
  WHEN 'generales' THEN 'G' WHEN 'autonomicas' THEN 'A' WHEN 'municipales' THEN 'L' WHEN 'europeas' THEN 'E' END"""

ELECTIONS_DIMENSION_SQL = f"""WITH d AS ({SPANISH_DATE_PARSE_SQL}),
e AS (SELECT DISTINCT {_TYPE_CASE} AS tipo_eleccion, {_REGION_CASE} AS codigo_ccaa, fecha_parsed AS fecha
      FROM d WHERE fecha_parsed IS NOT NULL AND fecha_parsed <> DATE '2020-04-05')
SELECT CAST(row_number() OVER (ORDER BY fecha, tipo_eleccion, codigo_ccaa) AS BIGINT) AS id, tipo_eleccion,
  strftime(fecha, '%Y') AS year, strftime(fecha, '%m') AS mes, strftime(fecha, '%d') AS dia, codigo_ccaa, fecha,
  CAST(1 AS SMALLINT) AS numero_vuelta
FROM e"""

LATEST_ELECTION_PER_REGION_SQL = f"""WITH e AS ({ELECTIONS_DIMENSION_SQL})
SELECT codigo_ccaa, max(id) AS eleccion_id, arg_max(fecha, id) AS fecha FROM e WHERE tipo_eleccion = 'A'
GROUP BY codigo_ccaa"""

COVERAGE_MATRIX_SQL = f"""WITH e AS ({ELECTIONS_DIMENSION_SQL}),
s AS (SELECT DISTINCT tipo_eleccion, codigo_ccaa FROM e), y AS (SELECT DISTINCT year FROM e)
SELECT s.tipo_eleccion, s.codigo_ccaa, y.year, count(e.id) AS n_elections
FROM s CROSS JOIN y LEFT JOIN e ON e.tipo_eleccion = s.tipo_eleccion AND e.codigo_ccaa = s.codigo_ccaa
  AND e.year = y.year
GROUP BY ALL"""

SEAT_SHEET_SUMMARY_SQL = f"""
WITH s AS (SELECT DISTINCT trim(sheet) AS sheet, trim(tipo_eleccion) AS tipo_eleccion, trim(year) AS year,
             trim(mes) AS mes, {_pad('codigo_ccaa', 2)} AS codigo_ccaa, {_pad('codigo_provincia', 2)} AS codigo_provincia,
             trim(codigo_circunscripcion) AS codigo_circunscripcion, {_pad('codigo_municipio', 3)} AS codigo_municipio,
             {_norm('siglas')} AS siglas, {_norm('denominacion')} AS denominacion, nrepresentantes, representantes
           FROM seat_sheets)
SELECT sheet, tipo_eleccion, year, mes, codigo_provincia, codigo_circunscripcion, codigo_municipio,
  max(nrepresentantes) FILTER (WHERE nrepresentantes > 0) AS seats_available,
  CAST(sum(representantes) AS BIGINT) AS seats_won,
  count(DISTINCT nrepresentantes) FILTER (WHERE nrepresentantes > 0) > 1 AS conflicting
FROM s GROUP BY sheet, tipo_eleccion, year, mes, codigo_provincia, codigo_circunscripcion, codigo_municipio"""

INFO_VOTES_COVERAGE_SQL = f"""WITH t AS ({TURNOUT_ROLLUP_SQL}), v AS ({VOTES_ROLLUP_SQL}),
tk AS (SELECT DISTINCT tipo_eleccion, anno, mes, nivel, codigo_ccaa, codigo_provincia, codigo_municipio,
         codigo_distrito, codigo_seccion FROM t),
vk AS (SELECT DISTINCT tipo_eleccion, anno, mes, nivel, codigo_ccaa, codigo_provincia, codigo_municipio,
         codigo_distrito, codigo_seccion FROM v)
SELECT *, 'turnout_only' AS side FROM (SELECT * FROM tk EXCEPT SELECT * FROM vk)
UNION ALL
SELECT *, 'votes_only' FROM (SELECT * FROM vk EXCEPT SELECT * FROM tk)"""

REDELIVERED_FILES_SQL = r"""
WITH r AS (SELECT *, regexp_replace(source_file, '_reenvio\.csv$', '.csv') AS file_identity FROM station_results),
c AS (SELECT file_identity, count(DISTINCT source_file) AS copies, min(loaded_at) AS first_loaded,
             max(loaded_at) AS last_loaded FROM r GROUP BY file_identity HAVING count(DISTINCT source_file) > 1),
per AS (SELECT file_identity, source_file, tipo_eleccion, anno, mes, codigo_ccaa, codigo_provincia, codigo_municipio,
          codigo_distrito, codigo_seccion, codigo_mesa, municipio, censo_ine, votos_candidaturas, votos_blancos,
          votos_nulos, siglas, denominacion, votos, count(*) AS n
        FROM r WHERE file_identity IN (SELECT file_identity FROM c) GROUP BY ALL),
rowz AS (SELECT file_identity, count(*) AS in_copies, min(n) AS lo, max(n) AS hi FROM per
         GROUP BY file_identity, tipo_eleccion, anno, mes, codigo_ccaa, codigo_provincia, codigo_municipio,
          codigo_distrito, codigo_seccion, codigo_mesa, municipio, censo_ine, votos_candidaturas, votos_blancos,
          votos_nulos, siglas, denominacion, votos)
SELECT c.file_identity, c.copies, c.first_loaded, c.last_loaded,
  coalesce(bool_or(rowz.in_copies < c.copies OR rowz.lo <> rowz.hi), false) AS changed
FROM c LEFT JOIN rowz USING (file_identity) GROUP BY ALL"""

CONSTITUENCY_ROLLUP_SQL = f"""WITH {CLEAN_STATION_ROWS}, {STATION_FIGURES},
mu AS (SELECT tipo_eleccion, anno, mes, codigo_ccaa, codigo_provincia, codigo_municipio,
         {", ".join(f"CAST(coalesce(sum({m}), 0) AS BIGINT) AS {m}" for m in _MEAS)}
       FROM stations WHERE NOT overseas GROUP BY ALL),
mu2 AS (SELECT * REPLACE (CASE WHEN abstenciones >= 0 THEN abstenciones END AS abstenciones) FROM mu),
m AS (SELECT {_pad('codigo_provincia', 2)} AS codigo_provincia, {_pad('codigo_municipio', 3)} AS codigo_municipio,
             min(trim(codigo_circunscripcion)) AS codigo_circunscripcion
      FROM constituency_map WHERE codigo_municipio IS NOT NULL
        AND {_pad('codigo_municipio', 3)} NOT IN ('999', '990') GROUP BY 1, 2),
c AS (SELECT tipo_eleccion, anno, mes, codigo_ccaa, codigo_provincia, codigo_circunscripcion,
        {", ".join(f"CAST(coalesce(sum({m}), 0) AS BIGINT) AS {m}" for m in _MEAS)}
      FROM mu2 JOIN m USING (codigo_provincia, codigo_municipio) GROUP BY ALL)
SELECT * REPLACE (CASE WHEN abstenciones >= 0 THEN abstenciones END AS abstenciones) FROM c"""

SPLIT_PARTY_LABEL_SQL = """
WITH b AS (SELECT url, fetched_at, response_id, body FROM api_responses
           WHERE http_status = 200 AND json_valid(body) AND json_extract(body, '$.idescrutinio') IS NOT NULL),
l AS (SELECT arg_max(body, (fetched_at, response_id)) AS body FROM b GROUP BY url),
c AS (SELECT DISTINCT unnest(json_extract_string(body, '$.votos[*].conjunto')) AS conjunto FROM l)
SELECT conjunto,
  CASE WHEN strpos(conjunto, ' - ') > 0 THEN trim(substr(conjunto, 1, strpos(conjunto, ' - ') - 1)) ELSE trim(conjunto) END AS siglas,
  CASE WHEN strpos(conjunto, ' - ') > 0 THEN trim(substr(conjunto, strpos(conjunto, ' - ') + 3)) ELSE '' END AS denominacion
FROM c"""

ORACLE_SQL.update({
    "spanish_date_parse": SPANISH_DATE_PARSE_SQL,
    "elections_dimension": ELECTIONS_DIMENSION_SQL,
    "latest_election_per_region": LATEST_ELECTION_PER_REGION_SQL,
    "coverage_matrix": COVERAGE_MATRIX_SQL,
    "seat_sheet_summary": SEAT_SHEET_SUMMARY_SQL,
    "info_votes_coverage": INFO_VOTES_COVERAGE_SQL,
    "redelivered_files": REDELIVERED_FILES_SQL,
    "constituency_rollup": CONSTITUENCY_ROLLUP_SQL,
    "split_party_label": SPLIT_PARTY_LABEL_SQL,
})

_CODES5 = "codigo_ccaa, codigo_provincia, codigo_municipio, codigo_distrito, codigo_seccion"

INCIDENT_DETECTION_SQL = f"""WITH t AS ({TURNOUT_ROLLUP_SQL}),
hits AS (
  SELECT 'over_electorate' AS rule, *, abstenciones + votos_validos - censo_ine AS score FROM t
    WHERE abstenciones + votos_validos > censo_ine
  UNION ALL SELECT 'spoiled_over_valid', *, votos_nulos - votos_validos FROM t WHERE votos_nulos > votos_validos
  UNION ALL SELECT 'blank_over_valid', *, votos_blancos - votos_validos FROM t WHERE votos_blancos > votos_validos
  UNION ALL SELECT 'null_electorate', *, 0 FROM t WHERE censo_ine IS NULL
  UNION ALL SELECT 'null_valid', *, 0 FROM t WHERE votos_validos IS NULL),
ranked AS (SELECT *, row_number() OVER (PARTITION BY rule, tipo_eleccion, anno, mes
                                        ORDER BY score DESC, {_CODES5}) AS rk FROM hits)
SELECT rule, tipo_eleccion, anno, mes, count(*) AS n_casos,
  string_agg(DISTINCT nivel, ' / ' ORDER BY nivel) AS niveles,
  max(concat_ws('-', {_CODES5})) FILTER (WHERE rk = 1) AS worst_codes
FROM ranked GROUP BY rule, tipo_eleccion, anno, mes"""

PENDING_LOADS_SQL = f"""WITH {CLEAN_STATION_ROWS}, e AS ({ELECTIONS_DIMENSION_SQL}),
span AS (SELECT min(anno) AS lo, max(anno) AS hi FROM crows),
prov AS (SELECT DISTINCT codigo_provincia FROM crows WHERE codigo_provincia IS NOT NULL),
expected AS (SELECT DISTINCT e.tipo_eleccion, e.year AS anno, e.mes, prov.codigo_provincia FROM e, span, prov
             WHERE e.tipo_eleccion IN ('G', 'L', 'E') AND e.year BETWEEN span.lo AND span.hi),
loaded AS (SELECT DISTINCT tipo_eleccion, anno, mes, codigo_provincia FROM crows WHERE NOT overseas)
SELECT * FROM expected EXCEPT SELECT * FROM loaded"""

TERRITORIES = f"""
sec AS (SELECT DISTINCT {_CODES5} FROM crows WHERE NOT overseas),
mapping AS (SELECT {_pad('codigo_provincia', 2)} AS codigo_provincia, {_pad('codigo_municipio', 3)} AS codigo_municipio,
                   min(trim(codigo_circunscripcion)) AS circ
            FROM constituency_map WHERE codigo_municipio IS NOT NULL
              AND {_pad('codigo_municipio', 3)} NOT IN ('999', '990') GROUP BY 1, 2),
sec2 AS (SELECT s.*, coalesce(m.circ, s.codigo_provincia) AS codigo_circunscripcion, m.circ IS NOT NULL AS mapped
         FROM sec s LEFT JOIN mapping m USING (codigo_provincia, codigo_municipio)),
terr AS (
  SELECT 'seccion' AS tipo, codigo_ccaa, codigo_provincia, codigo_circunscripcion, codigo_municipio,
         codigo_distrito, codigo_seccion, mapped FROM sec2
  UNION SELECT 'distrito', codigo_ccaa, codigo_provincia, codigo_circunscripcion, codigo_municipio,
         codigo_distrito, '9999', mapped FROM sec2
  UNION SELECT 'municipio', codigo_ccaa, codigo_provincia, codigo_circunscripcion, codigo_municipio,
         '99', '9999', mapped FROM sec2
  UNION SELECT 'provincia', codigo_ccaa, codigo_provincia, '99', '999', '99', '9999', false FROM sec2
  UNION SELECT 'ccaa', codigo_ccaa, '99', '99', '999', '99', '9999', false FROM sec2
  UNION SELECT 'circunscripcion', {_pad('codigo_ccaa', 2)}, {_pad('codigo_provincia', 2)}, trim(codigo_circunscripcion),
         '999', '99', '9999', false FROM constituency_map WHERE codigo_municipio IS NULL),
parents AS (
  SELECT *, CASE tipo WHEN 'seccion' THEN 'distrito' WHEN 'distrito' THEN 'municipio'
                 WHEN 'municipio' THEN CASE WHEN mapped THEN 'circunscripcion' ELSE 'provincia' END
                 WHEN 'circunscripcion' THEN CASE WHEN codigo_provincia = '99' THEN 'ccaa' ELSE 'provincia' END
                 WHEN 'provincia' THEN 'ccaa' END AS parent_tipo
  FROM terr),
parent_codes AS (
  SELECT tipo, codigo_ccaa, codigo_provincia, codigo_circunscripcion, codigo_municipio, codigo_distrito,
    codigo_seccion, parent_tipo,
    CASE WHEN parent_tipo = 'ccaa' THEN '99' WHEN parent_tipo IS NOT NULL THEN codigo_provincia END
      AS parent_codigo_provincia,
    CASE WHEN parent_tipo IN ('distrito', 'municipio', 'circunscripcion') THEN codigo_circunscripcion
         WHEN parent_tipo IS NOT NULL THEN '99' END AS parent_codigo_circunscripcion,
    CASE WHEN parent_tipo IN ('distrito', 'municipio') THEN codigo_municipio
         WHEN parent_tipo IS NOT NULL THEN '999' END AS parent_codigo_municipio,
    CASE WHEN parent_tipo = 'distrito' THEN codigo_distrito WHEN parent_tipo IS NOT NULL THEN '99' END
      AS parent_codigo_distrito
  FROM parents)"""

TERRITORY_PARENTS_SQL = f"""WITH {CLEAN_STATION_ROWS}, {TERRITORIES}
SELECT * FROM parent_codes"""

ANCESTOR_CLOSURE_SQL = f"""WITH RECURSIVE {CLEAN_STATION_ROWS}, {TERRITORIES},
edges AS (
  SELECT tipo, codigo_ccaa || codigo_provincia || codigo_municipio || codigo_distrito || codigo_seccion
           AS codigo_completo, codigo_circunscripcion, parent_tipo AS ancestor_tipo,
         codigo_ccaa || parent_codigo_provincia || parent_codigo_municipio || parent_codigo_distrito || '9999'
           AS ancestor_codigo_completo, parent_codigo_circunscripcion AS ancestor_codigo_circunscripcion
  FROM parent_codes WHERE parent_tipo IS NOT NULL),
closure AS (
  SELECT *, 1 AS depth FROM edges
  UNION ALL
  SELECT c.tipo, c.codigo_completo, c.codigo_circunscripcion, e.ancestor_tipo, e.ancestor_codigo_completo,
         e.ancestor_codigo_circunscripcion, c.depth + 1
  FROM closure c JOIN edges e ON e.tipo = c.ancestor_tipo AND e.codigo_completo = c.ancestor_codigo_completo
    AND e.codigo_circunscripcion = c.ancestor_codigo_circunscripcion)
SELECT tipo, codigo_completo, codigo_circunscripcion, ancestor_tipo, ancestor_codigo_completo,
  ancestor_codigo_circunscripcion, CAST(depth AS INTEGER) AS depth FROM closure"""

EXTENDED_PARTIES = """
label_votes AS (SELECT siglas, denominacion, sum(votos) AS v FROM votes
                WHERE siglas IS NOT NULL OR denominacion IS NOT NULL GROUP BY siglas, denominacion),
new_pairs AS (SELECT * FROM label_votes l WHERE NOT EXISTS (
                SELECT 1 FROM parties p WHERE p.siglas IS NOT DISTINCT FROM l.siglas
                  AND p.denominacion IS NOT DISTINCT FROM l.denominacion)),
top_id AS (SELECT coalesce(max(id), 0) AS m FROM parties),
extended AS (
  SELECT id, partido_recode_id, siglas, denominacion FROM parties
  UNION ALL
  SELECT top_id.m + row_number() OVER (ORDER BY coalesce(v, 0) DESC, denominacion ASC NULLS LAST,
                                       siglas ASC NULLS LAST),
         CAST(NULL AS BIGINT), siglas, denominacion
  FROM new_pairs, top_id)"""

EXTEND_PARTIES_FROM_VOTES_SQL = f"""WITH {CLEAN_STATION_ROWS}, {STATION_VOTES}, {CATALOGUE}, {EXTENDED_PARTIES}
SELECT * FROM extended"""

PARTY_ID_RESOLUTION_SQL = f"""WITH {CLEAN_STATION_ROWS}, {STATION_VOTES}, {CATALOGUE}, {EXTENDED_PARTIES}
SELECT v.tipo_eleccion, v.anno, v.mes, v.codigo_ccaa, v.codigo_provincia, v.codigo_municipio, v.codigo_distrito,
  v.codigo_seccion, v.codigo_mesa, v.siglas, v.denominacion, x.id AS partido_id, v.votos
FROM votes v LEFT JOIN extended x ON x.siglas IS NOT DISTINCT FROM v.siglas
  AND x.denominacion IS NOT DISTINCT FROM v.denominacion
WHERE v.siglas IS NOT NULL OR v.denominacion IS NOT NULL"""

ORACLE_SQL.update({
    "incident_detection": INCIDENT_DETECTION_SQL,
    "pending_loads": PENDING_LOADS_SQL,
    "territory_parents": TERRITORY_PARENTS_SQL,
    "ancestor_closure": ANCESTOR_CLOSURE_SQL,
})

_ARTICLES = "El|La|Los|Las|L''|Els|Es|Sa|Ses"

PLACE_NAME_CANONICAL_SQL = f"""
WITH m AS (SELECT DISTINCT municipio, trim(regexp_replace(municipio, '\\s+', ' ', 'g')) AS t FROM station_results)
SELECT municipio,
  CASE WHEN regexp_full_match(t, '(.+), ({_ARTICLES})')
         THEN regexp_extract(t, '^(.+), ({_ARTICLES})$', 2) || ' ' || regexp_extract(t, '^(.+), ({_ARTICLES})$', 1)
       WHEN regexp_full_match(t, '(.+) \\(({_ARTICLES})\\)')
         THEN regexp_extract(t, '^(.+) \\(({_ARTICLES})\\)$', 2) || ' ' || regexp_extract(t, '^(.+) \\(({_ARTICLES})\\)$', 1)
       ELSE t END AS nombre_canonico
FROM m"""

JSON_RESULTS_FLATTEN_SQL = """
WITH b AS (SELECT url, fetched_at, response_id, body FROM api_responses
           WHERE http_status = 200 AND json_valid(body) AND json_extract(body, '$.idescrutinio') IS NOT NULL),
l AS (SELECT url, arg_max(body, (fetched_at, response_id)) AS body FROM b GROUP BY url),
e AS (SELECT url, body, unnest(json_extract(body, '$.votos[*]')) AS v FROM l)
SELECT url,
  json_extract_string(body, '$.idescrutinio.eleccion.clave') AS eleccion_clave,
  json_extract_string(body, '$.idescrutinio.provincia.clave') AS provincia_clave,
  json_extract_string(body, '$.idescrutinio.municipio.clave') AS municipio_clave,
  CAST(json_extract(body, '$.censo') AS BIGINT) AS censo, CAST(json_extract(body, '$.votantes') AS BIGINT) AS votantes,
  CAST(json_extract(body, '$.blancos') AS BIGINT) AS blancos, CAST(json_extract(body, '$.nulos') AS BIGINT) AS nulos,
  json_extract_string(v, '$.conjunto') AS conjunto, CAST(json_extract(v, '$.numvotos') AS BIGINT) AS numvotos
FROM e"""

WORKBOOK_CELLS = """
c AS (SELECT DISTINCT file_path, sheet, row_no, col_no, value FROM sheet_cells),
two AS (SELECT file_path, sheet, NOT bool_or(col_no = 1) AS two_rows FROM c WHERE row_no = 5 GROUP BY ALL),
top AS (SELECT file_path, sheet, col_no, trim(regexp_replace(value, '\\s+', ' ', 'g')) AS top FROM c WHERE row_no = 4),
sub AS (SELECT file_path, sheet, col_no, trim(regexp_replace(value, '\\s+', ' ', 'g')) AS sub FROM c WHERE row_no = 5),
cols AS (SELECT * FROM top FULL JOIN sub USING (file_path, sheet, col_no)),
flagged AS (SELECT cols.*, coalesce(two.two_rows, false) AS two_rows FROM cols LEFT JOIN two USING (file_path, sheet)),
carried AS (SELECT *, last_value(CASE WHEN trim(top) <> '' THEN top END IGNORE NULLS) OVER (
              PARTITION BY file_path, sheet ORDER BY col_no ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS top_c
            FROM flagged),
names AS (
  SELECT * FROM (
    SELECT file_path, sheet, col_no,
      CASE WHEN two_rows THEN trim(regexp_replace(concat_ws('_', top_c, sub), '\\s+', ' ', 'g')) ELSE top END
        AS column_name,
      coalesce(two_rows AND trim(sub) = '%', false) AS is_pct, CASE WHEN two_rows THEN 5 ELSE 4 END AS header_end,
      CASE WHEN two_rows THEN top_c ELSE top END AS party_label
    FROM carried)
  WHERE column_name IS NOT NULL AND column_name <> ''),
ends AS (SELECT file_path, sheet, max(header_end) AS header_end FROM names GROUP BY ALL),
totals AS (SELECT c.file_path, c.sheet, min(c.row_no) AS total_row FROM c JOIN ends USING (file_path, sheet)
           WHERE c.row_no > ends.header_end AND upper(trim(c.value)) = 'TOTAL' GROUP BY ALL),
titles AS (SELECT file_path, sheet, min(trim(value)) AS title FROM c WHERE row_no = 1 AND col_no = 1 GROUP BY ALL),
promoted AS (
  SELECT c.file_path, c.sheet, c.row_no, c.col_no, n.column_name, n.party_label, c.value, titles.title
  FROM c JOIN ends USING (file_path, sheet) LEFT JOIN totals USING (file_path, sheet)
    LEFT JOIN titles USING (file_path, sheet) JOIN names n USING (file_path, sheet, col_no)
  WHERE c.row_no > ends.header_end AND (totals.total_row IS NULL OR c.row_no < totals.total_row) AND NOT n.is_pct)"""

WORKBOOK_HEADER_PROMOTION_SQL = f"""WITH {WORKBOOK_CELLS}
SELECT file_path, sheet, row_no, column_name, value, title FROM promoted"""

_LOCALE = r"([0-9]{1,3}(\.[0-9]{3})+|[0-9]+)(,[0-9]+)?|,[0-9]+"

WORKBOOK_UNPIVOT_PARTIES_SQL = f"""WITH {WORKBOOK_CELLS},
last_measure AS (SELECT file_path, sheet, min(col_no) AS last_col FROM promoted WHERE column_name = 'Nulos'
                 GROUP BY ALL),
stations AS (
  SELECT file_path, sheet, row_no,
    trim(max(value) FILTER (WHERE col_no = 1)) AS year,
    {_pad("max(value) FILTER (WHERE col_no = 2)", 2)} AS codigo_provincia,
    {_pad("max(value) FILTER (WHERE col_no = 3)", 3)} AS codigo_municipio,
    trim(max(value) FILTER (WHERE col_no = 4)) AS codigo_distrito,
    {_pad("max(value) FILTER (WHERE col_no = 5)", 4)} AS codigo_seccion,
    trim(max(value) FILTER (WHERE col_no = 6)) AS codigo_mesa
  FROM promoted GROUP BY file_path, sheet, row_no),
parties AS (
  SELECT p.file_path, p.sheet, p.row_no, trim(p.party_label) AS siglas,
    CASE WHEN regexp_full_match(trim(p.value), '{_LOCALE}')
         THEN CAST(trunc(CAST(replace(replace(trim(p.value), '.', ''), ',', '.') AS DOUBLE)) AS BIGINT) END AS votos
  FROM promoted p JOIN last_measure l USING (file_path, sheet) WHERE p.col_no > l.last_col)
SELECT s.file_path, s.year, s.codigo_provincia, s.codigo_municipio, s.codigo_distrito, s.codigo_seccion,
  s.codigo_mesa, p.siglas, p.votos
FROM parties p JOIN stations s USING (file_path, sheet, row_no)"""

ORACLE_SQL.update({
    "place_name_canonical": PLACE_NAME_CANONICAL_SQL,
    "json_results_flatten": JSON_RESULTS_FLATTEN_SQL,
    "workbook_header_promotion": WORKBOOK_HEADER_PROMOTION_SQL,
    "workbook_unpivot_parties": WORKBOOK_UNPIVOT_PARTIES_SQL,
})

_JSON_MEASURES = ["censo_ine", "votos_validos", "abstenciones", "votos_blancos", "votos_nulos"]

RUN_JSON_FEED_SQL = f"""
WITH b AS (SELECT url, fetched_at, response_id, body FROM api_responses
           WHERE http_status = 200 AND json_valid(body) AND json_extract(body, '$.idescrutinio') IS NOT NULL),
l AS (SELECT url, arg_max(body, (fetched_at, response_id)) AS body FROM b GROUP BY url),
r AS (SELECT json_extract_string(body, '$.idescrutinio.eleccion.clave') AS eleccion_clave,
        json_extract_string(body, '$.idescrutinio.provincia.clave') AS codigo_provincia,
        json_extract_string(body, '$.idescrutinio.municipio.clave') AS codigo_municipio,
        CAST(json_extract(body, '$.censo') AS BIGINT) AS censo, CAST(json_extract(body, '$.votantes') AS BIGINT) AS votantes,
        CAST(json_extract(body, '$.blancos') AS BIGINT) AS blancos, CAST(json_extract(body, '$.nulos') AS BIGINT) AS nulos,
        coalesce(json_array_length(json_extract(body, '$.votos')), 0) > 0 AS has_votes
      FROM l),
m AS (SELECT eleccion_clave, codigo_provincia, codigo_municipio, censo AS censo_ine, votantes - nulos AS votos_validos,
        censo - votantes AS abstenciones, blancos AS votos_blancos, nulos AS votos_nulos, has_votes,
        codigo_municipio = '901' AS overseas FROM r),
p AS (SELECT eleccion_clave, codigo_provincia,
        {", ".join(f"sum({c}) - coalesce(sum({c}) FILTER (WHERE overseas), 0) AS {c}" for c in _JSON_MEASURES)},
        bool_or(has_votes) AS has_votes
      FROM m GROUP BY eleccion_clave, codigo_provincia),
g AS (SELECT eleccion_clave, {", ".join(f"sum({c}) AS {c}" for c in _JSON_MEASURES)}, bool_or(has_votes) AS has_votes
      FROM p GROUP BY eleccion_clave),
u AS (
  SELECT eleccion_clave, 'municipio' AS nivel, codigo_provincia, codigo_municipio, {", ".join(_JSON_MEASURES)}, has_votes
  FROM m WHERE overseas IS NOT TRUE
  UNION ALL SELECT eleccion_clave, 'provincia', codigo_provincia, '999', {", ".join(_JSON_MEASURES)}, has_votes FROM p
  UNION ALL SELECT eleccion_clave, 'ccaa', '99', '999', {", ".join(_JSON_MEASURES)}, has_votes FROM g)
SELECT eleccion_clave, nivel, codigo_provincia, codigo_municipio, CAST(censo_ine AS BIGINT) AS censo_ine,
  CAST(votos_validos AS BIGINT) AS votos_validos,
  CAST(CASE WHEN abstenciones >= 0 THEN abstenciones END AS BIGINT) AS abstenciones,
  CAST(votos_blancos AS BIGINT) AS votos_blancos, CAST(votos_nulos AS BIGINT) AS votos_nulos
FROM u WHERE has_votes"""

ORACLE_SQL["run_json_feed"] = RUN_JSON_FEED_SQL

# Seats: sheet rows routed to observed territories, three-tier party match, allocation units.
MUNICIPALITY_MAP = f"""
cmap AS (SELECT {_pad('codigo_provincia', 2)} AS codigo_provincia, {_pad('codigo_municipio', 3)} AS codigo_municipio,
                min(trim(codigo_circunscripcion)) AS circ
         FROM constituency_map WHERE codigo_municipio IS NOT NULL
           AND {_pad('codigo_municipio', 3)} NOT IN ('999', '990') GROUP BY 1, 2),
assigned AS (
  SELECT u.tipo_eleccion, u.anno, u.mes, u.codigo_ccaa, u.codigo_provincia, u.codigo_municipio,
         coalesce(m.circ, u.codigo_provincia) AS codigo_circunscripcion, m.circ IS NOT NULL AS mapped
  FROM (SELECT DISTINCT tipo_eleccion, anno, mes, codigo_ccaa, codigo_provincia, codigo_municipio
        FROM crows WHERE NOT overseas) u
  LEFT JOIN cmap m ON m.codigo_provincia = u.codigo_provincia AND m.codigo_municipio = u.codigo_municipio)"""

RESOLVED_SHEET_ROWS = f"""
sheet_rows AS (
  SELECT DISTINCT trim(sheet) AS sheet, trim(tipo_eleccion) AS tipo_eleccion, trim(year) AS year, trim(mes) AS mes,
    {_pad('codigo_ccaa', 2)} AS codigo_ccaa, {_pad('codigo_provincia', 2)} AS codigo_provincia,
    trim(codigo_circunscripcion) AS codigo_circunscripcion, {_pad('codigo_municipio', 3)} AS codigo_municipio,
    {_norm('siglas')} AS siglas, {_norm('denominacion')} AS denominacion, nrepresentantes, representantes
  FROM seat_sheets),
routed AS (
  SELECT tipo_eleccion, year AS anno, mes,
    CASE WHEN sheet = 'provincial' AND length(codigo_circunscripcion) >= 3 THEN 'circunscripcion'
         WHEN sheet = 'provincial' THEN 'provincia' WHEN sheet = 'municipal' THEN 'municipio' END AS nivel,
    codigo_provincia,
    CASE WHEN sheet = 'provincial' AND length(codigo_circunscripcion) >= 3 THEN codigo_circunscripcion
         WHEN sheet = 'provincial' THEN codigo_provincia ELSE codigo_municipio END AS codigo_territorio,
    siglas, denominacion, nrepresentantes, CASE WHEN tipo_eleccion <> 'E' THEN representantes END AS representantes
  FROM sheet_rows),
observed AS (
  SELECT tipo_eleccion, anno, mes, 'provincia' AS nivel, codigo_provincia, codigo_provincia AS codigo_territorio
  FROM assigned
  UNION SELECT tipo_eleccion, anno, mes, 'circunscripcion', codigo_provincia, codigo_circunscripcion
  FROM assigned WHERE mapped
  UNION SELECT tipo_eleccion, anno, mes, 'municipio', codigo_provincia, codigo_municipio FROM assigned),
resolved AS (
  SELECT r.* FROM routed r
  WHERE (r.nrepresentantes IS NOT NULL OR (r.tipo_eleccion <> 'E' AND r.representantes IS NOT NULL))
    AND EXISTS (SELECT 1 FROM observed o
                WHERE o.tipo_eleccion = r.tipo_eleccion AND o.anno = r.anno AND o.mes = r.mes AND o.nivel = r.nivel
                  AND o.codigo_provincia = r.codigo_provincia AND o.codigo_territorio = r.codigo_territorio))"""

SEAT_SHEET_RESOLUTION_SQL = f"WITH {CLEAN_STATION_ROWS}, {MUNICIPALITY_MAP}, {RESOLVED_SHEET_ROWS} SELECT * FROM resolved"

_SCOPE_EQ = ("{a}.tipo_eleccion = {b}.tipo_eleccion AND {a}.anno = {b}.anno AND {a}.mes = {b}.mes "
             "AND {a}.codigo_provincia = {b}.codigo_provincia")

CASCADE_SEAT_MATCH_SQL = f"""WITH {CLEAN_STATION_ROWS}, {STATION_VOTES}, {MUNICIPALITY_MAP}, {RESOLVED_SHEET_ROWS},
seats AS (SELECT * FROM resolved WHERE nivel = 'provincia' AND tipo_eleccion <> 'E' AND representantes IS NOT NULL),
vp AS (SELECT DISTINCT tipo_eleccion, anno, mes, codigo_provincia, siglas, denominacion FROM votes WHERE NOT overseas),
by_den AS (SELECT tipo_eleccion, anno, mes, codigo_provincia, denominacion, min(siglas) AS siglas FROM vp
           WHERE denominacion IS NOT NULL GROUP BY ALL HAVING count(*) = 1),
by_sig AS (SELECT tipo_eleccion, anno, mes, codigo_provincia, siglas, min(denominacion) AS denominacion FROM vp
           WHERE siglas IS NOT NULL GROUP BY ALL HAVING count(*) = 1),
m AS (
  SELECT s.tipo_eleccion, s.anno, s.mes, s.codigo_provincia, s.representantes,
    CASE WHEN p.siglas IS NOT NULL THEN p.siglas WHEN d.denominacion IS NOT NULL THEN d.siglas ELSE g.siglas END AS ms,
    CASE WHEN p.siglas IS NOT NULL THEN p.denominacion WHEN d.denominacion IS NOT NULL THEN d.denominacion
         ELSE g.denominacion END AS md,
    p.siglas IS NOT NULL OR d.denominacion IS NOT NULL OR g.siglas IS NOT NULL AS matched
  FROM seats s
  LEFT JOIN vp p ON {_SCOPE_EQ.format(a='p', b='s')} AND p.siglas = s.siglas AND p.denominacion = s.denominacion
  LEFT JOIN by_den d ON {_SCOPE_EQ.format(a='d', b='s')} AND d.denominacion = s.denominacion
  LEFT JOIN by_sig g ON {_SCOPE_EQ.format(a='g', b='s')} AND g.siglas = s.siglas)
SELECT tipo_eleccion, anno, mes, codigo_provincia, ms AS siglas, md AS denominacion,
  CAST(sum(representantes) AS BIGINT) AS representantes
FROM m WHERE matched GROUP BY tipo_eleccion, anno, mes, codigo_provincia, ms, md"""

SEAT_ALLOCATION_UNITS_SQL = f"""WITH {CLEAN_STATION_ROWS}, {MUNICIPALITY_MAP},
p AS (SELECT * FROM assigned WHERE tipo_eleccion IN ('G', 'A'))
SELECT tipo_eleccion, anno, mes, 'circunscripcion' AS nivel, codigo_provincia, codigo_circunscripcion,
  '999' AS codigo_municipio FROM p WHERE mapped
UNION SELECT tipo_eleccion, anno, mes, 'provincia', codigo_provincia, codigo_provincia, '999' FROM p
  GROUP BY tipo_eleccion, anno, mes, codigo_provincia HAVING NOT bool_or(mapped)
UNION SELECT tipo_eleccion, anno, mes, 'municipio', codigo_provincia, codigo_circunscripcion, codigo_municipio
  FROM assigned WHERE tipo_eleccion = 'L'"""

ORACLE_SQL.update({
    "seat_sheet_resolution": SEAT_SHEET_RESOLUTION_SQL,
    "cascade_seat_match": CASCADE_SEAT_MATCH_SQL,
    "seat_allocation_units": SEAT_ALLOCATION_UNITS_SQL,
})

# Flat turnout export: turnout facts joined to nationwide elections and to the territory codes.
FLAT_TURNOUT_EXPORT_SQL = f"""WITH {CLEAN_STATION_ROWS}, {TERRITORIES},
el AS ({ELECTIONS_DIMENSION_SQL}),
tr AS ({TURNOUT_ROLLUP_SQL}),
tt AS (SELECT DISTINCT tipo, codigo_ccaa, codigo_provincia, codigo_municipio, codigo_distrito, codigo_seccion,
         codigo_circunscripcion FROM terr)
SELECT el.id AS eleccion_id, tr.tipo_eleccion, tr.anno, tr.mes, el.fecha, tr.nivel AS tipo, tr.codigo_ccaa,
  tr.codigo_provincia, tr.codigo_municipio, tr.codigo_distrito, tr.codigo_seccion, tt.codigo_circunscripcion,
  tr.censo_ine, tr.votos_validos, tr.abstenciones, tr.votos_blancos, tr.votos_nulos
FROM tr
JOIN el ON el.codigo_ccaa = '99' AND el.tipo_eleccion = tr.tipo_eleccion AND el.year = tr.anno AND el.mes = tr.mes
JOIN tt ON tt.tipo = tr.nivel AND tt.codigo_ccaa = tr.codigo_ccaa AND tt.codigo_provincia = tr.codigo_provincia
  AND tt.codigo_municipio = tr.codigo_municipio AND tt.codigo_distrito = tr.codigo_distrito
  AND tt.codigo_seccion = tr.codigo_seccion"""

# Flat vote export: merged province-level party votes with election, party and family attributes.
FLAT_VOTES_EXPORT_SQL = f"""WITH {CLEAN_STATION_ROWS}, {STATION_VOTES}, {CATALOGUE}, {EXTENDED_PARTIES},
el AS ({ELECTIONS_DIMENSION_SQL}),
mp AS (SELECT v.tipo_eleccion, v.anno, v.mes, v.codigo_provincia, e.id AS partido_id,
         CAST(coalesce(sum(v.votos), 0) AS BIGINT) AS votos
       FROM votes v JOIN extended e ON v.siglas IS NOT DISTINCT FROM e.siglas
         AND v.denominacion IS NOT DISTINCT FROM e.denominacion
       WHERE NOT v.overseas GROUP BY v.tipo_eleccion, v.anno, v.mes, v.codigo_provincia, e.id)
SELECT el.id AS eleccion_id, mp.tipo_eleccion, mp.anno, mp.mes, mp.codigo_provincia, mp.partido_id, x.siglas,
  x.denominacion, f.partido_recode, f.agrupacion, mp.votos
FROM mp
JOIN el ON el.codigo_ccaa = '99' AND el.tipo_eleccion = mp.tipo_eleccion AND el.year = mp.anno AND el.mes = mp.mes
LEFT JOIN extended x ON x.id = mp.partido_id
LEFT JOIN fams f ON f.id = x.partido_recode_id"""

# Seat audit per allocation unit: seats available from the sheet summary, seats won from the party
# match (province units) or the municipal sheet (municipal units).
_UNIT_EQ = "{a}.tipo_eleccion = u.tipo_eleccion AND {a}.anno = u.anno AND {a}.mes = u.mes AND {a}.codigo_provincia = u.codigo_provincia"

SEAT_AUDIT_SQL = f"""WITH u AS ({SEAT_ALLOCATION_UNITS_SQL}),
s AS ({SEAT_SHEET_SUMMARY_SQL}),
c AS ({CASCADE_SEAT_MATCH_SQL}),
ps AS (SELECT tipo_eleccion, year AS anno, mes, codigo_provincia, codigo_circunscripcion, seats_available
       FROM s WHERE sheet = 'provincial' AND codigo_municipio IS NULL),
ms AS (SELECT tipo_eleccion, year AS anno, mes, codigo_provincia, codigo_municipio, seats_available, seats_won
       FROM s WHERE sheet = 'municipal'),
wp AS (SELECT tipo_eleccion, anno, mes, codigo_provincia, sum(representantes) AS won FROM c
       GROUP BY tipo_eleccion, anno, mes, codigo_provincia),
a AS (
  SELECT u.*,
    CAST(CASE WHEN u.nivel = 'municipio' THEN ms.seats_available ELSE ps.seats_available END AS BIGINT)
      AS seats_available,
    CAST(coalesce(CASE WHEN u.nivel = 'municipio' THEN ms.seats_won WHEN u.nivel = 'provincia' THEN wp.won END, 0)
      AS BIGINT) AS seats_won
  FROM u
  LEFT JOIN ps ON u.nivel <> 'municipio' AND {_UNIT_EQ.format(a='ps')}
    AND ps.codigo_circunscripcion = u.codigo_circunscripcion
  LEFT JOIN ms ON u.nivel = 'municipio' AND {_UNIT_EQ.format(a='ms')} AND ms.codigo_municipio = u.codigo_municipio
  LEFT JOIN wp ON {_UNIT_EQ.format(a='wp')})
SELECT *, seats_available IS NULL OR seats_available <= 0 AS invalid_available, seats_won <= 0 AS absent_won,
  NOT (seats_available IS NULL OR seats_available <= 0) AND seats_available <> seats_won AS mismatched
FROM a"""

ORACLE_SQL["seat_audit"] = SEAT_AUDIT_SQL

# Territories dimension: numbered from the top of the tree down, then by full code and constituency.
TERRITORIES_DIMENSION_SQL = f"""WITH {CLEAN_STATION_ROWS}, {TERRITORIES},
t AS (SELECT DISTINCT tipo, codigo_ccaa, codigo_provincia, codigo_circunscripcion, codigo_municipio,
        codigo_distrito, codigo_seccion,
        codigo_ccaa || codigo_provincia || codigo_municipio || codigo_distrito || codigo_seccion AS codigo_completo
      FROM terr)
SELECT CAST(row_number() OVER (
         ORDER BY list_position(['ccaa', 'provincia', 'circunscripcion', 'municipio', 'distrito', 'seccion'], tipo),
                  codigo_completo NULLS FIRST, codigo_circunscripcion NULLS FIRST) AS BIGINT) AS id, *
FROM t"""

ORACLE_SQL["territories_dimension"] = TERRITORIES_DIMENSION_SQL

# Pending seat work lists: units without positive seats available, and every vote party of a unit
# whose seats won are missing, not positive or differ from the seats available.
_UNIT_COLS = "a.tipo_eleccion, a.anno, a.mes, a.nivel, a.codigo_provincia, a.codigo_circunscripcion, a.codigo_municipio"

PENDING_SEAT_LISTS_SQL = f"""WITH a AS ({SEAT_AUDIT_SQL}),
v AS ({STATION_CLEAN_SQL}),
pp AS (SELECT DISTINCT tipo_eleccion, anno, mes, codigo_provincia, siglas, denominacion FROM v WHERE NOT overseas),
pm AS (SELECT DISTINCT tipo_eleccion, anno, mes, codigo_provincia, codigo_municipio, siglas, denominacion
       FROM v WHERE NOT overseas)
SELECT CASE WHEN a.nivel = 'municipio' THEN 'nrepresentantes_muni' ELSE 'nrepresentantes_prov' END AS lista,
  {_UNIT_COLS}, CAST(NULL AS VARCHAR) AS siglas, CAST(NULL AS VARCHAR) AS denominacion, a.seats_available, a.seats_won
FROM a WHERE a.invalid_available
UNION ALL
SELECT 'representantes_prov', {_UNIT_COLS}, pp.siglas, pp.denominacion, a.seats_available, a.seats_won
FROM a JOIN pp ON pp.tipo_eleccion = a.tipo_eleccion AND pp.anno = a.anno AND pp.mes = a.mes
  AND pp.codigo_provincia = a.codigo_provincia
WHERE a.nivel <> 'municipio' AND (a.absent_won OR a.mismatched)
UNION ALL
SELECT 'representantes_muni', {_UNIT_COLS}, pm.siglas, pm.denominacion, a.seats_available, a.seats_won
FROM a JOIN pm ON pm.tipo_eleccion = a.tipo_eleccion AND pm.anno = a.anno AND pm.mes = a.mes
  AND pm.codigo_provincia = a.codigo_provincia AND pm.codigo_municipio = a.codigo_municipio
WHERE a.nivel = 'municipio' AND (a.absent_won OR a.mismatched)"""

ORACLE_SQL["pending_seat_lists"] = PENDING_SEAT_LISTS_SQL
