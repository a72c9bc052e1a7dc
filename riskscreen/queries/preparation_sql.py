"""DuckDB reference SQL for the preparation queries."""

RAW_COLUMNS = "estrato area altitud imc_m hs05_0095 hs05_0096 hs05_0097 tip_anemia_m hs06_0121".split()

CLEAN_RESPONSES = f"""
SELECT * REPLACE ({", ".join(f"CASE WHEN isfinite({c}) THEN {c} END AS {c}" for c in RAW_COLUMNS[2:])})
FROM survey_responses"""

DERIVED_COLUMNS = """
    round_even(imc_m * 1e4, 0) / 1e4 AS imc,
    round_even(hs05_0095 * 1e1, 0) / 1e1 AS peso,
    round_even(hs05_0096 * 1e1, 0) / 1e1 AS talla,
    CASE WHEN tip_anemia_m >= 2 THEN 1 ELSE 0 END AS anemia,
    CASE WHEN area = 1 THEN 1 ELSE 0 END AS area_urbana,
    CASE WHEN altitud >= 2500 THEN 1 ELSE 0 END AS altitud_alta,
    CASE WHEN hs06_0121 = 1 THEN 1 ELSE 0 END AS embarazada,
    TRY_CAST(floor(estrato / 100) AS INTEGER) AS departamento,
    CASE WHEN altitud > -1 AND altitud <= 500 THEN 1
         WHEN altitud > 500 AND altitud <= 2500 THEN 2
         WHEN altitud > 2500 AND altitud <= 9999 THEN 3 END AS zona,
    CASE WHEN hs05_0097 > -1 AND hs05_0097 <= 80 THEN 0
         WHEN hs05_0097 > 80 AND hs05_0097 <= 88 THEN 1
         WHEN hs05_0097 > 88 AND hs05_0097 <= 999 THEN 2 END AS clase"""

SURVEY_FEATURES = f"""
SELECT response_id, survey_year, {DERIVED_COLUMNS} FROM ({CLEAN_RESPONSES}) WHERE imc_m IS NOT NULL"""

PREPARED_FEATURES = f"""
SELECT DISTINCT * EXCLUDE (response_id) FROM ({SURVEY_FEATURES}) WHERE COLUMNS(*) IS NOT NULL"""

SURVEY_VIOLATIONS = f"""
SELECT response_id, survey_year, estrato, altitud, hs05_0097,
    list_filter([
        CASE WHEN estrato IS NULL THEN 'estrato_missing' END,
        CASE WHEN altitud IS NULL THEN 'altitud_missing' END,
        CASE WHEN altitud <= -1 OR altitud > 9999 THEN 'altitud_range' END,
        CASE WHEN hs05_0097 IS NULL THEN 'waist_missing' END,
        CASE WHEN hs05_0097 <= -1 OR hs05_0097 > 999 THEN 'waist_range' END
    ], lambda rule: rule IS NOT NULL) AS violations
FROM ({CLEAN_RESPONSES})
WHERE imc_m IS NOT NULL AND len(violations) > 0"""

ROW_COUNTS = f"""
WITH fates AS (
    SELECT *, CASE WHEN imc IS NULL THEN 'outside'
                   WHEN departamento IS NULL OR zona IS NULL OR clase IS NULL THEN 'violating'
                   WHEN peso IS NULL OR talla IS NULL THEN 'incomplete'
                   ELSE 'kept' END AS fate
    FROM (SELECT survey_year, {DERIVED_COLUMNS} FROM ({CLEAN_RESPONSES}))
)
SELECT survey_year,
    count(*) AS n_raw,
    count(*) FILTER (fate = 'outside') AS n_outside,
    count(*) FILTER (fate = 'violating') AS n_violating,
    count(*) FILTER (fate = 'incomplete') AS n_incomplete,
    count(*) FILTER (fate = 'kept') - count(DISTINCT fates) FILTER (fate = 'kept') AS n_duplicate,
    count(DISTINCT fates) FILTER (fate = 'kept') AS n_final
FROM fates GROUP BY survey_year"""

UPLOAD_CELLS = r"""
SELECT upload_id, path, content,
    regexp_extract(regexp_replace(regexp_extract(path, '[^/]*$'), '\.[^.]*$', ''), '[^_]*$') AS file_year,
    [
        [trim(cell, '"') FOR cell IN regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1)]
        FOR line IN regexp_extract_all(ltrim(content, chr(65279)), '(?:"[^"]*"|[^"\r\n])+')
    ] AS cells
FROM survey_uploads"""

UPLOAD_LAYOUTS = f"""
SELECT *, [name FOR name IN {RAW_COLUMNS} IF NOT coalesce(list_contains(cells[1], name), false)] AS absent
FROM ({UPLOAD_CELLS})"""

CELL_VALUE = r"""
CASE WHEN regexp_full_match({0}, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *') AND isfinite(TRY_CAST({0} AS DOUBLE))
     THEN TRY_CAST({0} AS DOUBLE) END AS {0}"""

UPLOAD_RECORDS = f"""
WITH records AS (
    SELECT upload_id, file_year, cells[1] AS header, unnest(cells[2:]) AS record
    FROM ({UPLOAD_LAYOUTS}) WHERE len(absent) = 0
), texts AS (
    SELECT upload_id, file_year, {", ".join(f"record[list_position(header, '{c}')] AS {c}" for c in RAW_COLUMNS)}
    FROM records
)
SELECT upload_id, file_year, {", ".join(map(CELL_VALUE.format, RAW_COLUMNS))} FROM texts"""

REJECTED_UPLOADS = f"""
SELECT upload_id, path, file_year,
    CASE WHEN content IS NULL THEN 'no content'
         WHEN len(cells) = 0 THEN 'empty file'
         ELSE 'missing columns: ' || array_to_string(absent, ', ') END AS reason
FROM ({UPLOAD_LAYOUTS}) WHERE len(absent) > 0"""

LATEST_UPLOAD_IDS = """
SELECT upload_id FROM survey_uploads
QUALIFY row_number() OVER (PARTITION BY path ORDER BY received_at DESC, upload_id DESC) = 1"""

PREPARED_UPLOADS = f"""
SELECT DISTINCT * FROM (
    SELECT file_year, {DERIVED_COLUMNS} FROM ({UPLOAD_RECORDS}) WHERE upload_id IN ({LATEST_UPLOAD_IDS})
) WHERE COLUMNS(*) IS NOT NULL"""

LATEST_FORMS = f"""
SELECT response_id, survey_year, received_at, imc_m, hs05_0095, hs05_0096, hs05_0097
FROM ({CLEAN_RESPONSES})
QUALIFY row_number() OVER (
    PARTITION BY response_id
    ORDER BY received_at DESC, survey_year DESC, imc_m DESC NULLS LAST, hs05_0095 DESC NULLS LAST,
        hs05_0096 DESC NULLS LAST, hs05_0097 DESC NULLS LAST) = 1"""

CLASS_DISTRIBUTION = """
WITH cells AS (SELECT DISTINCT survey_year, unnest([0, 1, 2]) AS clase FROM feature_archive)
SELECT survey_year, clase,
    ['Sin riesgo (≤80cm)', 'Riesgo leve (81-88cm)', 'Riesgo alto (>88cm)'][clase + 1] AS etiqueta,
    count(imc) AS n,
    100 * count(imc) / sum(count(imc)) OVER (PARTITION BY survey_year) AS pct
FROM cells LEFT JOIN feature_archive USING (survey_year, clase)
GROUP BY survey_year, clase"""

MISSING_VALUES = " UNION ALL ".join(f"""
    SELECT survey_year, '{column}' AS column_name,
        count(*) AS n_rows,
        count(*) - count({column}) AS n_missing,
        count(imc_m) AS n_population,
        count(imc_m) FILTER ({column} IS NULL) AS n_missing_population,
        n_missing_population / nullif(n_population, 0) AS missing_share
    FROM ({CLEAN_RESPONSES}) GROUP BY survey_year""" for column in RAW_COLUMNS)

ANEMIA_IMPUTATION = f"""
SELECT survey_year, floor(estrato / 100)::INTEGER AS departamento,
    count(*) AS n,
    count(tip_anemia_m) AS n_tested,
    count(*) FILTER (tip_anemia_m >= 2) AS n_anemia,
    (n - n_tested) / n AS imputed_share,
    n_anemia / n AS rate_imputed,
    n_anemia / nullif(n_tested, 0) AS rate_tested
FROM ({CLEAN_RESPONSES}) WHERE imc_m IS NOT NULL GROUP BY 1, 2"""
