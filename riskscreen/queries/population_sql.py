"""DuckDB reference SQL for the public-health queries."""

from riskscreen.queries.preparation_sql import PREPARED_FEATURES, SURVEY_FEATURES
from riskscreen.queries.scoring_sql import FOREST_SCORES, PRODUCTION_VERSION

PREVALENCE_CUBE = """
SELECT survey_year, level, c.departamento, zona, area_urbana, nombre, n, n_leve, n_alto, n_alto / n AS prevalence
FROM (
    SELECT survey_year, grouping(departamento, zona, area_urbana)::INTEGER AS level, departamento, zona,
        area_urbana, count(*) AS n, count(*) FILTER (clase = 1) AS n_leve, count(*) FILTER (clase = 2) AS n_alto
    FROM feature_archive GROUP BY survey_year, CUBE (departamento, zona, area_urbana)
) AS c LEFT JOIN departments AS d ON d.departamento = c.departamento"""

PRIORITY_POPULATIONS = """
SELECT survey_year, zona,
    row_number() OVER (PARTITION BY survey_year, zona ORDER BY n_alto / n DESC, departamento)::INTEGER AS priority,
    departamento, nombre, n, n_alto, n_alto / n AS prevalence
FROM (
    SELECT survey_year, zona, a.departamento, nombre, count(*) AS n, count(*) FILTER (clase = 2) AS n_alto
    FROM feature_archive AS a JOIN departments AS d ON d.departamento = a.departamento GROUP BY ALL
) QUALIFY priority <= 3"""

PREVALENCE_TREND = f"""
WITH recent AS ({PREPARED_FEATURES}),
counts AS (
    SELECT departamento, survey_year, count(*) AS n, count(*) FILTER (clase = 2) AS high
    FROM (
        SELECT * FROM recent
        UNION ALL BY NAME
        SELECT * FROM feature_archive WHERE survey_year NOT IN (SELECT survey_year FROM recent)
    ) GROUP BY departamento, survey_year
)
SELECT departamento, survey_year, n, high / n AS prevalence, lag(survey_year) OVER years AS previous_year,
    lag(high / n) OVER years AS previous_prevalence, high / n - lag(high / n) OVER years AS change,
    sum(high) OVER nation / sum(n) OVER nation AS national_prevalence
FROM counts WINDOW years AS (PARTITION BY departamento ORDER BY survey_year), nation AS (PARTITION BY survey_year)"""

WEIGHTED_PREVALENCE = """
WITH kept AS (
    SELECT survey_year, floor(estrato / 100)::INTEGER AS departamento, estrato, cluster_id, sample_weight AS w,
        (hs05_0097 > 88)::INTEGER AS y
    FROM survey_responses
    WHERE isfinite(imc_m) AND hs05_0097 > -1 AND hs05_0097 <= 999 AND isfinite(sample_weight) AND sample_weight > 0
        AND estrato IS NOT NULL AND cluster_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY response_id
        ORDER BY received_at DESC, survey_year DESC, estrato DESC, cluster_id DESC, w DESC, hs05_0097 DESC) = 1
), totals AS (
    SELECT survey_year, departamento, count(*) AS n, sum(w) AS population, sum(w * y) / sum(w) AS prevalence
    FROM kept GROUP BY survey_year, departamento
), clusters AS (
    SELECT survey_year, departamento, estrato, sum(w * (y - prevalence) / population) AS z
    FROM kept JOIN totals USING (survey_year, departamento) GROUP BY survey_year, departamento, estrato, cluster_id
), strata AS (
    SELECT survey_year, departamento, count(*) AS m,
        CASE WHEN m > 1 THEN m / (m - 1) * m * var_pop(z) ELSE 0 END AS contribution
    FROM clusters GROUP BY survey_year, departamento, estrato
)
SELECT totals.*, sqrt(sum(contribution)) AS std_error
FROM totals JOIN strata USING (survey_year, departamento) GROUP BY ALL"""

SCREENABLE_ROWS = (
    f"SELECT * FROM ({SURVEY_FEATURES}) WHERE COLUMNS(* EXCLUDE (clase)) IS NOT NULL"
)

SCREENED_PREVALENCE = f"""
SELECT survey_year, departamento, count(clase) AS n_measured, count(*) FILTER (clase = 2) AS n_alto_measured,
    count(*) FILTER (clase IS NULL) AS n_screened,
    count(*) FILTER (clase IS NULL AND predicted = 2) AS n_alto_screened,
    n_alto_measured / nullif(n_measured, 0) AS prevalence_measured,
    (n_alto_measured + n_alto_screened) / count(*) AS prevalence_all
FROM ({FOREST_SCORES.format(rows=SCREENABLE_ROWS, version=PRODUCTION_VERSION)}) GROUP BY survey_year, departamento"""

PROGRAM_IMPACT = """
WITH listed AS (
    SELECT departamento AS own, program_year IS NULL AS control, survey_year, (clase = 2)::INTEGER AS high
    FROM feature_archive JOIN departments USING (departamento)
)
SELECT departamento, nombre, program_year,
    count(high) FILTER (NOT control AND survey_year < program_year) AS n_before,
    count(high) FILTER (NOT control AND survey_year >= program_year) AS n_after,
    avg(high) FILTER (NOT control AND survey_year < program_year) AS treated_before,
    avg(high) FILTER (NOT control AND survey_year >= program_year) AS treated_after,
    avg(high) FILTER (control AND survey_year < program_year) AS control_before,
    avg(high) FILTER (control AND survey_year >= program_year) AS control_after,
    (treated_after - treated_before) - (control_after - control_before) AS effect
FROM departments LEFT JOIN listed ON own = departamento OR control
WHERE program_year IS NOT NULL GROUP BY departamento, nombre, program_year"""

ODDS_RATIOS = """
WITH tables AS (
    SELECT survey_year, factor, count(*) FILTER (exposed = 1 AND clase = 2) AS a,
        count(*) FILTER (exposed = 1 AND clase <> 2) AS b, count(*) FILTER (exposed <> 1 AND clase = 2) AS c,
        count(*) FILTER (exposed <> 1 AND clase <> 2) AS d,
        CASE WHEN least(a, b, c, d) > 0 THEN exp(1.96 * sqrt(1 / a + 1 / b + 1 / c + 1 / d)) END AS margin
    FROM (
        SELECT survey_year, clase, unnest(['anemia', 'area_urbana', 'altitud_alta', 'embarazada']) AS factor,
            unnest([anemia, area_urbana, altitud_alta, embarazada]) AS exposed
        FROM feature_archive
    ) GROUP BY survey_year, factor
)
SELECT survey_year, factor, a AS exposed_cases, b AS exposed_others, c AS unexposed_cases, d AS unexposed_others,
    CASE WHEN margin IS NOT NULL THEN (a * d) / (b * c) END AS odds_ratio,
    odds_ratio / margin AS ci_low, odds_ratio * margin AS ci_high
FROM tables"""
