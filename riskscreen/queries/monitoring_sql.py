"""DuckDB reference SQL for the monitoring queries."""

from riskscreen.queries.training_sql import (
    ARCHIVE_LONG_FORMAT,
    UNPIVOT_FEATURES,
    FEATURES,
    VALID_REQUESTS,
)

PREDICTIONS = "(SELECT DISTINCT * FROM prediction_log)"

STATISTICS = """
    count(*) AS n_registros,
    avg(imc) FILTER (isfinite(imc)) AS imc_mean,
    stddev_samp(imc) FILTER (isfinite(imc)) AS imc_std,
    avg(peso) FILTER (isfinite(peso)) AS peso_mean,
    avg(talla) FILTER (isfinite(talla)) AS talla_mean,
    coalesce(avg((clase = 0)::INTEGER), 0) AS prop_clase0,
    coalesce(avg((clase = 1)::INTEGER), 0) AS prop_clase1,
    coalesce(avg((clase = 2)::INTEGER), 0) AS prop_clase2"""

DRIFT_TESTS = """
    100 * abs(imc_mean - 25.64) / 25.64 AS cambio_pct, coalesce(cambio_pct > 10, false) AS alerta_imc,
    abs(prop_clase2 - 0.332) AS cambio_absoluto, cambio_absoluto > 0.15 AS alerta_clases,
    alerta_imc::INTEGER + alerta_clases::INTEGER AS n_alertas"""

YEARLY_STATISTICS = (
    f"SELECT survey_year, {STATISTICS} FROM feature_archive GROUP BY survey_year"
)

DRIFT_REPORT = f"""
SELECT survey_year, n_registros, round_even(COLUMNS('_mean|_std|prop_') * 1e4, 0) / 1e4,
    round_even(t.cambio_pct * 1e2, 0) / 1e2 AS cambio_pct, alerta_imc,
    CASE WHEN alerta_imc THEN 'ALERTA: IMC media cambió ' || printf('%.1f', t.cambio_pct) || '%'
         ELSE 'OK' END AS mensaje_imc,
    round_even(t.cambio_absoluto * 1e4, 0) / 1e4 AS cambio_absoluto, alerta_clases,
    CASE WHEN alerta_clases THEN 'ALERTA: Clase 2 cambió ' || printf('%.3f', t.cambio_absoluto) || ' puntos'
         ELSE 'OK' END AS mensaje_clases,
    n_alertas, n_alertas > 0 AS hay_alertas
FROM (SELECT *, {DRIFT_TESTS} FROM ({YEARLY_STATISTICS})) AS t"""

YEARLY_BASELINES = f"""
SELECT survey_year, round_even(COLUMNS(* EXCLUDE (survey_year)) * 1e4, 0) / 1e4 FROM (
    SELECT survey_year, imc_mean, imc_std, peso_mean, prop_clase0 AS proporcion_clase0,
        prop_clase1 AS proporcion_clase1, prop_clase2 AS proporcion_clase2
    FROM ({YEARLY_STATISTICS}))"""

YEAR_OVER_YEAR_DRIFT = f"""
SELECT s.survey_year, b.survey_year AS baseline_year, coalesce(b.imc_mean, 25.64) AS imc_baseline, s.imc_mean,
    100 * abs(s.imc_mean - imc_baseline) / nullif(imc_baseline, 0) AS cambio_pct,
    coalesce(cambio_pct > 10, false) AS alerta_imc,
    coalesce(b.proporcion_clase2, 0.332) AS prop_baseline, prop_clase2,
    abs(prop_clase2 - prop_baseline) > 0.15 AS alerta_clases
FROM ({YEARLY_STATISTICS}) AS s ASOF LEFT JOIN ({YEARLY_BASELINES}) AS b ON s.survey_year > b.survey_year"""

SERVED_DRIFT = f"""
SELECT * EXCLUDE (prop_clase0, prop_clase1), {DRIFT_TESTS}
FROM (SELECT model_name, version, {STATISTICS} FROM {PREDICTIONS} GROUP BY model_name, version)"""

DEPARTMENT_ALERTS = f"""
WITH baselines AS (
    SELECT departamento, unnest(['imc', 'clase']) AS variable,
        unnest([avg(imc), avg((clase = 2)::INTEGER)]) AS baseline
    FROM feature_archive GROUP BY departamento
), served AS (
    SELECT date_trunc('week', served_at)::DATE AS week_start, departamento, unnest(['imc', 'clase']) AS variable,
        unnest([imc, (clase = 2)::DOUBLE]) AS value
    FROM {PREDICTIONS} WHERE served_at IS NOT NULL
)
SELECT week_start, departamento, variable, count(*) AS n, baseline, avg(value) AS actual,
    abs(actual - baseline) / CASE WHEN variable = 'imc' THEN nullif(baseline, 0) ELSE 1 END AS change
FROM served JOIN baselines USING (departamento, variable) WHERE isfinite(value)
GROUP BY week_start, departamento, variable, baseline
HAVING change > CASE WHEN variable = 'imc' THEN 0.10 ELSE 0.15 END"""

FEATURE_DRIFT = f"""
SELECT feature, coalesce(n, 0) AS n_requests, mean_baseline, mean_actual,
    100 * abs(mean_actual - mean_baseline) / nullif(abs(mean_baseline), 0) AS cambio_pct,
    coalesce(cambio_pct > 10, false) AS alerta
FROM (SELECT unnest({FEATURES}) AS feature)
LEFT JOIN (SELECT feature, avg(value) AS mean_baseline FROM ({ARCHIVE_LONG_FORMAT}) GROUP BY feature) USING (feature)
LEFT JOIN (
    SELECT feature, count(*) AS n, avg(value) AS mean_actual
    FROM (SELECT {UNPIVOT_FEATURES} FROM ({VALID_REQUESTS})) GROUP BY feature
) USING (feature)"""

DISTRIBUTION_SHIFT = """
WITH years AS (
    SELECT survey_year, lag(survey_year) OVER w AS previous_year, count(*) AS n, lag(count(*)) OVER w AS n_previous
    FROM feature_archive GROUP BY survey_year WINDOW w AS (ORDER BY survey_year) QUALIFY previous_year IS NOT NULL
), gaps AS (
    SELECT y.*, sum((a.survey_year = y.survey_year)::INTEGER) OVER w / n
        - sum((a.survey_year = previous_year)::INTEGER) OVER w / n_previous AS gap
    FROM years AS y JOIN feature_archive AS a ON a.survey_year IN (y.survey_year, previous_year)
    WINDOW w AS (PARTITION BY y.survey_year ORDER BY imc)
)
SELECT * EXCLUDE (gap), max(abs(gap)) AS distance FROM gaps GROUP BY ALL"""

LOG_AUDIT = """
WITH checked AS (
    SELECT *, [probabilidades.sin_riesgo, probabilidades.riesgo_leve, probabilidades.riesgo_alto] AS p,
        clase IS NULL OR clase NOT IN (0, 1, 2) AS bad_class,
        len([x FOR x IN p IF x BETWEEN 0 AND 1]) < 3 OR abs(p[1] + p[2] + p[3] - 1) >= 0.01 AS bad_shares
    FROM prediction_log
)
SELECT logged_at::DATE AS day, count(*) AS n_rows, count(DISTINCT prediction_id) AS n_predictions,
    count(DISTINCT prediction_id) FILTER (served_at IS NULL) AS n_undated,
    count(DISTINCT prediction_id) FILTER (logged_at > served_at + INTERVAL 1 HOUR) AS n_late,
    count(DISTINCT prediction_id) FILTER (bad_class) AS n_bad_class,
    count(DISTINCT prediction_id) FILTER (bad_shares) AS n_bad_probabilities,
    count(DISTINCT prediction_id) FILTER (NOT bad_class AND NOT bad_shares AND list_max(p) > p[clase + 1])
        AS n_mismatch
FROM checked GROUP BY day"""
