"""DuckDB reference SQL for the output of the streaming jobs after all input is processed."""

from riskscreen.queries.monitoring_sql import DRIFT_TESTS, PREDICTIONS, STATISTICS
from riskscreen.queries.preparation_sql import (
    LATEST_UPLOAD_IDS,
    UPLOAD_LAYOUTS,
    UPLOAD_RECORDS,
)
from riskscreen.queries.scoring_sql import (
    CHECKED_FIELDS,
    FOREST_SCORES,
    PRODUCTION_VERSION,
    CLASS_PROBABILITIES,
    STAGING_VERSION,
)
from riskscreen.queries.training_sql import VALID_REQUESTS

VERSION_AROUND_RELEASE = f"""
coalesce(CASE WHEN received_at >= TIMESTAMP '2025-04-01' THEN {STAGING_VERSION} END, {PRODUCTION_VERSION})"""

PREDICTIONS_AROUND_RELEASE = f"""
SELECT request_id, version, predicted AS clase, {CLASS_PROBABILITIES}
FROM ({FOREST_SCORES.format(rows=VALID_REQUESTS, version=VERSION_AROUND_RELEASE)})"""

DAILY_DRIFT = f"""
SELECT day, n_registros AS n, imc_mean, prop_clase2, alerta_imc, alerta_clases FROM (
    SELECT *, {DRIFT_TESTS} FROM (
        SELECT served_at::DATE AS day, {STATISTICS} FROM {PREDICTIONS} WHERE served_at IS NOT NULL GROUP BY day))"""

HOURLY_REJECTIONS = f"""
SELECT date_trunc('hour', received_at) AS hour_start, count(DISTINCT request_id) AS n_requests,
    count(DISTINCT request_id) FILTER (rule IS NOT NULL) AS n_rejected,
    count(DISTINCT request_id) FILTER (rule = 'missing') AS n_missing,
    count(DISTINCT request_id) FILTER (rule = 'range') AS n_range,
    count(DISTINCT request_id) FILTER (rule = 'fraction') AS n_fraction,
    n_rejected / n_requests AS rejected_share
FROM ({CHECKED_FIELDS}) JOIN (SELECT DISTINCT request_id, received_at FROM score_requests) USING (request_id)
GROUP BY hour_start"""

STORED_UPLOADS = f"""
SELECT path, upload_id, u.file_year, len(absent) = 0 AS usable, count(r.file_year) AS n_records,
    count(imc_m) AS n_measured, avg(imc_m) AS imc_mean
FROM ({UPLOAD_LAYOUTS}) AS u LEFT JOIN ({UPLOAD_RECORDS}) AS r USING (upload_id)
WHERE upload_id IN ({LATEST_UPLOAD_IDS}) GROUP BY 1, 2, 3, 4"""

SERVING_VERSIONS = """
SELECT model_name, max(version) FILTER (stage = 'Production') AS production_version,
    max(version) FILTER (stage = 'Staging') AS staging_version, count(*) FILTER (stage = 'Archived') AS n_archived,
    max(event_no) AS last_event_no
FROM (SELECT * FROM stage_events QUALIFY event_no = max(event_no) OVER (PARTITION BY model_name, version))
GROUP BY model_name"""
