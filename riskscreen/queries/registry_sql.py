"""DuckDB reference SQL for the registry queries."""

FINITE_METRIC = "CASE WHEN isfinite({0}) THEN {0} END"
F1 = FINITE_METRIC.format("metrics['f1_macro']")

CURRENT_STAGES = """
WITH last_events AS (
    SELECT model_name, version, stage, changed_at, count(*) OVER (PARTITION BY model_name, version) AS n_events
    FROM stage_events QUALIFY event_no = max(event_no) OVER (PARTITION BY model_name, version)
)
SELECT model_name, version, coalesce(e.stage, 'None') AS stage, changed_at, coalesce(e.n_events, 0) AS n_events,
    version = max(version) OVER (PARTITION BY model_name, coalesce(e.stage, 'None')) AS latest_in_stage
FROM model_versions LEFT JOIN last_events AS e USING (model_name, version)"""

CATALOG = f"""
SELECT s.*, v.run_id, r.model_type, r.year_tag, r.metrics, r.run_id IS NOT NULL AS has_run, {F1} AS f1
FROM ({CURRENT_STAGES}) AS s
JOIN model_versions AS v USING (model_name, version)
LEFT JOIN model_runs AS r ON r.run_id = v.run_id"""

SERVED_VERSIONS = (
    f"SELECT * FROM ({CATALOG}) WHERE stage = 'Production' AND latest_in_stage"
)

CANDIDATES = f"""
SELECT * FROM ({CATALOG}) WHERE stage IN ('None', 'Staging') AND latest_in_stage AND year_tag = '2024'
QUALIFY version = max(version) OVER (PARTITION BY model_name)"""

PRODUCTION_MODELS = f"""
SELECT model_name, version, count(*) OVER (PARTITION BY model_name) AS n_in_production, changed_at AS since,
    run_id, model_type, year_tag, f1 AS f1_macro,
    {FINITE_METRIC.format("metrics['accuracy']")} AS accuracy,
    {FINITE_METRIC.format("metrics['auc_roc_macro']")} AS auc_roc_macro,
    'v' || version || '_' || model_type AS modelo_version
FROM ({CATALOG}) WHERE stage = 'Production' QUALIFY latest_in_stage"""

PROMOTION_CANDIDATES = f"""
SELECT model_name, latest_none, latest_staging, c.version, c.run_id,
    CASE WHEN c.version IS NOT NULL THEN 'found'
         WHEN latest_none IS NULL AND latest_staging IS NULL THEN 'no_open_version'
         ELSE 'other_year' END AS status
FROM (
    SELECT model_name, max(version) FILTER (stage = 'None') AS latest_none,
        max(version) FILTER (stage = 'Staging') AS latest_staging
    FROM ({CURRENT_STAGES}) GROUP BY model_name
) LEFT JOIN ({CANDIDATES}) AS c USING (model_name)"""

METRIC_COMPARISON = f"""
SELECT model_name, metric, c.version,
    coalesce({FINITE_METRIC.format("c.metrics[metric]")}, 0) AS new_value,
    CASE WHEN p.has_run THEN coalesce({FINITE_METRIC.format("p.metrics[metric]")}, 0) END AS production_value,
    new_value - production_value AS difference,
    CASE WHEN difference > 0 THEN '↑' WHEN difference <= 0 THEN '↓' END AS direction
FROM (SELECT *, unnest(['f1_macro', 'f1_clase1', 'auc_roc_macro', 'accuracy']) AS metric FROM ({CANDIDATES})) AS c
LEFT JOIN ({SERVED_VERSIONS}) AS p USING (model_name)"""

PROMOTION_DECISIONS = f"""
SELECT model_name, c.version, p.version AS production_version, coalesce(c.f1, 0) AS f1_new,
    CASE WHEN p.has_run THEN coalesce(p.f1, 0) END AS f1_production,
    CASE WHEN f1_new < 0.65 THEN 'below_minimum'
         WHEN f1_production IS NULL THEN 'first_version'
         WHEN f1_new < f1_production - 0.05 THEN 'dropped'
         WHEN f1_new >= f1_production THEN 'improved'
         ELSE 'within_threshold' END AS reason,
    reason NOT IN ('below_minimum', 'dropped') AS promoted
FROM ({CANDIDATES}) AS c LEFT JOIN ({SERVED_VERSIONS}) AS p USING (model_name)"""

FORCED_STAGES = f"""
SELECT model_name, s.version, stage AS stage_before,
    CASE s.version WHEN d.version THEN 'Production' WHEN production_version THEN 'Archived' ELSE stage END
        AS stage_after,
    coalesce(s.version = d.version AND NOT promoted, false) AS overridden
FROM ({CURRENT_STAGES}) AS s LEFT JOIN ({PROMOTION_DECISIONS}) AS d USING (model_name)"""

REGISTERED_VERSIONS = """
SELECT model_name, version, run_id, false AS is_new FROM model_versions
UNION ALL
SELECT name,
    coalesce((SELECT max(version) FROM model_versions WHERE model_name = name), 0)
        + row_number() OVER (PARTITION BY name ORDER BY started_at, run_id),
    run_id, true
FROM (SELECT *, family || '_' || model_type AS name FROM model_runs) ANTI JOIN model_versions USING (run_id)
WHERE status = 'FINISHED' AND model_type IS NOT NULL"""

LATEST_RUNS = """
SELECT * FROM model_runs WHERE status = 'FINISHED' AND year_tag IS NOT NULL AND model_type IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY family, year_tag, model_type ORDER BY started_at DESC, run_id DESC) = 1"""

LEADERBOARD = f"""
SELECT *, position = 1 AS best FROM (
    SELECT family, year_tag, model_type, run_id, coalesce({F1}, 0) AS f1_macro,
        {FINITE_METRIC.format("metrics['auc_roc_macro']")} AS auc_roc_macro,
        row_number() OVER (
            PARTITION BY family, year_tag
            ORDER BY f1_macro DESC,
                list_position(['DecisionTree', 'RandomForest', 'GradientBoosting', 'MLP', 'NaiveBayes'], model_type)
                    NULLS LAST,
                model_type)::INTEGER AS position
    FROM ({LATEST_RUNS}))"""

METRIC_HISTORY = f"""
SELECT *, lag(survey_year) OVER years AS previous_year, lag(value) OVER years AS previous_value,
    value - lag(value) OVER years AS change
FROM (
    SELECT family, model_type, TRY_CAST(year_tag AS INTEGER) AS survey_year,
        unnest(map_keys(metrics)) AS metric, unnest(map_values(metrics)) AS value
    FROM ({LATEST_RUNS}) WHERE regexp_full_match(year_tag, '[0-9][0-9][0-9][0-9]')
) WHERE isfinite(value)
WINDOW years AS (PARTITION BY family, model_type, metric ORDER BY survey_year)"""

RELEASE_HISTORY = """
WITH spans AS (
    SELECT model_name, version, min(event_no) AS first_no, max(event_no) AS last_no,
        arg_min(changed_at, event_no) AS released_at
    FROM stage_events WHERE stage = 'Production' GROUP BY model_name, version
), releases AS (
    SELECT s.*, year_tag,
        row_number() OVER w = 1 OR year_tag IS DISTINCT FROM lag(year_tag) OVER w AS is_major
    FROM spans AS s JOIN model_versions USING (model_name, version) LEFT JOIN model_runs USING (run_id)
    WINDOW w AS (PARTITION BY model_name ORDER BY first_no)
), majors AS (
    SELECT *, sum(is_major::INTEGER) OVER (PARTITION BY model_name ORDER BY first_no) AS major FROM releases
)
SELECT model_name, version, year_tag,
    'v' || major || '.' || (row_number() OVER (PARTITION BY model_name, major ORDER BY first_no) - 1) AS release,
    released_at,
    (SELECT arg_min(changed_at, event_no) FROM stage_events AS e
     WHERE e.model_name = m.model_name AND e.version = m.version AND event_no > last_no) AS retired_at
FROM majors AS m"""

RETIREMENT_DECISIONS = f"""
WITH released AS (
    SELECT * FROM ({CATALOG})
    SEMI JOIN (SELECT * FROM stage_events WHERE stage = 'Production') USING (model_name, version)
), means AS (
    SELECT model_name, avg(imc) FILTER (isfinite(imc)) AS imc_mean
    FROM (SELECT DISTINCT * FROM prediction_log) GROUP BY model_name
)
SELECT s.model_name, s.version, p.version AS previous_version, s.f1 AS f1_current, p.f1 AS f1_previous,
    coalesce(s.f1 < p.f1 - 0.05, false) AS f1_dropped, imc_mean,
    coalesce(abs(imc_mean - 25.64) / 25.64 > 0.10, false) AS imc_drifted,
    f1_dropped OR imc_drifted AS retire
FROM ({SERVED_VERSIONS}) AS s
LEFT JOIN released AS p ON p.model_name = s.model_name AND p.version < s.version
LEFT JOIN means ON means.model_name = s.model_name
QUALIFY row_number() OVER (PARTITION BY s.model_name ORDER BY p.version DESC) = 1"""

PROMOTION_REPLAY = f"""
WITH RECURSIVE history AS (
    SELECT model_name, version, coalesce({F1}, 0) AS f1,
        row_number() OVER (PARTITION BY model_name ORDER BY version) AS step
    FROM model_versions LEFT JOIN model_runs USING (run_id)
), steps AS (
    SELECT *, NULL::BIGINT AS incumbent_version, f1 >= 0.65 AS promoted,
        CASE WHEN f1 >= 0.65 THEN f1 END AS serving_f1
    FROM history WHERE step = 1
    UNION ALL
    SELECT h.*, CASE WHEN s.promoted THEN s.version ELSE s.incumbent_version END,
        h.f1 >= 0.65 AND (s.serving_f1 IS NULL OR h.f1 >= s.serving_f1 - 0.05) AS wins,
        CASE WHEN wins THEN h.f1 ELSE s.serving_f1 END
    FROM steps AS s JOIN history AS h ON h.model_name = s.model_name AND h.step = s.step + 1
)
SELECT * EXCLUDE (step), max(serving_f1) OVER (PARTITION BY model_name ORDER BY step) AS peak_f1 FROM steps"""
