"""DuckDB reference SQL for the validation and scoring queries."""

from riskscreen.queries.registry_sql import CATALOG
from riskscreen.queries.training_sql import (
    BAYES_LOG_SCORE,
    BAYES_MODELS,
    UNPIVOT_FEATURES,
    FEATURES,
    VALID_REQUESTS,
)

# Validation rules per feature: JSON key in batch requests, inclusive bounds and whether it must be an integer.
FIELD_RULES = """
SELECT * FROM (VALUES
    (1, 'imc', 'IMC', 10, 80, false),
    (2, 'peso', 'Peso', 25, 200, false),
    (3, 'talla', 'Talla', 100, 200, false),
    (4, 'anemia', 'Anemia', 0, 1, true),
    (5, 'area_urbana', 'AreaUrbana', 0, 1, true),
    (6, 'altitud_alta', 'AltitudAlta', 0, 1, true),
    (7, 'embarazada', 'Embarazada', 0, 1, true),
    (8, 'departamento', 'Departamento', 1, 9, true),
    (9, 'zona', 'ZonaGeografica', 1, 3, true)
) AS rules(place, feature, json_key, low, high, whole)"""

CHECKED_FIELDS = f"""
SELECT request_id, site_id, imc, place, feature,
    CASE WHEN value IS NULL OR isnan(value) THEN 'missing'
         WHEN value < low OR value > high THEN 'range'
         WHEN whole AND value <> floor(value) THEN 'fraction' END AS rule
FROM (SELECT *, {UNPIVOT_FEATURES} FROM (SELECT DISTINCT * FROM score_requests))
JOIN ({FIELD_RULES}) USING (feature)"""

REQUEST_VALIDATION_RESULTS = f"""
SELECT request_id, count(rule) = 0 AS valid,
    coalesce(list(feature || ':' || rule ORDER BY place) FILTER (rule IS NOT NULL), []) AS violations,
    CASE WHEN valid THEN round_even(any_value(imc) * 1e4, 0) / 1e4 END AS imc
FROM ({CHECKED_FIELDS}) GROUP BY request_id"""

VIOLATIONS_BY_SITE = f"""
WITH checked AS ({CHECKED_FIELDS}),
sites AS (
    SELECT site_id, count(DISTINCT request_id) AS n_site_requests,
        count(DISTINCT request_id) FILTER (rule IS NOT NULL) AS n_site_rejected
    FROM checked GROUP BY site_id
)
SELECT c.site_id, feature AS field, rule, count(*) AS n_violations, n_site_requests, n_site_rejected,
    count(*) / n_site_requests AS share
FROM checked AS c JOIN sites ON c.site_id IS NOT DISTINCT FROM sites.site_id
WHERE rule IS NOT NULL GROUP BY c.site_id, feature, rule, n_site_requests, n_site_rejected"""

INCONSISTENT_IMC = """
SELECT DISTINCT request_id, site_id, imc, peso / (talla / 100) ** 2 AS implied_imc,
    (imc - implied_imc) / implied_imc AS relative_gap
FROM score_requests
WHERE imc BETWEEN 10 AND 80 AND peso BETWEEN 25 AND 200 AND talla BETWEEN 100 AND 200
    AND abs(relative_gap) > 0.10"""

CALL_ELEMENTS = """
SELECT batch_id,
    CASE WHEN json_type(document, '$.registros') = 'ARRAY' THEN json_extract(document, '$.registros[*]') END
        AS elements
FROM (SELECT batch_id, CASE WHEN json_valid(body) THEN body ELSE 'null' END AS document FROM batch_requests)"""

CALL_RECORDS = rf"""
WITH fields AS (
    SELECT *, unnest(range(1, 10)) AS place
    FROM (SELECT batch_id, unnest(elements) AS element, unnest(range(len(elements))) AS indice FROM ({CALL_ELEMENTS}))
), parsed AS (
    SELECT *, json_extract_string(element, '$.' || json_key) AS text,
        CASE WHEN regexp_full_match(text, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
             THEN TRY_CAST(text AS DOUBLE) END AS value
    FROM fields JOIN ({FIELD_RULES}) USING (place)
)
SELECT batch_id, indice::INTEGER AS indice,
    count(*) FILTER (value BETWEEN low AND high AND (NOT whole OR value = floor(value))) = 9 AS valid,
    {", ".join(f"any_value(value) FILTER (feature = '{name}') AS {name}" for name in FEATURES)}
FROM parsed GROUP BY batch_id, indice"""

CALL_VALIDATION_RESULTS = f"""
SELECT batch_id,
    CASE WHEN n_records IS NULL THEN 'malformed' WHEN n_records = 0 THEN 'empty'
         WHEN n_records > 1000 THEN 'too_many' WHEN bad > 0 THEN 'invalid_record' ELSE 'accepted' END AS status,
    n_records, CASE WHEN n_records IS NOT NULL THEN coalesce(bad, 0) END AS n_invalid, first_invalid
FROM (SELECT batch_id, len(elements)::INTEGER AS n_records FROM ({CALL_ELEMENTS}))
LEFT JOIN (
    SELECT batch_id, count(*)::INTEGER AS bad, min(indice) AS first_invalid
    FROM ({CALL_RECORDS}) WHERE NOT valid GROUP BY batch_id
) USING (batch_id)"""

# Scalar subquery template: select a column from the latest version of the screening forest in a given stage.
FOREST_IN_STAGE = f"""(
SELECT {{column}} FROM ({CATALOG})
WHERE model_name = 'screening_RandomForest' AND stage = '{{stage}}' AND latest_in_stage)"""
PRODUCTION_VERSION = FOREST_IN_STAGE.format(column="version", stage="Production")
STAGING_VERSION = FOREST_IN_STAGE.format(column="version", stage="Staging")

# Score {rows} with each row's {version} of the screening forest, adding p0, p1, p2 and predicted.
FOREST_SCORES = f"""
WITH RECURSIVE
inputs AS MATERIALIZED (SELECT *, {{version}} AS version, row_number() OVER () AS row_no FROM ({{rows}})),
nodes AS MATERIALIZED (
    SELECT * FROM tree_nodes JOIN model_versions USING (run_id) WHERE model_name = 'screening_RandomForest'
), walk AS (
    SELECT row_no, [{", ".join(FEATURES)}] AS x, version, tree_no, node_no, feature, threshold, p0, p1, p2
    FROM inputs JOIN nodes USING (version) WHERE node_no = 1
    UNION ALL
    SELECT row_no, x, n.version, n.tree_no, n.node_no, n.feature, n.threshold, n.p0, n.p1, n.p2
    FROM walk AS w JOIN nodes AS n ON n.version = w.version AND n.tree_no = w.tree_no
        AND n.node_no = 2 * w.node_no + (x[list_position({FEATURES}, w.feature)] > w.threshold)::INTEGER
    WHERE NOT isnan(w.threshold)
), means AS (
    SELECT row_no, list_sum(list(p0 ORDER BY tree_no)) / count(*) AS p0,
        list_sum(list(p1 ORDER BY tree_no)) / count(*) AS p1, list_sum(list(p2 ORDER BY tree_no)) / count(*) AS p2
    FROM (
        SELECT row_no, tree_no, arg_max(p0, node_no) AS p0, arg_max(p1, node_no) AS p1, arg_max(p2, node_no) AS p2
        FROM walk GROUP BY row_no, tree_no
    ) GROUP BY row_no
)
SELECT *, CASE greatest(p0, p1, p2) WHEN p0 THEN 0 WHEN p1 THEN 1 WHEN p2 THEN 2 END AS predicted
FROM inputs LEFT JOIN means USING (row_no)"""

CLASS_PROBABILITIES = """
round_even(p0 * 1e4, 0) / 1e4 AS sin_riesgo, round_even(p1 * 1e4, 0) / 1e4 AS riesgo_leve,
round_even(p2 * 1e4, 0) / 1e4 AS riesgo_alto"""

LABELLED_PREDICTION = f"""
predicted AS clase,
['Sin riesgo (cintura ≤ 80 cm)', 'Riesgo leve (cintura 81-88 cm)', 'Riesgo alto (cintura > 88 cm)'][predicted + 1]
    AS etiqueta,
{CLASS_PROBABILITIES}, 'v' || version || '_RandomForest' AS modelo_version"""

REQUEST_PREDICTIONS = f"""
SELECT request_id, {LABELLED_PREDICTION}
FROM ({FOREST_SCORES.format(rows=VALID_REQUESTS, version=PRODUCTION_VERSION)})"""

ACCEPTED_RECORDS = f"""
SELECT r.* REPLACE (round_even(imc * 1e4, 0) / 1e4 AS imc), n_records AS total
FROM ({CALL_RECORDS}) AS r JOIN ({CALL_VALIDATION_RESULTS}) USING (batch_id) WHERE status = 'accepted'"""

CALL_PREDICTIONS = f"""
SELECT batch_id, indice, total, {LABELLED_PREDICTION}
FROM ({FOREST_SCORES.format(rows=ACCEPTED_RECORDS, version=PRODUCTION_VERSION)})"""

NAIVE_BAYES_PREDICTIONS = f"""
WITH scores AS (
    SELECT request_id, clase, {BAYES_LOG_SCORE} AS score
    FROM (SELECT request_id, {UNPIVOT_FEATURES} FROM ({VALID_REQUESTS}))
    JOIN ({BAYES_MODELS.format(model=0)}) USING (feature)
    GROUP BY request_id, clase
), odds AS (SELECT *, exp(score - max(score) OVER (PARTITION BY request_id)) AS weight FROM scores)
SELECT request_id, predicted AS clase, {CLASS_PROBABILITIES} FROM (
    SELECT request_id, first(clase ORDER BY score DESC, clase) AS predicted,
        {", ".join(f"coalesce(sum(weight) FILTER (clase = {k}), 0) / sum(weight) AS p{k}" for k in range(3))}
    FROM odds GROUP BY request_id)"""

SHADOW_COMPARISON = f"""
WITH pairs AS (
    SELECT a.predicted AS production_class, b.predicted AS staging_class, abs(a.p2 - b.p2) AS shift
    FROM ({FOREST_SCORES.format(rows=VALID_REQUESTS, version=PRODUCTION_VERSION)}) AS a
    JOIN ({FOREST_SCORES.format(rows=VALID_REQUESTS, version=STAGING_VERSION)}) AS b USING (request_id)
), cells AS (
    SELECT production_class, unnest([0, 1, 2]) AS staging_class FROM (SELECT unnest([0, 1, 2]) AS production_class)
    WHERE {FOREST_IN_STAGE.format(column="run_id", stage="Staging")} IN (SELECT run_id FROM tree_nodes)
)
SELECT production_class, staging_class, {PRODUCTION_VERSION} AS production_version,
    {STAGING_VERSION} AS staging_version, count(shift) AS n, avg(shift) AS mean_shift
FROM cells LEFT JOIN pairs USING (production_class, staging_class) GROUP BY production_class, staging_class"""

DATED_REQUESTS = f"""
SELECT * FROM ({VALID_REQUESTS}) LEFT JOIN (
    SELECT received_at, max(version) AS version_then FROM (
        SELECT received_at, version
        FROM (SELECT DISTINCT received_at FROM score_requests)
        JOIN stage_events ON changed_at <= received_at
        JOIN model_versions USING (model_name, version)
        WHERE model_name = 'screening_RandomForest'
        GROUP BY received_at, version HAVING arg_max(stage, event_no) = 'Production'
    ) GROUP BY received_at
) USING (received_at)"""

PREDICTIONS_AS_OF = f"""
SELECT request_id, version, predicted AS clase, {CLASS_PROBABILITIES}
FROM ({FOREST_SCORES.format(rows=DATED_REQUESTS, version="version_then")})"""
