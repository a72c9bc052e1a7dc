"""DuckDB SQL equivalents of the closed-form training queries."""

from riskscreen.queries.preparation_sql import CLASS_DISTRIBUTION

FEATURES = "imc peso talla anemia area_urbana altitud_alta embarazada departamento zona".split()
UNPIVOT_FEATURES = (
    f"unnest({FEATURES}) AS feature, unnest([{', '.join(FEATURES)}]) AS value"
)

ARCHIVE_LONG_FORMAT = f"""
SELECT row_key, survey_year, clase, {UNPIVOT_FEATURES}
FROM (SELECT *, row_number() OVER () AS row_key FROM feature_archive)"""

# Accuracy and macro F1 grouped by {groups}. The {cases} relation must have clase and predicted columns.
CLASSIFICATION_METRICS = """
SELECT {groups}, any_value(n) AS n, sum(tp) / any_value(n) AS accuracy,
    avg(2 * tp / nullif(2 * tp + misses, 0)) AS f1_macro
FROM (
    SELECT {groups}, count(*) AS n,
        count(*) FILTER (clase = k AND predicted = k) AS tp,
        count(*) FILTER ((clase = k) <> (predicted = k)) AS misses
    FROM (SELECT *, unnest([0, 1, 2]) AS k FROM {cases}) GROUP BY {groups}, k
) GROUP BY {groups}"""

CLASS_WEIGHTS = f"""
SELECT survey_year, clase, n - (3 * n + 9) // 10 AS n_train,
    sum(n_train) OVER (PARTITION BY survey_year) / nullif(3 * n_train, 0) AS weight
FROM ({CLASS_DISTRIBUTION})"""

YEARLY_SCALERS = f"""
SELECT survey_year, feature, count(*) AS n, avg(value) AS mean,
    CASE WHEN min(value) = max(value) THEN 0 ELSE stddev_pop(value) END AS std,
    CASE WHEN std = 0 THEN 1 ELSE std END AS scale
FROM ({ARCHIVE_LONG_FORMAT}) GROUP BY survey_year, feature"""

SCALER_MAPS = f"""
SELECT survey_year, map_from_entries(list((feature, mean))) AS means, map_from_entries(list((feature, scale))) AS scales
FROM ({YEARLY_SCALERS}) GROUP BY survey_year"""

Z_SCORE_COLUMNS = ", ".join(
    f"({name} - means['{name}']) / scales['{name}'] AS z_{name}" for name in FEATURES
)

VALID_REQUESTS = """
SELECT DISTINCT * REPLACE (round_even(imc * 1e4, 0) / 1e4 AS imc) FROM score_requests
WHERE imc BETWEEN 10 AND 80 AND peso BETWEEN 25 AND 200 AND talla BETWEEN 100 AND 200
    AND anemia IN (0, 1) AND area_urbana IN (0, 1) AND altitud_alta IN (0, 1) AND embarazada IN (0, 1)
    AND departamento IN (1, 2, 3, 4, 5, 6, 7, 8, 9) AND zona IN (1, 2, 3)"""

SCALED_REQUESTS = f"""
SELECT request_id, scaler_year, {Z_SCORE_COLUMNS}
FROM (SELECT *, (SELECT max(survey_year) FROM feature_archive) AS scaler_year FROM ({VALID_REQUESTS}))
JOIN ({SCALER_MAPS}) ON survey_year = scaler_year"""

NETWORK_INPUTS = f"""
SELECT a.*, {Z_SCORE_COLUMNS},
    (clase = 0)::INTEGER AS y0, (clase = 1)::INTEGER AS y1, (clase = 2)::INTEGER AS y2,
    count(*) OVER (PARTITION BY survey_year) / (3 * count(*) OVER (PARTITION BY survey_year, clase)) AS weight
FROM feature_archive AS a JOIN ({SCALER_MAPS}) USING (survey_year)"""

# Naive Bayes and scaler parameters, with one model per value of {model}.
BAYES_MODELS = f"""
WITH long AS (SELECT {{model}} AS model, clase, feature, value FROM ({ARCHIVE_LONG_FORMAT})),
scalers AS (
    SELECT model, feature, count(*) AS n_all, avg(value) AS centre, min(value) < max(value) AS varies,
        CASE WHEN varies THEN stddev_pop(value) ELSE 1 END AS scale
    FROM long GROUP BY model, feature
), scaled AS (
    SELECT *, CASE WHEN varies THEN (value - centre) / scale ELSE 0 END AS z,
        max(varies::INTEGER) OVER (PARTITION BY model) AS top_variance
    FROM long JOIN scalers USING (model, feature)
)
SELECT model, clase, feature, centre, scale, varies, count(*) AS n, count(*) / any_value(n_all) AS prior,
    avg(z) AS mean, var_pop(z) + 1e-9 * any_value(top_variance) AS variance
FROM scaled GROUP BY model, clase, feature, centre, scale, varies"""

BAYES_LOG_SCORE = """
ln(any_value(prior)) - sum(
    CASE WHEN varies THEN ln(2 * pi() * variance) + ((value - centre) / scale - mean) ** 2 / variance ELSE 0 END
) / 2"""

NAIVE_BAYES_PARAMETERS = f"SELECT clase, feature, n, prior, mean, variance FROM ({BAYES_MODELS.format(model=0)})"

NAIVE_BAYES_AGEING = f"""
WITH scores AS (
    SELECT model AS fit_year, survey_year AS test_year, row_key, v.clase, m.clase AS guess, {BAYES_LOG_SCORE} AS score
    FROM ({ARCHIVE_LONG_FORMAT}) AS v
    JOIN ({BAYES_MODELS.format(model="survey_year")}) AS m ON v.feature = m.feature AND model < survey_year
    GROUP BY 1, 2, 3, 4, 5
), cases AS (
    SELECT fit_year, test_year, clase, first(guess ORDER BY score DESC, guess) AS predicted
    FROM scores GROUP BY fit_year, test_year, clase, row_key
)
SELECT * RENAME (n AS n_test) FROM ({CLASSIFICATION_METRICS.format(groups="fit_year, test_year", cases="cases")})"""
