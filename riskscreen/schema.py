"""Column names, code lists and table schemas shared by all jobs."""

from collections.abc import Iterable

YEAR = "survey_year"
TARGET = "clase"

CONTINUOUS_FEATURES = ("imc", "peso", "talla")
BINARY_FEATURES = ("anemia", "area_urbana", "altitud_alta", "embarazada")
CATEGORICAL_FEATURES = ("departamento", "zona")
FEATURES = CONTINUOUS_FEATURES + BINARY_FEATURES + CATEGORICAL_FEATURES

# Survey source columns for the features: stratum, area, altitude, body-mass index, weight,
# height, waist, anemia code and pregnancy code.
RAW_COLUMNS = (
    "estrato",
    "area",
    "altitud",
    "imc_m",
    "hs05_0095",
    "hs05_0096",
    "hs05_0097",
    "tip_anemia_m",
    "hs06_0121",
)
RAW_IMC = "imc_m"
RAW_WEIGHT = "hs05_0095"
RAW_HEIGHT = "hs05_0096"
RAW_WAIST = "hs05_0097"

# Risk classes by waist circumference: none, mild, high.
CLASSES = (0, 1, 2)
MILD_RISK = 1
HIGH_RISK = 2

# Class probability column names in model output and in scoring responses.
PROBABILITY_COLUMNS = ("p0", "p1", "p2")
RESPONSE_PROBABILITY_COLUMNS = ("sin_riesgo", "riesgo_leve", "riesgo_alto")

# Model types in training order, which is also the tie-break order.
MODEL_TYPES = ("DecisionTree", "RandomForest", "GradientBoosting", "MLP", "NaiveBayes")
DEFAULT_FAMILY = "screening"
DEFAULT_MODEL = "screening_RandomForest"

# Registry stages. A version without stage events is UNSTAGED.
UNSTAGED = "None"
STAGING = "Staging"
PRODUCTION = "Production"
ARCHIVED = "Archived"


def ddl(column_names: Iterable[str], data_type: str) -> str:
    """Build a DDL schema string for columns of the same data type."""
    return ", ".join(f"{name} {data_type}" for name in column_names)


LABELLED_ROW_SCHEMA = f"{ddl(CONTINUOUS_FEATURES, 'double')}, {ddl((*BINARY_FEATURES, *CATEGORICAL_FEATURES, TARGET), 'int')}"
FEATURE_TABLE_SCHEMA = f"{YEAR} int, {LABELLED_ROW_SCHEMA}"

TABLE_SCHEMAS = {
    "survey_responses": """
        response_id bigint, survey_year int, household_id bigint, cluster_id bigint, estrato int, area int,
        altitud double, imc_m double, hs05_0095 double, hs05_0096 double, hs05_0097 double,
        tip_anemia_m double, hs06_0121 double, sexo int, edad int, sample_weight double,
        interviewed_at timestamp_ntz, received_at timestamp_ntz, notes string""",
    "survey_uploads": "upload_id bigint, path string, received_at timestamp_ntz, content string",
    "feature_archive": FEATURE_TABLE_SCHEMA,
    "score_requests": f"""
        request_id bigint, site_id bigint, sent_at timestamp_ntz, received_at timestamp_ntz,
        {ddl(FEATURES, 'double')}""",
    "batch_requests": "batch_id bigint, site_id bigint, received_at timestamp_ntz, body string",
    "prediction_log": f"""
        prediction_id bigint, served_at timestamp_ntz, logged_at timestamp_ntz, model_name string,
        version bigint, {ddl(CONTINUOUS_FEATURES, 'double')}, departamento int, clase int,
        probabilidades struct<{ddl(RESPONSE_PROBABILITY_COLUMNS, 'double')}>""",
    "eval_scores": f"case_id bigint, run_id string, zona int, clase int, {ddl(PROBABILITY_COLUMNS, 'double')}",
    "model_runs": """
        run_id string, run_name string, family string, year_tag string, model_type string, status string,
        started_at timestamp_ntz, dataset string, params map<string, string>, metrics map<string, double>,
        features array<string>, target string""",
    "model_versions": "model_name string, version bigint, run_id string, created_at timestamp_ntz",
    "stage_events": """
        event_no bigint, model_name string, version bigint, stage string, changed_at timestamp_ntz""",
    "tree_nodes": f"""
        run_id string, tree_no bigint, node_no bigint, feature string, threshold double,
        {ddl(PROBABILITY_COLUMNS, 'double')}""",
    "departments": "departamento bigint, nombre string, program_year int",
}
