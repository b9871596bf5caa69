"""DuckDB queries that compute the expected results of the scoring jobs for tests."""

from driftwatch.plans.features_sql import CLEANED_FEATURES
from driftwatch.plans.promotion_sql import STAGES
from driftwatch.schema import FEATURES, MONITORED_FEATURES, NUMERIC_FEATURES

_LEFT_BRANCH_CASES = " ".join(
    f"WHEN '{name}' THEN "
    + (
        f"{name} < threshold"
        if name in NUMERIC_FEATURES
        else f"list_contains(categories, {name})"
    )
    for name in FEATURES
)


def with_scores(input_query: str) -> str:
    """Build a WITH clause defining `scored`: a row per input `id` and `stage` that has a model."""
    return f"""
    WITH RECURSIVE {STAGES},
    roles AS (
        SELECT unnest(['Production', 'Staging']) AS stage,
            unnest([champion, challenger]) AS version_no
        FROM holders WHERE model_name = 'income_model'
    ),
    to_score AS MATERIALIZED ({input_query}),
    visits AS (
        SELECT id, version_no, tree_no, node_no
        FROM to_score, (FROM roles JOIN model_nodes USING (version_no) WHERE node_no = 0)
        UNION ALL
        SELECT id, version_no, tree_no, 2 * node_no + IF(CASE feature {_LEFT_BRANCH_CASES} END, 1, 2)
        FROM visits JOIN model_nodes USING (version_no, tree_no, node_no) JOIN to_score USING (id)
        WHERE feature != 'leaf'
    ),
    scored_so_far AS (
        SELECT id, version_no, tree_no,
            1 / (1 + exp(-list_sum(list(leaf_value) OVER so_far))) AS score,
            lead(tree_no) OVER so_far IS NULL AS is_last
        FROM visits JOIN model_nodes USING (version_no, tree_no, node_no) WHERE feature = 'leaf'
        WINDOW so_far AS (PARTITION BY id, version_no ORDER BY tree_no)
    ),
    scored AS (
        SELECT *, (score > 0.5)::INT AS prediction
        FROM to_score JOIN scored_so_far USING (id) JOIN roles USING (version_no) WHERE is_last
    )"""


WITH_TEST_SCORES = with_scores("SELECT row_id AS id, * FROM features_test")

RAW_RECORD_SCORES_SQL = f"""
{with_scores(f"SELECT record_id AS id, {CLEANED_FEATURES} FROM census_raw")}
SELECT id AS record_id, prediction, round(score, 4) AS prediction_proba,
    IF(prediction = 1, '>50K', '<=50K') AS income_label, version_no::VARCHAR AS model_version
FROM scored WHERE stage = 'Production'
"""

LOGGED_BATCH_SQL = f"""
{WITH_TEST_SCORES}
SELECT (SELECT coalesce(max(inference_id), 0) FROM inference_log)
        + row_number() OVER (ORDER BY row_id) AS inference_id,
    TIMESTAMP '2025-05-02' AS logged_at, {", ".join(MONITORED_FEATURES)}, prediction,
    score::FLOAT AS prediction_proba, version_no::VARCHAR AS model_version,
    (SELECT count(*) FROM inference_log) + count(*) OVER () AS log_rows
FROM scored WHERE stage = 'Production'
"""

_IMPUTED_FEATURES = ", ".join(
    f"coalesce({name}, {0 if name in NUMERIC_FEATURES else repr('Unknown')}) AS {name}"
    for name in MONITORED_FEATURES
)
_TRAFFIC = f"""
SELECT inference_id AS id, logged_at, 0 AS fnlwgt, {_IMPUTED_FEATURES}
FROM inference_log WHERE model_version NOT LIKE 'shadow-v%'
"""

DAILY_REPLAY_SQL = f"""
{with_scores(_TRAFFIC)}
SELECT ours.logged_at::DATE AS event_date, count(*) AS row_count,
    sum(ours.prediction)::BIGINT AS champion_positive,
    sum(theirs.prediction)::BIGINT AS challenger_positive,
    count(*) FILTER (ours.prediction != theirs.prediction) AS diverged,
    diverged / row_count AS divergence_rate, avg(abs(ours.score - theirs.score)) AS mean_proba_gap
FROM scored AS ours JOIN scored AS theirs USING (id)
WHERE ours.stage = 'Production' AND theirs.stage = 'Staging' GROUP BY 1
"""
