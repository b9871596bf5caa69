"""DuckDB reference queries that compute the expected results for the evaluation job tests."""

from driftwatch.plans.promotion_sql import HOLDOUT_AUCS, rank_auc_sql
from driftwatch.plans.scoring_sql import WITH_TEST_SCORES

HOLDOUT_AUC_SQL = f"SELECT * FROM {HOLDOUT_AUCS}"

CONFUSION_MATRIX_SQL = """
SELECT model_name, version_no,
    count(*) FILTER (income = 0 AND score <= 0.5) AS true_negatives,
    count(*) FILTER (income = 0 AND score > 0.5) AS false_positives,
    count(*) FILTER (income = 1 AND score <= 0.5) AS false_negatives,
    count(*) FILTER (income = 1 AND score > 0.5) AS true_positives,
    (true_negatives + true_positives) / nullif(count(score), 0) AS accuracy
FROM holdout_scores GROUP BY 1, 2
"""

GATE_REPLAY_SQL = f"""
WITH RECURSIVE versions AS (
    SELECT *, row_number() OVER (PARTITION BY model_name ORDER BY version_no) AS turn
    FROM {HOLDOUT_AUCS}
),
reigns AS (
    SELECT DISTINCT model_name, 1 AS turn, NULL::BIGINT AS champion, 0::DOUBLE AS champion_auc
    FROM versions
    UNION ALL
    SELECT model_name, turn + 1, IF(auc - champion_auc >= 0.005, version_no, champion),
        IF(auc - champion_auc >= 0.005, auc, champion_auc)
    FROM reigns JOIN versions USING (model_name, turn)
)
SELECT model_name, version_no, auc, champion AS champion_before, champion_auc,
    coalesce(auc - champion_auc >= 0.005, false) AS promoted,
    IF(promoted, version_no, champion) AS champion_after
FROM reigns JOIN versions USING (model_name, turn)
"""

EVALUATION_RECORD_SQL = f"""
{WITH_TEST_SCORES},
aucs AS {rank_auc_sql("scored", "stage")},
contest AS (
    SELECT champion, challenger, (SELECT auc FROM aucs WHERE stage = 'Staging') AS theirs,
        IF(champion IS NULL, 0, (SELECT auc FROM aucs WHERE stage = 'Production')) AS ours
    FROM holders WHERE model_name = 'income_model' AND challenger IS NOT NULL
)
SELECT challenger::VARCHAR AS staging_version,
    coalesce(champion::VARCHAR, 'none') AS production_version, round(theirs, 6) AS staging_auc,
    round(ours, 6) AS production_auc, round(theirs - ours, 6) AS improvement,
    0.005::DOUBLE AS threshold, coalesce(theirs - ours >= 0.005, false) AS should_promote
FROM contest
"""

SEGMENT_AUCS_SQL = f"""
{WITH_TEST_SCORES},
segments AS (
    SELECT stage, income, score, unnest(['sex', 'race', 'education', 'workclass']) AS feature,
        unnest([sex, race, education, workclass]) AS segment
    FROM scored
),
aucs AS {rank_auc_sql("segments", "stage, feature, segment")}
SELECT feature, segment, ours.positives + ours.negatives AS row_count, ours.positives,
    ours.auc AS production_auc, theirs.auc AS staging_auc, theirs.auc - ours.auc AS improvement,
    coalesce(improvement >= 0.005, false) AS passes_gate
FROM aucs AS ours JOIN aucs AS theirs USING (feature, segment)
WHERE ours.stage = 'Production' AND theirs.stage = 'Staging'
"""

LOSS_AFTER_EACH_TREE_SQL = f"""
{WITH_TEST_SCORES}
SELECT stage, version_no, tree_no, avg(-ln(IF(income = 1, score, 1 - score))) AS log_loss,
    avg(((score > 0.5)::INT = income)::INT) AS accuracy
FROM to_score JOIN scored_so_far USING (id) JOIN roles USING (version_no) GROUP BY 1, 2, 3
"""
