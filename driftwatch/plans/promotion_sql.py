"""DuckDB queries that compute the expected results of the registry jobs for tests."""

STAGES = """
stages AS (
    SELECT * FROM stage_events QUALIFY row_number() OVER (
        PARTITION BY model_name, version_no ORDER BY changed_at DESC, event_id DESC) = 1
),
holders AS (
    SELECT model_name, max(version_no) FILTER (stage = 'Production') AS champion,
        max(version_no) FILTER (stage = 'Staging') AS challenger
    FROM stages GROUP BY 1
)"""


def rank_auc_sql(scores_table: str, group_cols: str) -> str:
    """Build SQL that computes AUC per group from the rank sum of positives, averaging ties."""
    return f"""(
        SELECT {group_cols}, count(score) FILTER (income = 1) AS positives,
            count(score) FILTER (income = 0) AS negatives, count(*) - count(score) AS unscored,
            (sum(mean_rank) FILTER (income = 1 AND score IS NOT NULL)
                - positives * (positives + 1) / 2) / nullif(positives * negatives, 0) AS auc
        FROM (
            SELECT *, rank() OVER (PARTITION BY {group_cols} ORDER BY score NULLS LAST)
                + (count(*) OVER (PARTITION BY {group_cols}, score) - 1) / 2 AS mean_rank
            FROM {scores_table}
        ) GROUP BY {group_cols})"""


HOLDOUT_AUCS = rank_auc_sql("holdout_scores", "model_name, version_no")

LOADABLE_VERSIONS_SQL = f"""
WITH {STAGES}
SELECT model_name, stage, coalesce(max(version_no)::VARCHAR, 'none') AS model_version,
    coalesce(arg_max(run_id, version_no), 'none') AS run_id, count(version_no) > 0 AS loaded,
    count(version_no) AS versions_in_stage
FROM (SELECT model_name, unnest(['Production', 'Staging']) AS stage FROM holders)
LEFT JOIN stages USING (model_name, stage) GROUP BY 1, 2
"""

STAGES_AFTER_STAGING_SQL = f"""
WITH {STAGES},
moved AS (
    SELECT model_name, version_no, stage AS stage_before,
        IF(stage = 'None' AND version_no = max(version_no) OVER (PARTITION BY model_name, stage),
            'Staging', stage) AS stage_after
    FROM stages
)
SELECT *, stage_after = 'Staging'
    AND version_no = max(version_no) OVER (PARTITION BY model_name, stage_after) AS is_challenger
FROM moved
"""

STAGES_AFTER_PROMOTION_SQL = f"""
WITH {STAGES}, aucs AS {HOLDOUT_AUCS},
winners AS (
    SELECT holders.* FROM holders
    JOIN aucs AS theirs ON theirs.model_name = holders.model_name AND theirs.version_no = challenger
    LEFT JOIN aucs AS ours ON ours.model_name = holders.model_name AND ours.version_no = champion
    WHERE theirs.auc - IF(champion IS NULL, 0, ours.auc) >= 0.005
)
SELECT model_name, version_no, stage AS stage_before,
    CASE version_no WHEN champion THEN 'Archived' WHEN challenger THEN 'Production' ELSE stage END
        AS stage_after,
    stage != stage_after AS changed
FROM stages LEFT JOIN winners USING (model_name)
"""
