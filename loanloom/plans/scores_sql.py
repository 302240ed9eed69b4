"""DuckDB SQL for score evaluation. AUC is computed from rank sums rather than cumulative counts."""

_SCORES = """(
    SELECT * FROM application_train UNPIVOT (score FOR score_name IN (ext_source_1, ext_source_2, ext_source_3))
    WHERE NOT isnan(score)
)"""
_SCORE_NAMES = (
    "(VALUES ('ext_source_1'), ('ext_source_2'), ('ext_source_3')) AS names(score_name)"
)
_COMPLETE_ROWS = "(SELECT * FROM application_train WHERE NOT isnan(ext_source_1 + ext_source_2 + ext_source_3))"

_WEIGHTINGS = """unnest([
    {weighting: 'w0', a: 1 / 3, b: 1 / 3, c: 1 / 3}, {weighting: 'w1', a: 0.2, b: 0.2, c: 0.6},
    {weighting: 'w2', a: 0.6, b: 0.2, c: 0.2}, {weighting: 'w3', a: 0.2, b: 0.6, c: 0.2}
], recursive := true)"""
_VOTE = "a * ext_source_1 + b * ext_source_2 + c * ext_source_3"

_TENTHS = """unnest([
    {tenths_1: n // 11, tenths_2: n % 11, tenths_3: 10 - n // 11 - n % 11} FOR n IN range(121) IF n // 11 + n % 11 <= 10
], recursive := true)"""
_TENTHS_VOTE = (
    "(tenths_1 * ext_source_1 + tenths_2 * ext_source_2 + tenths_3 * ext_source_3) / 10"
)


def _auc_sql(source_sql: str, group_cols: str) -> str:
    return f"""(
        SELECT {group_cols}, count(*) FILTER (target = 1) AS n_pos, count(*) FILTER (target = 0) AS n_neg,
            (sum(mid_rank * target) - n_pos * (n_pos + 1) / 2) / nullif(n_pos * n_neg, 0) AS auc
        FROM (
            SELECT {group_cols}, target, rank() OVER (PARTITION BY {group_cols} ORDER BY score)
                + (count(*) OVER (PARTITION BY {group_cols}, score) - 1) / 2 AS mid_rank
            FROM {source_sql}
        )
        GROUP BY {group_cols}
    )"""


def _votes_sql(vote_expr: str, weights_expr: str) -> str:
    return f"(SELECT *, round({vote_expr}, 9) AS score FROM (SELECT *, {weights_expr} FROM {_COMPLETE_ROWS}))"


SCORE_AUC = f"""
SELECT score_name, coalesce(n_pos, 0) AS n_pos, coalesce(n_neg, 0) AS n_neg, auc
FROM {_SCORE_NAMES} LEFT JOIN {_auc_sql(_SCORES, "score_name")} USING (score_name)
"""

SEGMENT_AUC = (
    f"SELECT * FROM {_auc_sql(_SCORES, 'score_name, code_gender, name_contract_type')}"
)

HARD_LABEL_AUC = f"""
SELECT score_name,
    count(*) FILTER (score > 0.5 AND target = 1) AS tp, count(*) FILTER (score > 0.5 AND target = 0) AS fp,
    count(*) FILTER (score <= 0.5 AND target = 1) AS fn, count(*) FILTER (score <= 0.5 AND target = 0) AS tn,
    (tp / nullif(tp + fn, 0) + tn / nullif(tn + fp, 0)) / 2 AS auc
FROM {_SCORE_NAMES} LEFT JOIN {_SCORES} USING (score_name)
GROUP BY score_name
"""

ROC_CURVE = f"""
SELECT DISTINCT score_name, score AS threshold,
    (sum(target) OVER at_or_above)::bigint AS tp, (sum(1 - target) OVER at_or_above)::bigint AS fp,
    tp / nullif(sum(target) OVER same_score, 0) AS tpr, fp / nullif(sum(1 - target) OVER same_score, 0) AS fpr
FROM {_SCORES}
WINDOW same_score AS (PARTITION BY score_name), at_or_above AS (PARTITION BY score_name ORDER BY score DESC)
"""

SCORE_DECILES = f"""
WITH placed AS (
    SELECT target, round((ext_source_1 + ext_source_2 + ext_source_3) / 3, 9) AS score,
        (10 * (row_number() OVER (ORDER BY score DESC, sk_id_curr) - 1) // count(*) OVER () + 1)::int AS decile
    FROM {_COMPLETE_ROWS}
)
SELECT decile, count(*) AS n_rows, sum(target)::bigint AS n_defaults, avg(target) AS default_rate,
    avg(score) AS mean_score,
    sum(sum(target)) OVER (ORDER BY decile) / nullif(sum(sum(target)) OVER (), 0) AS captured_share
FROM placed
GROUP BY decile
"""

ENSEMBLE_VOTE = f"""
SELECT sk_id_curr, weighting, target AS label, if(isnan({_VOTE}), NULL, {_VOTE}) AS probability
FROM (SELECT *, {_WEIGHTINGS} FROM application_train)
"""

ENSEMBLE_AUC = f"""
SELECT weighting, coalesce(n_pos, 0) AS n_pos, coalesce(n_neg, 0) AS n_neg, auc
FROM (SELECT {_WEIGHTINGS}) LEFT JOIN {_auc_sql(_votes_sql(_VOTE, _WEIGHTINGS), "weighting")} USING (weighting)
"""

ENSEMBLE_WEIGHT_SEARCH = f"""
SELECT tenths_1::int AS tenths_1, tenths_2::int AS tenths_2, tenths_3::int AS tenths_3, auc,
    coalesce(auc = max(auc) OVER (), false) AS is_best
FROM (SELECT {_TENTHS})
LEFT JOIN {_auc_sql(_votes_sql(_TENTHS_VOTE, _TENTHS), "tenths_1, tenths_2, tenths_3")} USING (tenths_1, tenths_2, tenths_3)
"""

POSITIONAL_SCORE_JOIN = """
SELECT row_number() OVER (ORDER BY sk_id_curr) - 1 AS row_index,
    if(isnan(ext_source_1), NULL, ext_source_1) AS score_1, if(isnan(ext_source_2), NULL, ext_source_2) AS score_2,
    if(isnan(ext_source_3), NULL, ext_source_3) AS score_3, target AS label
FROM application_train
"""
