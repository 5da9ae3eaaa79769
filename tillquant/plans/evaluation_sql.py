"""DuckDB reference SQL for the evaluation queries, run against views named after the source tables."""

SCORES = """(
    SELECT DISTINCT score_id, model_version, make_timestamp(epoch_us(scored_ts))::DATE AS score_date,
           logged_score AS score, outcome, (logged_score > 0.5)::INT AS predicted
    FROM outcome_log WHERE logged_score BETWEEN 0 AND 1 AND outcome IN (0, 1)
)"""

_CONFUSION_COLUMNS = """
    count(*) FILTER (outcome = 0 AND predicted = 0) AS tn, count(*) FILTER (outcome = 0 AND predicted = 1) AS fp,
    count(*) FILTER (outcome = 1 AND predicted = 0) AS fn, count(*) FILTER (outcome = 1 AND predicted = 1) AS tp,
    (tn + tp) / count(*) AS accuracy"""

BINARY_METRICS = f"""
SELECT model_version, {_CONFUSION_COLUMNS}, tp / greatest(tp + fp, 1) AS precision_score,
       tp / greatest(tp + fn, 1) AS recall_score, 2 * tp / greatest(2 * tp + fp + fn, 1) AS f1_score
FROM {SCORES} GROUP BY model_version
"""

STREAM_DAILY_MODEL_METRICS = f"SELECT model_version, score_date, {_CONFUSION_COLUMNS} FROM {SCORES} GROUP BY 1, 2"

PER_CLASS_REPORT = f"""
WITH classes AS (
    SELECT model_version, class, count(*) FILTER (outcome = class) AS support,
           count(*) FILTER (outcome = class AND predicted = class) AS hits,
           hits / greatest(count(*) FILTER (predicted = class), 1) AS p, hits / greatest(support, 1) AS r,
           IF(hits = 0, 0, 2 * p * r / (p + r)) AS f
    FROM (SELECT *, unnest([0, 1]) AS class FROM {SCORES}) GROUP BY 1, 2
)
SELECT model_version, IF(class = 1, 'Purchase', 'No Purchase') AS line, p AS precision_score, r AS recall_score,
       f AS f1_score, support FROM classes
UNION ALL
SELECT model_version, 'accuracy', NULL, NULL, sum(hits) / sum(support), sum(support)::BIGINT FROM classes GROUP BY 1
UNION ALL
SELECT model_version, 'macro avg', avg(p), avg(r), avg(f), sum(support)::BIGINT FROM classes GROUP BY 1
UNION ALL
SELECT model_version, 'weighted avg', sum(p * support) / sum(support), sum(r * support) / sum(support),
       sum(f * support) / sum(support), sum(support)::BIGINT FROM classes GROUP BY 1
"""


def _rank_sum_auc_sql(keys: str) -> str:
    return f"""
    WITH ranked AS (
        SELECT *, rank() OVER (PARTITION BY {keys} ORDER BY score)
                  + (count(*) OVER (PARTITION BY {keys}, score) - 1) / 2 AS mid_rank
        FROM {SCORES}
    )
    SELECT {keys}, count(*) FILTER (outcome = 1) AS positives, count(*) FILTER (outcome = 0) AS negatives,
           (sum(mid_rank * outcome) - positives * (positives + 1) / 2) / nullif(positives * negatives, 0) AS auc
    FROM ranked GROUP BY {keys}"""


ROC_AUC = _rank_sum_auc_sql("model_version")
DAILY_ROC_AUC = _rank_sum_auc_sql("model_version, score_date")

COMPARE_MODEL_VERSIONS = f"""
WITH losses AS (
    SELECT model_version, count(*) AS scored, avg(-ln(greatest(IF(outcome = 1, score, 1 - score), 1e-15))) AS log_loss
    FROM {SCORES} GROUP BY 1
)
SELECT model_version, scored, auc, log_loss, lag(model_version) OVER w AS previous_version,
       auc - lag(auc) OVER w AS auc_change, log_loss - lag(log_loss) OVER w AS log_loss_change,
       model_version = max(model_version) OVER () AS is_latest
FROM losses JOIN ({ROC_AUC}) USING (model_version) WINDOW w AS (ORDER BY model_version)
"""

THRESHOLD_SWEEP = f"""
SELECT DISTINCT model_version, score AS threshold,
       (sum(outcome) OVER above)::BIGINT AS tp, (sum(1 - outcome) OVER above)::BIGINT AS fp,
       tp / nullif(sum(outcome) OVER whole, 0) AS true_positive_rate,
       fp / nullif(sum(1 - outcome) OVER whole, 0) AS false_positive_rate, tp / (tp + fp) AS precision_score
FROM {SCORES}
WINDOW whole AS (PARTITION BY model_version), above AS (PARTITION BY model_version ORDER BY score DESC)
"""
