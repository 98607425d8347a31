"""DuckDB SQL equivalents of the training run queries."""

from dockcast.plans.inputs_sql import RUNS

_OTHER_METRICS = ", ".join(
    f"try_cast((document -> '$.{name}')::VARCHAR AS DOUBLE) AS {name}"
    for name in ("mae", "r2", "cv_rmse_mean", "cv_rmse_std")
)

RUN_METRICS_TABLE = f"""
WITH {RUNS}
SELECT run_id,
       CASE WHEN metrics_json IS NULL THEN 'missing' WHEN json_type(document) = 'OBJECT' THEN 'ok'
            ELSE 'malformed' END AS status,
       rmse, {_OTHER_METRICS},
       try_cast(regexp_replace(document ->> '$.timestamp', '(Z|[+-]..:..)$', '') AS TIMESTAMP) AS trained_at,
       CASE WHEN json_type(document, '$.feature_importance') = 'OBJECT'
            THEN len(json_keys(document, '$.feature_importance'))::INT END AS inputs
FROM runs
"""

PROMOTION_GATE = f"""
WITH {RUNS}
SELECT run_id, rmse, baseline_rmse, threshold,
       CASE WHEN registered THEN 'register' WHEN rmse > threshold THEN 'skip_register' ELSE 'failed' END AS decision
FROM runs
"""

PUBLISH_MODEL = f"""
WITH {RUNS},
numbered AS (SELECT *, row_number() OVER (ORDER BY finished_at, run_id) AS place FROM runs)
SELECT r.run_id, r.registered, s.run_id AS serving_run_id, s.rmse AS serving_rmse, s.finished_at AS serving_since,
       r.place IS NOT DISTINCT FROM (SELECT max(place) FROM numbered WHERE registered) AS is_current
FROM numbered r ASOF LEFT JOIN (FROM numbered WHERE registered) s ON r.place >= s.place
"""

IMPORTANCE_HISTORY = f"""
WITH {RUNS},
inputs AS (SELECT *, unnest(json_keys(document, '$.feature_importance')) AS input_name FROM runs),
numbers AS (
    SELECT *, try_cast((document -> ('/feature_importance/' || input_name))::VARCHAR AS DOUBLE) AS importance
    FROM inputs
)
SELECT run_id, input_name, importance,
       (row_number() OVER (PARTITION BY run_id ORDER BY importance DESC, input_name))::INT AS importance_rank,
       lag(importance) OVER s AS previous_importance, row_number() OVER s AS runs_seen
FROM numbers WHERE importance IS NOT NULL WINDOW s AS (PARTITION BY input_name ORDER BY finished_at, run_id)
"""

RATCHET_PROMOTION = f"""
WITH RECURSIVE {RUNS},
numbered AS (SELECT run_id, rmse, row_number() OVER (ORDER BY finished_at, run_id) AS place FROM runs),
replay (place, baseline) AS (
    SELECT 1::BIGINT, 9999::DOUBLE
    UNION ALL
    SELECT place + 1, if(rmse <= baseline * 0.95::DOUBLE, rmse, baseline) FROM replay JOIN numbered USING (place)
)
SELECT run_id, rmse, baseline AS baseline_before,
       CASE WHEN rmse IS NULL THEN 'failed' WHEN rmse <= baseline * 0.95::DOUBLE THEN 'register'
            ELSE 'skip_register' END AS decision,
       if(decision = 'register', rmse, baseline) AS baseline_after
FROM numbered JOIN replay USING (place)
"""
