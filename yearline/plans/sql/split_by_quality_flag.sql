SELECT CASE WHEN dq_flag = 'ok' THEN 'silver' ELSE 'quarantine' END AS destination,
  * REPLACE (nullif(dq_flag, 'ok') AS dq_flag)
FROM flagged_observations
