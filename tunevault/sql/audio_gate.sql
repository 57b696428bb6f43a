WITH r AS (SELECT DISTINCT seq, path, playable, duration FROM scan_results)
SELECT seq, path,
       coalesce(playable, false) AND duration IS NOT NULL AND duration >= 100 AS accepted,
       CASE WHEN NOT coalesce(playable, false) THEN 'not playable'
            WHEN duration IS NULL THEN 'no duration'
            WHEN duration < 100 THEN 'too short' END AS reason
FROM r
