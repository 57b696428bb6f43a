WITH r AS (
  SELECT 'album' AS type, uri, name FROM album
  UNION ALL
  SELECT 'track' AS type, uri, name FROM track
)
SELECT row_number() OVER (ORDER BY type, translate(name, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), uri) AS pos,
       type, uri, name
FROM r
