WITH m AS (
  SELECT DISTINCT
    CASE WHEN al.uri IS NOT NULL THEN 'album' ELSE 'track' END AS type,
    CASE WHEN al.uri IS NOT NULL THEN al.uri ELSE t.uri END AS uri,
    CASE WHEN al.uri IS NOT NULL THEN al.name ELSE t.name END AS name
  FROM track t LEFT JOIN album al ON t.album = al.uri
  WHERE t.genre = 'Rock'
    AND translate(t.date, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') LIKE '19%'
)
SELECT CAST(row_number() OVER (ORDER BY type, translate(name, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), uri) AS INTEGER) AS pos,
       type, uri, name
FROM m
