WITH m AS (
  SELECT t.uri, t.name
  FROM track t JOIN album al ON t.album = al.uri
  WHERE al.artists IN (SELECT uri FROM artist WHERE name = 'Various Artists')
    AND t.genre = 'Rock'
    AND translate(t.date, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') LIKE '19%'
)
SELECT CAST(row_number() OVER (ORDER BY translate(name, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), uri) AS INTEGER) AS pos,
       'track' AS type, uri, name
FROM m
