WITH m AS (
  SELECT al.uri, al.name FROM album al
  WHERE EXISTS (SELECT 1 FROM track t WHERE t.album = al.uri AND t.genre = 'Jazz')
    AND EXISTS (SELECT 1 FROM track t WHERE t.album = al.uri
                AND translate(t.date, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') LIKE '20%')
)
SELECT CAST(row_number() OVER (ORDER BY translate(name, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), uri) AS INTEGER) AS pos,
       'album' AS type, uri, name
FROM m
