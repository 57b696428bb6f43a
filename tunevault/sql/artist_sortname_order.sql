WITH m AS (
  SELECT a.uri, a.name, a.sortname FROM artist a
  WHERE a.uri IN (SELECT artists FROM track WHERE artists IS NOT NULL)
     OR a.uri IN (SELECT artists FROM album WHERE artists IS NOT NULL)
)
SELECT CAST(row_number() OVER (ORDER BY translate(coalesce(sortname, name), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), uri) AS INTEGER) AS pos,
       uri, name, sortname
FROM m
