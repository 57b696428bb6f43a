WITH named AS (
  SELECT t.uri, array_to_string(regexp_extract_all(translate(t.name, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[a-z0-9\x{80}-\x{10FFFF}]+'), ' ') AS title,
         array_to_string(regexp_extract_all(translate(a.name, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[a-z0-9\x{80}-\x{10FFFF}]+'), ' ') AS artist
  FROM track t JOIN artist a ON t.artists = a.uri
)
SELECT title, artist, count(*) AS copies, list(uri ORDER BY uri) AS uris
FROM named WHERE title <> '' AND artist <> '' GROUP BY title, artist HAVING count(*) > 1
