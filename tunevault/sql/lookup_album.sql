SELECT t.album AS album_uri, t.uri
FROM track t LEFT JOIN album al ON t.album = al.uri
WHERE t.album IS NOT NULL
  AND (t.date IS NULL OR regexp_full_match(t.date, '[0-9]{4}(-[0-9]{2}(-[0-9]{2})?)?'))
  AND (al.date IS NULL OR regexp_full_match(al.date, '[0-9]{4}(-[0-9]{2}(-[0-9]{2})?)?'))
