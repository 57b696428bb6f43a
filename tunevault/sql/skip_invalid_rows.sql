WITH j AS (
  SELECT t.uri,
         t.date IS NULL OR regexp_full_match(t.date, '[0-9]{4}(-[0-9]{2}(-[0-9]{2})?)?') AS own_ok,
         al.date IS NULL OR regexp_full_match(al.date, '[0-9]{4}(-[0-9]{2}(-[0-9]{2})?)?') AS album_ok
  FROM track t LEFT JOIN album al ON t.album = al.uri
)
SELECT uri, own_ok AND album_ok AS valid,
       CASE WHEN NOT own_ok THEN 'track date' WHEN NOT album_ok THEN 'album date' END AS reason
FROM j
