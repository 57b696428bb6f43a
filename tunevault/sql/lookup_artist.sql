WITH v AS (
  SELECT t.uri, t.artists, al.artists AS album_artists
  FROM track t LEFT JOIN album al ON t.album = al.uri
  WHERE (t.date IS NULL OR regexp_full_match(t.date, '[0-9]{4}(-[0-9]{2}(-[0-9]{2})?)?'))
    AND (al.date IS NULL OR regexp_full_match(al.date, '[0-9]{4}(-[0-9]{2}(-[0-9]{2})?)?'))
)
SELECT artists AS artist_uri, uri FROM v WHERE artists IS NOT NULL
UNION
SELECT album_artists AS artist_uri, uri FROM v WHERE album_artists IS NOT NULL
