SELECT album AS album_uri,
       CAST(row_number() OVER (PARTITION BY album ORDER BY disc_no NULLS FIRST, track_no NULLS FIRST, name NULLS FIRST, uri) AS INTEGER) AS pos,
       uri, name, disc_no, track_no
FROM track WHERE album IS NOT NULL
