SELECT 'album' AS source, 'local:directory?genre=Rock&type=track&album=' || replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(url_encode(al.uri), '%21', '!'), '%24', '$'), '%27', ''''), '%28', '('), '%29', ')'), '%2A', '*'), '%2C', ','), '%3B', ';'), '%3A', ':'), '%40', '@'), '%2F', '/'), '%3F', '?') AS uri, al.name
FROM album al WHERE EXISTS (SELECT 1 FROM track t WHERE t.album = al.uri AND t.genre = 'Rock')
UNION ALL
SELECT 'artist' AS source, 'local:directory?genre=Rock&artist=' || replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(url_encode(a.uri), '%21', '!'), '%24', '$'), '%27', ''''), '%28', '('), '%29', ')'), '%2A', '*'), '%2C', ','), '%3B', ';'), '%3A', ':'), '%40', '@'), '%2F', '/'), '%3F', '?') AS uri, a.name
FROM artist a
WHERE a.uri IN (SELECT artists FROM track WHERE artists IS NOT NULL)
   OR a.uri IN (SELECT artists FROM album WHERE artists IS NOT NULL)
