SELECT DISTINCT aa.name AS value
FROM track t LEFT JOIN album al ON t.album = al.uri LEFT JOIN artist aa ON al.artists = aa.uri
WHERE t.genre = 'Rock' AND aa.name IS NOT NULL
