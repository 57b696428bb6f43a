WITH own AS (
  SELECT a.uri AS artist_uri, 'album' AS type, al.uri, al.name FROM artist a JOIN album al ON al.artists = a.uri
), guest AS (
  SELECT DISTINCT a.uri AS artist_uri, 'directory' AS type,
         'local:directory?type=track&album=' || replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(url_encode(al.uri), '%21', '!'), '%24', '$'), '%27', ''''), '%28', '('), '%29', ')'), '%2A', '*'), '%2C', ','), '%3B', ';'), '%3A', ':'), '%40', '@'), '%2F', '/'), '%3F', '?') || '&artist=' || replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(url_encode(a.uri), '%21', '!'), '%24', '$'), '%27', ''''), '%28', '('), '%29', ')'), '%2A', '*'), '%2C', ','), '%3B', ';'), '%3A', ':'), '%40', '@'), '%2F', '/'), '%3F', '?') AS uri, al.name
  FROM artist a JOIN track t ON t.artists = a.uri JOIN album al ON t.album = al.uri
  WHERE al.artists IS DISTINCT FROM a.uri
), loose AS (
  SELECT a.uri AS artist_uri, 'track' AS type, t.uri, t.name
  FROM artist a JOIN track t ON t.artists = a.uri LEFT JOIN album al ON t.album = al.uri
  WHERE al.uri IS NULL
), every AS (SELECT * FROM own UNION ALL SELECT * FROM guest UNION ALL SELECT * FROM loose)
SELECT artist_uri,
       CAST(row_number() OVER (
         PARTITION BY artist_uri
         ORDER BY CASE WHEN type = 'track' THEN 1 ELSE 0 END,
                  CASE WHEN type = 'track' THEN translate(name, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') ELSE name END,
                  uri) AS INTEGER) AS pos,
       type, uri, name
FROM every
