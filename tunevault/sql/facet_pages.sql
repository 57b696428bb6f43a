WITH years AS (
WITH p AS (
  SELECT DISTINCT substr(date || '-01-01', 1, 10) AS d FROM track WHERE date IS NOT NULL
), y AS (
  SELECT DISTINCT substr(d, 1, 4) AS value FROM p
  WHERE regexp_full_match(d, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
    AND strftime(try_strptime(d, '%Y-%m-%d'), '%Y-%m-%d') = d
)
SELECT CAST(row_number() OVER (ORDER BY value) AS INTEGER) AS pos, value,
       'local:directory?date=' || value AS uri
FROM y
), page AS (
  SELECT DISTINCT 'local:directory?genre=' || replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(url_encode(genre), '%21', '!'), '%24', '$'), '%27', ''''), '%28', '('), '%29', ')'), '%2A', '*'), '%2C', ','), '%3B', ';'), '%3A', ':'), '%40', '@'), '%2F', '/'), '%3F', '?') AS page_uri, genre, NULL AS year FROM track WHERE genre IS NOT NULL
  UNION ALL
  SELECT uri AS page_uri, NULL AS genre, value AS year FROM years
), entry AS (
  SELECT DISTINCT page_uri,
         CASE WHEN al.uri IS NULL THEN 'track' ELSE 'directory' END AS type,
         CASE WHEN al.uri IS NULL THEN t.uri ELSE page_uri || '&type=track&album=' || replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(url_encode(al.uri), '%21', '!'), '%24', '$'), '%27', ''''), '%28', '('), '%29', ')'), '%2A', '*'), '%2C', ','), '%3B', ';'), '%3A', ':'), '%40', '@'), '%2F', '/'), '%3F', '?') END AS uri,
         CASE WHEN al.uri IS NULL THEN t.name ELSE al.name END AS name,
         coalesce(al.uri, t.uri) AS own_uri
  FROM page JOIN track t ON t.genre = page.genre OR starts_with(t.date, page.year)
  LEFT JOIN album al ON t.album = al.uri
)
SELECT page_uri,
       CAST(row_number() OVER (
         PARTITION BY page_uri
         ORDER BY type, translate(name, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), own_uri) AS INTEGER) AS pos,
       type, uri, name
FROM entry
