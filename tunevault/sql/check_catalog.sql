WITH refs AS (
  SELECT 'track' AS "table", uri, 'album' AS field, album AS value FROM track WHERE album NOT IN (SELECT uri FROM album WHERE uri IS NOT NULL)
  UNION SELECT 'track', uri, 'artists', artists FROM track WHERE artists NOT IN (SELECT uri FROM artist WHERE uri IS NOT NULL)
  UNION SELECT 'track', uri, 'composers', composers FROM track WHERE composers NOT IN (SELECT uri FROM artist WHERE uri IS NOT NULL)
  UNION SELECT 'track', uri, 'performers', performers FROM track WHERE performers NOT IN (SELECT uri FROM artist WHERE uri IS NOT NULL)
  UNION SELECT 'album', uri, 'artists', artists FROM album WHERE artists NOT IN (SELECT uri FROM artist WHERE uri IS NOT NULL)
), dates AS (
  SELECT 'track' AS "table", uri, date FROM track UNION SELECT 'album', uri, date FROM album
), pictures AS (
  SELECT DISTINCT uri, unnest(images) AS value FROM album
)
SELECT *, 'missing row' AS problem FROM refs
UNION ALL
SELECT "table", uri, 'date', date, 'malformed date' FROM dates WHERE NOT regexp_full_match(date, '[0-9]{4}(-[0-9]{2}(-[0-9]{2})?)?')
UNION ALL
SELECT 'album', uri, 'images', value, 'lost picture' FROM pictures WHERE value NOT IN (SELECT uri FROM image_store WHERE uri IS NOT NULL)
