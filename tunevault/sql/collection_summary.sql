WITH dated AS (
  SELECT t.genre, coalesce(t.date, a.date) AS date, t.album, t.artists, t.length FROM track t LEFT JOIN album a ON t.album = a.uri
), tracks AS (
  SELECT *, CASE WHEN regexp_full_match(date, '[0-9]{4}(-[0-9]{2}(-[0-9]{2})?)?') THEN date[1:4] END AS year FROM dated
)
SELECT CASE grouping(genre, year) WHEN 0 THEN 'genre and year' WHEN 1 THEN 'genre' WHEN 2 THEN 'year' ELSE 'all' END AS level, genre, year,
       count(*) AS tracks, count(DISTINCT album) AS albums, count(DISTINCT artists) AS artists, coalesce(sum(length), 0)::BIGINT AS length
FROM tracks GROUP BY GROUPING SETS ((genre, year), (genre), (year), ())
