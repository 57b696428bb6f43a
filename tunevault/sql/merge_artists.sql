WITH named AS (
  SELECT *, translate(name, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS folded FROM artist
), keyed AS (
  SELECT *, coalesce('id ' || musicbrainz_id,
    (SELECT CASE WHEN count(DISTINCT o.musicbrainz_id) = 1 THEN 'id ' || min(o.musicbrainz_id) END FROM named o WHERE o.folded = n.folded),
    'name ' || folded) AS key
  FROM named n
), merged AS (
  SELECT min(uri) AS uri, arg_min(name, uri) AS name, arg_min(sortname, uri) FILTER (WHERE sortname IS NOT NULL) AS sortname,
         arg_min(musicbrainz_id, uri) FILTER (WHERE musicbrainz_id IS NOT NULL) AS musicbrainz_id, list(DISTINCT uri ORDER BY uri) AS merged
  FROM keyed GROUP BY key
), members AS (SELECT uri, unnest(merged) AS member FROM merged), roles AS (
  SELECT rowid_, unnest([artists, composers, performers]) AS member FROM (SELECT row_number() OVER () AS rowid_, * FROM track)
), tracks AS (
  SELECT uri, count(DISTINCT rowid_) AS tracks FROM members JOIN roles USING (member) GROUP BY uri
), albums AS (
  SELECT m.uri, count(*) AS albums FROM members m JOIN album a ON a.artists = m.member GROUP BY m.uri
)
SELECT uri, name, sortname, musicbrainz_id, merged, coalesce(tracks, 0) AS tracks, coalesce(albums, 0) AS albums
FROM merged LEFT JOIN tracks USING (uri) LEFT JOIN albums USING (uri)
