WITH terms AS (
  SELECT DISTINCT request_id, CASE WHEN field = 'track' THEN 'track_name' ELSE field END AS field
  FROM search_terms
)
SELECT DISTINCT request_id, field, 'unknown field' AS reason FROM terms WHERE field NOT IN ('uri', 'track_name', 'album', 'artist', 'composer', 'performer', 'albumartist', 'genre', 'track_no', 'disc_no', 'date', 'comment', 'musicbrainz_trackid', 'musicbrainz_albumid', 'musicbrainz_artistid', 'any')
