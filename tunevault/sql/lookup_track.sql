SELECT t.uri, t.name,
  CASE WHEN t.album IS NULL THEN NULL ELSE {
    'uri': t.album, 'name': al.name,
    'artists': CASE WHEN al.uri IS NULL THEN NULL ELSE CASE WHEN al.artists IS NULL THEN [] ELSE [{'uri': al.artists, 'name': aa.name, 'sortname': aa.sortname, 'musicbrainz_id': aa.musicbrainz_id}] END END,
    'num_tracks': al.num_tracks, 'num_discs': al.num_discs, 'date': al.date, 'musicbrainz_id': al.musicbrainz_id
  } END AS album,
  CASE WHEN t.artists IS NULL THEN [] ELSE [{'uri': t.artists, 'name': ar.name, 'sortname': ar.sortname, 'musicbrainz_id': ar.musicbrainz_id}] END AS artists,
  CASE WHEN t.composers IS NULL THEN [] ELSE [{'uri': t.composers, 'name': co.name, 'sortname': co.sortname, 'musicbrainz_id': co.musicbrainz_id}] END AS composers,
  CASE WHEN t.performers IS NULL THEN [] ELSE [{'uri': t.performers, 'name': pe.name, 'sortname': pe.sortname, 'musicbrainz_id': pe.musicbrainz_id}] END AS performers,
  t.genre, t.track_no, t.disc_no, t.date, t.length, t.bitrate, t.comment, t.musicbrainz_id, t.last_modified
FROM track t
LEFT JOIN album al ON t.album = al.uri
LEFT JOIN artist ar ON t.artists = ar.uri
LEFT JOIN artist co ON t.composers = co.uri
LEFT JOIN artist pe ON t.performers = pe.uri
LEFT JOIN artist aa ON al.artists = aa.uri
WHERE (t.date IS NULL OR regexp_full_match(t.date, '[0-9]{4}(-[0-9]{2}(-[0-9]{2})?)?'))
  AND (al.date IS NULL OR regexp_full_match(al.date, '[0-9]{4}(-[0-9]{2}(-[0-9]{2})?)?'))
  AND t.uri IN (SELECT value FROM search_terms WHERE field = 'uri')
