WITH r AS (
  SELECT * FROM scan_results QUALIFY row_number() OVER (PARTITION BY seq ORDER BY seq) = 1
), acc AS (
  SELECT * FROM r WHERE coalesce(playable, false) AND duration IS NOT NULL AND duration >= 100
), t AS (
  SELECT *,
    (tags['track_no'][1] IS NULL OR regexp_full_match(trim(tags['track_no'][1]), '[0-9]+')) AND (tags['disc_no'][1] IS NULL OR regexp_full_match(trim(tags['disc_no'][1]), '[0-9]+')) AND (tags['num_tracks'][1] IS NULL OR regexp_full_match(trim(tags['num_tracks'][1]), '[0-9]+')) AND (tags['num_discs'][1] IS NULL OR regexp_full_match(trim(tags['num_discs'][1]), '[0-9]+')) AND (tags['bitrate'][1] IS NULL OR regexp_full_match(trim(tags['bitrate'][1]), '[0-9]+'))
    AND (tags['date'][1] IS NULL OR regexp_full_match(tags['date'][1], '[0-9]{4}(-[0-9]{2}(-[0-9]{2})?)?'))
    AND (tags['album_date'][1] IS NULL OR regexp_full_match(tags['album_date'][1], '[0-9]{4}(-[0-9]{2}(-[0-9]{2})?)?')) AS ok
  FROM acc
), built AS (
  SELECT seq, path,
    'local:track:' || replace(url_encode(path), '%2F', '/') AS uri,
    CASE WHEN ok THEN tags['title'][1] ELSE string_split(path, '/')[-1] END AS name,
    CASE WHEN ok THEN tags['album'][1] END AS album_name,
    CASE WHEN ok THEN tags['albumartist'][1] END AS albumartist_name,
    CASE WHEN ok THEN coalesce(tags['albumartist'], []::VARCHAR[]) ELSE []::VARCHAR[] END AS albumartist_names,
    CASE WHEN ok THEN tags['album_date'][1] END AS album_date,
    CASE WHEN ok THEN TRY_CAST(trim(tags['num_tracks'][1]) AS INTEGER) END AS num_tracks,
    CASE WHEN ok THEN TRY_CAST(trim(tags['num_discs'][1]) AS INTEGER) END AS num_discs,
    CASE WHEN ok THEN tags['musicbrainz_albumid'][1] END AS album_musicbrainz_id,
    CASE WHEN ok THEN coalesce(tags['artist'], []::VARCHAR[]) ELSE []::VARCHAR[] END AS artist_names,
    CASE WHEN ok THEN tags['artist_sortname'][1] END AS artist_sortname,
    CASE WHEN ok THEN tags['musicbrainz_artistid'][1] END AS artist_musicbrainz_id,
    CASE WHEN ok THEN coalesce(tags['composer'], []::VARCHAR[]) ELSE []::VARCHAR[] END AS composer_names,
    CASE WHEN ok THEN coalesce(tags['performer'], []::VARCHAR[]) ELSE []::VARCHAR[] END AS performer_names,
    CASE WHEN ok THEN tags['genre'][1] END AS genre,
    CASE WHEN ok THEN TRY_CAST(trim(tags['track_no'][1]) AS INTEGER) END AS track_no,
    CASE WHEN ok THEN TRY_CAST(trim(tags['disc_no'][1]) AS INTEGER) END AS disc_no,
    CASE WHEN ok THEN tags['date'][1] END AS date,
    CASE WHEN ok THEN TRY_CAST(trim(tags['bitrate'][1]) AS INTEGER) END AS bitrate,
    CASE WHEN ok THEN tags['comment'][1] END AS comment,
    CASE WHEN ok THEN tags['musicbrainz_trackid'][1] END AS musicbrainz_id,
    duration AS length, mtime_ms AS last_modified, NOT ok AS fallback
  FROM t
)
, kept AS (
  SELECT *,
    CASE WHEN name IS NULL OR name = '' THEN string_split(path, '/')[-1] ELSE name END AS vname,
    album_name IS NOT NULL AND album_name <> '' AS has_album
  FROM built WHERE uri IS NOT NULL AND NOT (len(list_filter(artist_names, lambda n: n IS NULL OR n = '')) > 0 OR len(list_filter(composer_names, lambda n: n IS NULL OR n = '')) > 0 OR len(list_filter(performer_names, lambda n: n IS NULL OR n = '')) > 0 OR len(list_filter(albumartist_names, lambda n: n IS NULL OR n = '')) > 0)
), rec AS (
  SELECT *,
    list_transform(artist_names, lambda n: {'name': n,
      'sortname': CASE WHEN len(artist_names) = 1 THEN artist_sortname END,
      'musicbrainz_id': CASE WHEN len(artist_names) = 1 THEN artist_musicbrainz_id END}) AS r_artists,
    list_transform(composer_names, lambda n: {'name': n, 'sortname': NULL::VARCHAR, 'musicbrainz_id': NULL::VARCHAR}) AS r_composers,
    list_transform(performer_names, lambda n: {'name': n, 'sortname': NULL::VARCHAR, 'musicbrainz_id': NULL::VARCHAR}) AS r_performers,
    CASE WHEN has_album THEN list_transform(albumartist_names, lambda n: {'name': n, 'sortname': NULL::VARCHAR, 'musicbrainz_id': NULL::VARCHAR}) ELSE [] END AS r_albumartists
  FROM kept
), ids AS (
  SELECT *,
    CASE WHEN has_album THEN 'local:album:md5:' || md5(to_json({'name': album_name,
      'artists': list_sort(list_transform(albumartist_names, lambda n: {'name': n, 'sortname': NULL::VARCHAR, 'musicbrainz_id': NULL::VARCHAR})), 'num_discs': num_discs,
      'date': album_date, 'musicbrainz_id': album_musicbrainz_id})) END AS album_uri
  FROM rec
)
SELECT DISTINCT 'artist' AS kind, a.name, a.sortname, a.musicbrainz_id, NULL::INTEGER AS num_discs,
       NULL::VARCHAR AS date, 'local:artist:md5:' || md5(to_json(a)) AS uri
FROM (SELECT unnest(r_artists || r_composers || r_performers || r_albumartists) AS a FROM ids)
UNION
SELECT DISTINCT 'album' AS kind, album_name AS name, NULL::VARCHAR AS sortname, album_musicbrainz_id AS musicbrainz_id,
       num_discs, album_date AS date, album_uri AS uri
FROM ids WHERE has_album
