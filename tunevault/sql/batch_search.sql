WITH v AS (
  SELECT t.name AS name, t.album AS album_ref, t.artists AS artist_ref, al.artists AS albumartist_ref,
         t.composers AS composer_ref, t.performers AS performer_ref, t.date AS own_date,
         t.uri AS uri,
         t.name AS track_name,
         al.name AS album,
         ar.name AS artist,
         co.name AS composer,
         pe.name AS performer,
         aa.name AS albumartist,
         t.genre AS genre,
         t.track_no AS track_no,
         t.disc_no AS disc_no,
         coalesce(t.date, al.date) AS date,
         t.comment AS comment,
         t.musicbrainz_id AS musicbrainz_trackid,
         al.musicbrainz_id AS musicbrainz_albumid,
         ar.musicbrainz_id AS musicbrainz_artistid,
         coalesce(regexp_extract_all(translate(CAST(t.uri AS VARCHAR), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[a-z0-9\x{80}-\x{10FFFF}]+'), []) AS tok_uri,
         coalesce(regexp_extract_all(translate(CAST(t.name AS VARCHAR), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[a-z0-9\x{80}-\x{10FFFF}]+'), []) AS tok_track_name,
         coalesce(regexp_extract_all(translate(CAST(al.name AS VARCHAR), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[a-z0-9\x{80}-\x{10FFFF}]+'), []) AS tok_album,
         coalesce(regexp_extract_all(translate(CAST(ar.name AS VARCHAR), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[a-z0-9\x{80}-\x{10FFFF}]+'), []) AS tok_artist,
         coalesce(regexp_extract_all(translate(CAST(co.name AS VARCHAR), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[a-z0-9\x{80}-\x{10FFFF}]+'), []) AS tok_composer,
         coalesce(regexp_extract_all(translate(CAST(pe.name AS VARCHAR), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[a-z0-9\x{80}-\x{10FFFF}]+'), []) AS tok_performer,
         coalesce(regexp_extract_all(translate(CAST(aa.name AS VARCHAR), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[a-z0-9\x{80}-\x{10FFFF}]+'), []) AS tok_albumartist,
         coalesce(regexp_extract_all(translate(CAST(t.genre AS VARCHAR), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[a-z0-9\x{80}-\x{10FFFF}]+'), []) AS tok_genre,
         coalesce(regexp_extract_all(translate(CAST(t.track_no AS VARCHAR), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[a-z0-9\x{80}-\x{10FFFF}]+'), []) AS tok_track_no,
         coalesce(regexp_extract_all(translate(CAST(t.disc_no AS VARCHAR), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[a-z0-9\x{80}-\x{10FFFF}]+'), []) AS tok_disc_no,
         coalesce(regexp_extract_all(translate(CAST(coalesce(t.date, al.date) AS VARCHAR), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[a-z0-9\x{80}-\x{10FFFF}]+'), []) AS tok_date,
         coalesce(regexp_extract_all(translate(CAST(t.comment AS VARCHAR), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[a-z0-9\x{80}-\x{10FFFF}]+'), []) AS tok_comment,
         coalesce(regexp_extract_all(translate(CAST(t.musicbrainz_id AS VARCHAR), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[a-z0-9\x{80}-\x{10FFFF}]+'), []) AS tok_musicbrainz_trackid,
         coalesce(regexp_extract_all(translate(CAST(al.musicbrainz_id AS VARCHAR), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[a-z0-9\x{80}-\x{10FFFF}]+'), []) AS tok_musicbrainz_albumid,
         coalesce(regexp_extract_all(translate(CAST(ar.musicbrainz_id AS VARCHAR), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[a-z0-9\x{80}-\x{10FFFF}]+'), []) AS tok_musicbrainz_artistid,
         (t.date IS NULL OR regexp_full_match(t.date, '[0-9]{4}(-[0-9]{2}(-[0-9]{2})?)?')) AND (al.date IS NULL OR regexp_full_match(al.date, '[0-9]{4}(-[0-9]{2}(-[0-9]{2})?)?')) AS valid
  FROM track t
  LEFT JOIN album al ON t.album = al.uri
  LEFT JOIN artist ar ON t.artists = ar.uri
  LEFT JOIN artist co ON t.composers = co.uri
  LEFT JOIN artist pe ON t.performers = pe.uri
  LEFT JOIN artist aa ON al.artists = aa.uri
), s AS (SELECT *, flatten([tok_uri, tok_track_name, tok_album, tok_artist, tok_composer, tok_performer, tok_albumartist, tok_genre, tok_track_no, tok_disc_no, tok_date, tok_comment, tok_musicbrainz_trackid, tok_musicbrainz_albumid, tok_musicbrainz_artistid]) AS tok_any FROM v)
, terms AS (
  SELECT DISTINCT request_id, CASE WHEN field = 'track' THEN 'track_name' ELSE field END AS field, value, exact
  FROM search_terms
), bad AS (
  SELECT DISTINCT request_id FROM terms WHERE field NOT IN ('uri', 'track_name', 'album', 'artist', 'composer', 'performer', 'albumartist', 'genre', 'track_no', 'disc_no', 'date', 'comment', 'musicbrainz_trackid', 'musicbrainz_albumid', 'musicbrainz_artistid', 'any')
), good AS (
  SELECT *, list_distinct(regexp_extract_all(translate(value, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[a-z0-9\x{80}-\x{10FFFF}]+')) AS qtoks
  FROM terms WHERE request_id NOT IN (SELECT request_id FROM bad)
), n AS (
  SELECT request_id, count(*) AS k FROM good GROUP BY request_id
), m AS (
  SELECT g.request_id, s.uri
  FROM good g CROSS JOIN s
  WHERE s.valid AND CASE
    WHEN g.exact THEN CASE g.field
        WHEN 'any' THEN (coalesce(s.uri = g.value, false) OR coalesce(s.track_name = g.value, false) OR coalesce(s.album = g.value, false) OR coalesce(s.artist = g.value, false) OR coalesce(s.composer = g.value, false) OR coalesce(s.performer = g.value, false) OR coalesce(s.albumartist = g.value, false) OR coalesce(s.genre = g.value, false) OR coalesce(regexp_full_match(g.value, '[+-]?[0-9]+') AND s.track_no = TRY_CAST(g.value AS BIGINT), false) OR coalesce(regexp_full_match(g.value, '[+-]?[0-9]+') AND s.disc_no = TRY_CAST(g.value AS BIGINT), false) OR coalesce(s.date = g.value, false) OR coalesce(s.comment = g.value, false) OR coalesce(s.musicbrainz_trackid = g.value, false) OR coalesce(s.musicbrainz_albumid = g.value, false) OR coalesce(s.musicbrainz_artistid = g.value, false))
        WHEN 'uri' THEN coalesce(s.uri = g.value, false)
        WHEN 'track_name' THEN coalesce(s.track_name = g.value, false)
        WHEN 'album' THEN coalesce(s.album = g.value, false)
        WHEN 'artist' THEN coalesce(s.artist = g.value, false)
        WHEN 'composer' THEN coalesce(s.composer = g.value, false)
        WHEN 'performer' THEN coalesce(s.performer = g.value, false)
        WHEN 'albumartist' THEN coalesce(s.albumartist = g.value, false)
        WHEN 'genre' THEN coalesce(s.genre = g.value, false)
        WHEN 'track_no' THEN coalesce(regexp_full_match(g.value, '[+-]?[0-9]+') AND s.track_no = TRY_CAST(g.value AS BIGINT), false)
        WHEN 'disc_no' THEN coalesce(regexp_full_match(g.value, '[+-]?[0-9]+') AND s.disc_no = TRY_CAST(g.value AS BIGINT), false)
        WHEN 'date' THEN coalesce(s.date = g.value, false)
        WHEN 'comment' THEN coalesce(s.comment = g.value, false)
        WHEN 'musicbrainz_trackid' THEN coalesce(s.musicbrainz_trackid = g.value, false)
        WHEN 'musicbrainz_albumid' THEN coalesce(s.musicbrainz_albumid = g.value, false)
        WHEN 'musicbrainz_artistid' THEN coalesce(s.musicbrainz_artistid = g.value, false)
      END
    ELSE len(g.qtoks) > 0 AND list_has_all(CASE g.field
        WHEN 'any' THEN s.tok_any
        WHEN 'uri' THEN s.tok_uri
        WHEN 'track_name' THEN s.tok_track_name
        WHEN 'album' THEN s.tok_album
        WHEN 'artist' THEN s.tok_artist
        WHEN 'composer' THEN s.tok_composer
        WHEN 'performer' THEN s.tok_performer
        WHEN 'albumartist' THEN s.tok_albumartist
        WHEN 'genre' THEN s.tok_genre
        WHEN 'track_no' THEN s.tok_track_no
        WHEN 'disc_no' THEN s.tok_disc_no
        WHEN 'date' THEN s.tok_date
        WHEN 'comment' THEN s.tok_comment
        WHEN 'musicbrainz_trackid' THEN s.tok_musicbrainz_trackid
        WHEN 'musicbrainz_albumid' THEN s.tok_musicbrainz_albumid
        WHEN 'musicbrainz_artistid' THEN s.tok_musicbrainz_artistid
      END, g.qtoks)
  END
), c AS (
  SELECT m.request_id, m.uri FROM m JOIN n ON m.request_id = n.request_id
  GROUP BY m.request_id, m.uri, n.k HAVING count(*) = n.k
), ranked AS (
  SELECT request_id, CAST(row_number() OVER (PARTITION BY request_id ORDER BY uri) AS INTEGER) AS pos, uri FROM c
)
SELECT request_id, pos, uri FROM ranked WHERE pos <= 100
