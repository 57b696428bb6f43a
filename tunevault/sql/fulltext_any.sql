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
SELECT uri, name FROM s WHERE valid AND list_contains(tok_any, 'ghost') AND list_contains(tok_any, '夜')
