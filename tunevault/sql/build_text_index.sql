WITH f AS (
  SELECT t.uri, unnest([
    {'field': 'uri', 'toks': coalesce(regexp_extract_all(translate(CAST(t.uri AS VARCHAR), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[a-z0-9\x{80}-\x{10FFFF}]+'), [])},
    {'field': 'track_name', 'toks': coalesce(regexp_extract_all(translate(CAST(t.name AS VARCHAR), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[a-z0-9\x{80}-\x{10FFFF}]+'), [])},
    {'field': 'album', 'toks': coalesce(regexp_extract_all(translate(CAST(al.name AS VARCHAR), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[a-z0-9\x{80}-\x{10FFFF}]+'), [])},
    {'field': 'artist', 'toks': coalesce(regexp_extract_all(translate(CAST(ar.name AS VARCHAR), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[a-z0-9\x{80}-\x{10FFFF}]+'), [])},
    {'field': 'composer', 'toks': coalesce(regexp_extract_all(translate(CAST(co.name AS VARCHAR), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[a-z0-9\x{80}-\x{10FFFF}]+'), [])},
    {'field': 'performer', 'toks': coalesce(regexp_extract_all(translate(CAST(pe.name AS VARCHAR), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[a-z0-9\x{80}-\x{10FFFF}]+'), [])},
    {'field': 'albumartist', 'toks': coalesce(regexp_extract_all(translate(CAST(aa.name AS VARCHAR), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[a-z0-9\x{80}-\x{10FFFF}]+'), [])},
    {'field': 'genre', 'toks': coalesce(regexp_extract_all(translate(CAST(t.genre AS VARCHAR), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[a-z0-9\x{80}-\x{10FFFF}]+'), [])},
    {'field': 'track_no', 'toks': coalesce(regexp_extract_all(translate(CAST(t.track_no AS VARCHAR), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[a-z0-9\x{80}-\x{10FFFF}]+'), [])},
    {'field': 'disc_no', 'toks': coalesce(regexp_extract_all(translate(CAST(t.disc_no AS VARCHAR), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[a-z0-9\x{80}-\x{10FFFF}]+'), [])},
    {'field': 'date', 'toks': coalesce(regexp_extract_all(translate(CAST(coalesce(t.date, al.date) AS VARCHAR), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[a-z0-9\x{80}-\x{10FFFF}]+'), [])},
    {'field': 'comment', 'toks': coalesce(regexp_extract_all(translate(CAST(t.comment AS VARCHAR), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[a-z0-9\x{80}-\x{10FFFF}]+'), [])},
    {'field': 'musicbrainz_trackid', 'toks': coalesce(regexp_extract_all(translate(CAST(t.musicbrainz_id AS VARCHAR), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[a-z0-9\x{80}-\x{10FFFF}]+'), [])},
    {'field': 'musicbrainz_albumid', 'toks': coalesce(regexp_extract_all(translate(CAST(al.musicbrainz_id AS VARCHAR), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[a-z0-9\x{80}-\x{10FFFF}]+'), [])},
    {'field': 'musicbrainz_artistid', 'toks': coalesce(regexp_extract_all(translate(CAST(ar.musicbrainz_id AS VARCHAR), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[a-z0-9\x{80}-\x{10FFFF}]+'), [])}
  ]) AS e
  FROM track t
  LEFT JOIN album al ON t.album = al.uri
  LEFT JOIN artist ar ON t.artists = ar.uri
  LEFT JOIN artist co ON t.composers = co.uri
  LEFT JOIN artist pe ON t.performers = pe.uri
  LEFT JOIN artist aa ON al.artists = aa.uri
), p AS (
  SELECT uri, e.field AS field, unnest(e.toks) AS token, generate_subscripts(e.toks, 1) - 1 AS pos FROM f
)
SELECT token, field, uri, list_sort(list(CAST(pos AS INTEGER))) AS positions FROM p GROUP BY token, field, uri
