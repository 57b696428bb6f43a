SELECT t.uri, t.name AS track_name, al.name AS album, ar.name AS artist, co.name AS composer,
       pe.name AS performer, aa.name AS albumartist, t.genre, t.track_no, t.disc_no,
       coalesce(t.date, al.date) AS date, t.comment, t.musicbrainz_id AS musicbrainz_trackid,
       al.musicbrainz_id AS musicbrainz_albumid, ar.musicbrainz_id AS musicbrainz_artistid
FROM track t
LEFT JOIN album al ON t.album = al.uri
LEFT JOIN artist ar ON t.artists = ar.uri
LEFT JOIN artist co ON t.composers = co.uri
LEFT JOIN artist pe ON t.performers = pe.uri
LEFT JOIN artist aa ON al.artists = aa.uri
