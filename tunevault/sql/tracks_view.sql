SELECT t.uri, t.name, t.genre, t.track_no, t.disc_no, t.date, t.length, t.bitrate, t.comment,
       t.musicbrainz_id, t.last_modified,
       t.album AS album_uri, al.name AS album_name, al.num_tracks AS album_num_tracks,
       al.num_discs AS album_num_discs, al.date AS album_date, al.musicbrainz_id AS album_musicbrainz_id,
       al.images AS album_images,
       t.artists AS artist_uri, ar.name AS artist_name, ar.sortname AS artist_sortname, ar.musicbrainz_id AS artist_musicbrainz_id,
       t.composers AS composer_uri, co.name AS composer_name, co.sortname AS composer_sortname, co.musicbrainz_id AS composer_musicbrainz_id,
       t.performers AS performer_uri, pe.name AS performer_name, pe.sortname AS performer_sortname, pe.musicbrainz_id AS performer_musicbrainz_id,
       al.artists AS albumartist_uri, aa.name AS albumartist_name, aa.sortname AS albumartist_sortname, aa.musicbrainz_id AS albumartist_musicbrainz_id
FROM track t
LEFT JOIN album al ON t.album = al.uri
LEFT JOIN artist ar ON t.artists = ar.uri
LEFT JOIN artist co ON t.composers = co.uri
LEFT JOIN artist pe ON t.performers = pe.uri
LEFT JOIN artist aa ON al.artists = aa.uri
