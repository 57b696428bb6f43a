SELECT al.uri, al.name, al.num_tracks, al.num_discs, al.date, al.musicbrainz_id, al.images,
       al.artists AS artist_uri, ar.name AS artist_name, ar.sortname AS artist_sortname,
       ar.musicbrainz_id AS artist_musicbrainz_id
FROM album al LEFT JOIN artist ar ON al.artists = ar.uri
