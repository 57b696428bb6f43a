WITH u AS (SELECT DISTINCT uri AS album_uri, img AS uri FROM (SELECT uri, unnest(images) AS img FROM album) WHERE img IS NOT NULL)
SELECT album_uri, uri,
       CASE WHEN regexp_matches(uri, '-([0-9]+)x([0-9]+)\.(png|gif|jpeg)$') THEN TRY_CAST(regexp_extract(uri, '-([0-9]+)x([0-9]+)\.(png|gif|jpeg)$', 1) AS INTEGER) END AS width,
       CASE WHEN regexp_matches(uri, '-([0-9]+)x([0-9]+)\.(png|gif|jpeg)$') THEN TRY_CAST(regexp_extract(uri, '-([0-9]+)x([0-9]+)\.(png|gif|jpeg)$', 2) AS INTEGER) END AS height
FROM u
