WITH u AS (SELECT DISTINCT uri FROM (SELECT unnest(images) AS uri FROM album) WHERE uri IS NOT NULL)
SELECT uri,
       CASE WHEN regexp_matches(uri, '-([0-9]+)x([0-9]+)\.(png|gif|jpeg)$') THEN TRY_CAST(regexp_extract(uri, '-([0-9]+)x([0-9]+)\.(png|gif|jpeg)$', 1) AS INTEGER) END AS width,
       CASE WHEN regexp_matches(uri, '-([0-9]+)x([0-9]+)\.(png|gif|jpeg)$') THEN TRY_CAST(regexp_extract(uri, '-([0-9]+)x([0-9]+)\.(png|gif|jpeg)$', 2) AS INTEGER) END AS height
FROM u
