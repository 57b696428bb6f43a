SELECT DISTINCT image_uri FROM (SELECT unnest(images) AS image_uri FROM album) WHERE image_uri IS NOT NULL
