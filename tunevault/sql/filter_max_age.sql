SELECT uri, last_modified FROM track
WHERE last_modified >= (CAST(1798761600 AS BIGINT) - 15552000) * 1000
