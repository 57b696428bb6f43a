SELECT DISTINCT 'directory' AS type, 'local:directory?genre=' || replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(url_encode(genre), '%21', '!'), '%24', '$'), '%27', ''''), '%28', '('), '%29', ')'), '%2A', '*'), '%2C', ','), '%3B', ';'), '%3A', ':'), '%40', '@'), '%2F', '/'), '%3F', '?') AS uri, genre AS name
FROM track WHERE genre IS NOT NULL
