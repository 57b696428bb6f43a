SELECT path, 'local:track:' || replace(url_encode(path), '%2F', '/') AS uri, 'file:///music/' || replace(url_encode(path), '%2F', '/') AS file_uri
FROM inventory WHERE error IS NULL
