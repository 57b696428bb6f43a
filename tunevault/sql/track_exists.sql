SELECT k.value AS uri, EXISTS (SELECT 1 FROM track t WHERE t.uri = k.value) AS exists
FROM (SELECT DISTINCT value FROM search_terms WHERE field = 'uri') k
