WITH files AS (SELECT path, mtime_ms FROM inventory WHERE error IS NULL),
failed AS (SELECT DISTINCT path FROM inventory WHERE error IS NOT NULL),
stored AS (
  SELECT url_decode(regexp_replace(t.uri, '^local:track:', '')) AS path, t.last_modified,
         NOT ((t.date IS NULL OR regexp_full_match(t.date, '[0-9]{4}(-[0-9]{2}(-[0-9]{2})?)?'))
              AND (al.date IS NULL OR regexp_full_match(al.date, '[0-9]{4}(-[0-9]{2}(-[0-9]{2})?)?'))) AS invalid
  FROM track t LEFT JOIN album al ON t.album = al.uri
),
joined AS (
  SELECT coalesce(f.path, s.path) AS path, f.mtime_ms, s.last_modified,
         f.path IS NOT NULL AS in_file, s.path IS NOT NULL AS in_cat, s.invalid
  FROM files f FULL OUTER JOIN stored s ON f.path = s.path
),
diff AS (
  SELECT path,
    CASE
      WHEN in_cat AND NOT in_file THEN
        CASE WHEN EXISTS (SELECT 1 FROM failed x WHERE starts_with(joined.path, x.path || '/')) THEN 'kept' ELSE 'remove' END
      WHEN in_cat AND in_file THEN
        CASE WHEN mtime_ms > last_modified OR last_modified IS NULL OR invalid THEN 'update' ELSE 'unchanged' END
      WHEN NOT list_bool_or(list_transform(string_split(path, '/'), lambda c: starts_with(c, '.')))
           AND lower(coalesce(regexp_extract(string_split(path, '/')[-1], '(\.[^.]*)$', 1), '')) NOT IN ('.cue', '.directory', '.html', '.jpeg', '.jpg', '.log', '.nfo', '.pdf', '.png', '.txt', '.zip')
        THEN 'add'
      ELSE 'ignored'
    END AS action,
    mtime_ms, last_modified
  FROM joined
)
SELECT t.* FROM track t
WHERE url_decode(regexp_replace(t.uri, '^local:track:', '')) NOT IN (SELECT path FROM diff WHERE action = 'remove')
