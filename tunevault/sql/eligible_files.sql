WITH f AS (
  SELECT path, lower(coalesce(regexp_extract(string_split(path, '/')[-1], '(\.[^.]*)$', 1), '')) AS suffix,
         list_bool_or(list_transform(string_split(path, '/'), lambda c: starts_with(c, '.'))) AS hidden
  FROM inventory WHERE error IS NULL
)
SELECT path, suffix,
       NOT hidden AND suffix NOT IN ('.cue', '.directory', '.html', '.jpeg', '.jpg', '.log', '.nfo', '.pdf', '.png', '.txt', '.zip') AS eligible
FROM f
