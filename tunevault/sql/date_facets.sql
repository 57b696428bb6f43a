WITH p AS (
  SELECT DISTINCT substr(date || '-01-01', 1, 10) AS d FROM track WHERE date IS NOT NULL
), ok AS (
  SELECT d FROM p
  WHERE regexp_full_match(d, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
    AND strftime(try_strptime(d, '%Y-%m-%d'), '%Y-%m-%d') = d
)
SELECT CAST(row_number() OVER (ORDER BY d) AS INTEGER) AS pos, d AS value FROM ok
