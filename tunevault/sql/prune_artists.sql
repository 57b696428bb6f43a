WITH kept AS (SELECT * FROM album WHERE uri IN (SELECT album FROM track WHERE album IS NOT NULL))
SELECT * FROM artist
WHERE uri IN (SELECT artists FROM track WHERE artists IS NOT NULL)
   OR uri IN (SELECT composers FROM track WHERE composers IS NOT NULL)
   OR uri IN (SELECT performers FROM track WHERE performers IS NOT NULL)
   OR uri IN (SELECT artists FROM kept WHERE artists IS NOT NULL)
