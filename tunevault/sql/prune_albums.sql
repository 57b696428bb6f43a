SELECT * FROM album WHERE uri IN (SELECT album FROM track WHERE album IS NOT NULL)
