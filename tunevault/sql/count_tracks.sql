SELECT count(*) AS tracks FROM track
