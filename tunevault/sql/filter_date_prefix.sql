SELECT uri, date FROM track
WHERE translate(date, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') LIKE '20_0%'
