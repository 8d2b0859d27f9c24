-- The twenty most frequent ordered zone pairs with exact counts, ties to the smaller ids.
SELECT PULocationID, DOLocationID, count(*) AS est_trips FROM trip_records
WHERE PULocationID IS NOT NULL AND DOLocationID IS NOT NULL
GROUP BY 1, 2 ORDER BY 3 DESC, 1, 2 LIMIT 20
