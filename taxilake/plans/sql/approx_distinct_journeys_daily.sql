-- Trips and distinct ordered zone pairs per pickup date (counted exactly).
SELECT CAST(tpep_pickup_datetime AS DATE) AS pickup_date, count(*) AS trips,
       count(DISTINCT CASE WHEN PULocationID IS NOT NULL AND DOLocationID IS NOT NULL
                           THEN CAST(PULocationID AS BIGINT) * 4294967296 + DOLocationID END) AS distinct_journeys
FROM trip_records WHERE tpep_pickup_datetime IS NOT NULL GROUP BY 1
