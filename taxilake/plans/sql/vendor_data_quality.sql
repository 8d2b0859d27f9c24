-- Shares of trips that fail each plausibility check, per vendor and month.
WITH c AS (
  SELECT CASE VendorID WHEN 1 THEN 'Creative Mobile Technologies, LLC' WHEN 2 THEN 'Curb Mobility, LLC'
              WHEN 6 THEN 'Myle Technologies Inc' WHEN 7 THEN 'Helix' ELSE 'Unknown' END AS vendor,
         strftime(tpep_pickup_datetime, '%Y-%m') AS year_month,
         coalesce(tpep_dropoff_datetime < tpep_pickup_datetime, false) AS early,
         coalesce(trip_distance < 0 OR trip_distance > 1000, false) AS far,
         coalesce(abs(total_amount - (fare_amount + extra + mta_tax + tip_amount + tolls_amount + improvement_surcharge
                      + congestion_surcharge + Airport_fee + cbd_congestion_fee)) >= 0.005, false) AS wrong
  FROM trip_records
)
SELECT vendor, year_month, count(*) AS trips, avg(early::INT) AS negative_duration_share,
       avg(far::INT) AS absurd_distance_share, avg(wrong::INT) AS charge_mismatch_share,
       avg((early OR far OR wrong)::INT) AS bad_share
FROM c GROUP BY 1, 2
