-- Zone names from the version valid at pickup; a zone's first version is valid from the start of time.
WITH v AS (SELECT DISTINCT * FROM zone_history),
     z AS (SELECT location_id, borough, zone,
                  CASE WHEN effective_date = min(effective_date) OVER (PARTITION BY location_id)
                       THEN -9223372036854775808 ELSE epoch_us(effective_date) END AS vf,
                  coalesce(epoch_us(end_date), 9223372036854775807) AS vt
           FROM v)
SELECT t.VendorID, t.tpep_pickup_datetime, t.tpep_dropoff_datetime, t.passenger_count, t.trip_distance, t.RatecodeID, t.store_and_fwd_flag, p.borough AS pu_borough, d.borough AS do_borough, p.zone AS pu_zone, d.zone AS do_zone, t.payment_type, t.fare_amount, t.extra, t.mta_tax, t.tip_amount, t.tolls_amount, t.improvement_surcharge, t.total_amount, t.congestion_surcharge, t.Airport_fee, t.cbd_congestion_fee, t.source_file
FROM trip_records t
LEFT JOIN z p ON p.location_id = t.PULocationID AND epoch_us(t.tpep_pickup_datetime) >= p.vf AND epoch_us(t.tpep_pickup_datetime) < p.vt
LEFT JOIN z d ON d.location_id = t.DOLocationID AND epoch_us(t.tpep_pickup_datetime) >= d.vf AND epoch_us(t.tpep_pickup_datetime) < d.vt
