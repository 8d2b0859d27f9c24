-- Zone names from every version of the dimension, one row per pair of matches.
SELECT t.VendorID, t.tpep_pickup_datetime, t.tpep_dropoff_datetime, t.passenger_count, t.trip_distance, t.RatecodeID, t.store_and_fwd_flag, p.borough AS pu_borough, d.borough AS do_borough, p.zone AS pu_zone, d.zone AS do_zone, t.payment_type, t.fare_amount, t.extra, t.mta_tax, t.tip_amount, t.tolls_amount, t.improvement_surcharge, t.total_amount, t.congestion_surcharge, t.Airport_fee, t.cbd_congestion_fee, t.source_file
FROM trip_records t
LEFT JOIN zone_history p ON p.location_id = t.PULocationID
LEFT JOIN zone_history d ON d.location_id = t.DOLocationID
