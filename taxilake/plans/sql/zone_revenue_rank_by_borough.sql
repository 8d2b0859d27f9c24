-- Zones of the first snapshot ranked by pickup revenue within their borough.
WITH z AS (SELECT Borough AS borough, LocationID AS location_id, Zone AS zone FROM zone_snapshots
           WHERE snapshot_date = DATE '2025-05-01'),
     t AS (SELECT PULocationID AS location_id, count(*) AS trips, sum(total_amount) AS revenue
           FROM trip_records WHERE PULocationID IS NOT NULL GROUP BY 1),
     j AS (SELECT z.borough, z.location_id, z.zone, coalesce(t.trips, 0) AS trips,
                  coalesce(t.revenue, 0.0) AS revenue FROM z LEFT JOIN t USING (location_id))
SELECT *, CAST(rank() OVER (PARTITION BY borough ORDER BY revenue DESC) AS INTEGER) AS revenue_rank FROM j
