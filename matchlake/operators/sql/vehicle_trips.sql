-- Each vehicle boarding paired with the rider's next exit from the same vehicle model.
WITH events AS (
    SELECT match_id, seq, min(landed_at) AS first_landed_at, any_value(payload)::JSON AS j
    FROM telemetry
    WHERE CASE WHEN json_valid(payload) THEN json_type(payload) = 'OBJECT' ELSE false END
    GROUP BY match_id, seq
), moves AS (
    SELECT match_id, seq, j->>'$._T' AS t, j->>'$.character.accountId' AS account_id,
           j->>'$.vehicle.vehicleId' AS vehicle_id, TRY_CAST(j->>'$._D' AS TIMESTAMPTZ) AS time,
           TRY_CAST(j->>'$.rideDistance' AS DOUBLE) AS ride_distance
    FROM events WHERE j->>'$._T' IN ('LogVehicleRide', 'LogVehicleLeave')
), kept AS (
    SELECT * FROM moves WHERE time IS NOT NULL AND account_id IS NOT NULL AND vehicle_id IS NOT NULL
), rides AS (
    SELECT match_id, account_id, vehicle_id, time AS ride_time, seq,
           lead(time) OVER (PARTITION BY match_id, account_id, vehicle_id ORDER BY time, seq) AS next_ride
    FROM kept WHERE t = 'LogVehicleRide'
), leaves AS (SELECT * FROM kept WHERE t = 'LogVehicleLeave'),
paired AS (
    SELECT r.match_id, r.account_id, r.vehicle_id, r.ride_time, r.seq AS ride_seq,
           arg_min(l.time, (epoch_us(l.time), l.seq)) AS leave_time,
           arg_min(l.ride_distance, (epoch_us(l.time), l.seq)) AS ride_distance
    FROM rides r LEFT JOIN leaves l
      ON l.match_id = r.match_id AND l.account_id = r.account_id AND l.vehicle_id = r.vehicle_id
     AND l.time >= r.ride_time AND (r.next_ride IS NULL OR l.time < r.next_ride)
    GROUP BY r.match_id, r.account_id, r.vehicle_id, r.ride_time, r.seq
)
SELECT match_id, account_id, vehicle_id, ride_time, leave_time,
       ((epoch_us(leave_time) - epoch_us(ride_time)) / 1e6)::DOUBLE AS seconds, ride_distance
FROM paired
