-- Vehicle exits: rider, seat, ride distance, top speed and vehicle state.
WITH events AS (
    SELECT match_id, seq, min(landed_at) AS first_landed_at, any_value(payload)::JSON AS j
    FROM telemetry
    WHERE CASE WHEN json_valid(payload) THEN json_type(payload) = 'OBJECT' ELSE false END
    GROUP BY match_id, seq
)
SELECT match_id,
       j->>'$._D' AS ingested_at,
       j->>'$.character.name' AS character_name,
       j->>'$.character.accountId' AS account_id,
       TRY_CAST(j->>'$.character.teamId' AS INTEGER) AS team_id,
       TRY_CAST(j->>'$.character.health' AS DOUBLE) AS character_health,
       TRY_CAST(j->>'$.character.location.x' AS DOUBLE) AS character_location_x,
       TRY_CAST(j->>'$.character.location.y' AS DOUBLE) AS character_location_y,
       TRY_CAST(j->>'$.character.location.z' AS DOUBLE) AS character_location_z,
       CAST(j->'$.character.zone' AS VARCHAR[]) AS zone,
       TRY_CAST(j->>'$.seatIndex' AS INTEGER) AS seat_index,
       TRY_CAST(j->>'$.rideDistance' AS DOUBLE) AS ride_distance,
       TRY_CAST(j->>'$.maxSpeed' AS DOUBLE) AS max_speed,
       j->>'$.vehicle.vehicleType' AS vehicle_type,
       j->>'$.vehicle.vehicleId' AS vehicle_id,
       TRY_CAST(j->>'$.vehicle.seatIndex' AS INTEGER) AS vehicle_seat_index,
       TRY_CAST(j->>'$.vehicle.healthPercent' AS DOUBLE) AS vehicle_health_percent,
       TRY_CAST(j->>'$.vehicle.feulPercent' AS DOUBLE) AS vehicle_fuel_percent,
       TRY_CAST(j->>'$.vehicle.altitudeAbs' AS DOUBLE) AS vehicle_altitude_abs,
       TRY_CAST(j->>'$.vehicle.altitudeRel' AS DOUBLE) AS vehicle_altitude_rel,
       TRY_CAST(j->>'$.vehicle.velocity' AS DOUBLE) AS vehicle_velocity,
       TRY_CAST(j->>'$.vehicle.isEngineOn' AS BOOLEAN) AS is_engine_on,
       TRY_CAST(j->>'$.vehicle.isInWaterVolume' AS BOOLEAN) AS is_in_water_volume,
       TRY_CAST(j->>'$.vehicle.isWheelsInAir' AS BOOLEAN) AS is_wheels_in_air,
       TRY_CAST(j->>'$.vehicle.location.x' AS DOUBLE) AS vehicle_location_x,
       TRY_CAST(j->>'$.vehicle.location.y' AS DOUBLE) AS vehicle_location_y,
       TRY_CAST(j->>'$.vehicle.location.z' AS DOUBLE) AS vehicle_location_z
FROM events
WHERE j->>'$._T' = 'LogVehicleLeave'
