-- The rows of `pairs` with the great-circle distance between their two positions.
SELECT *, 2 * 6371000 * asin(sqrt(least(1, pow(sin(radians(other_latitude - latitude) / 2), 2)
    + cos(radians(latitude)) * cos(radians(other_latitude))
      * pow(sin(radians(other_longitude - longitude) / 2), 2)))) AS distance_m
FROM pairs
