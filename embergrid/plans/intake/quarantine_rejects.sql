SELECT sequence_no,
  CASE WHEN malformed THEN 'malformed'
       WHEN temperature + humidity + wind_speed IS NULL THEN 'missing_measure'
       ELSE 'out_of_range' END AS reason,
  payload
FROM $stream WHERE NOT valid
