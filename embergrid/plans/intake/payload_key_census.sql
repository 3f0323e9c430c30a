WITH keys AS (SELECT arrival_time, object, unnest(json_keys(object)) AS field_name FROM $stream)
SELECT field_name,
  CASE json_type(object, field_name)
    WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'NULL' THEN 'null'
    WHEN 'ARRAY' THEN 'array' WHEN 'OBJECT' THEN 'object' ELSE 'number' END AS json_type,
  count(*) AS records, min(arrival_time) AS first_arrival, max(arrival_time) AS last_arrival
FROM keys GROUP BY ALL
