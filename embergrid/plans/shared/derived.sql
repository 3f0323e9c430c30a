-- The rows of `typed` with validity, index, region, event time and date.
WITH clocks AS (
  SELECT *, regexp_extract(trim(timestamp_text),
      '^(\d{4}-\d\d-\d\d[T ](?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d)(?:\.(\d+))?(?:Z|([+-])(\d\d):(\d\d))?\z',
      ['wall', 'fraction', 'sign', 'hours', 'minutes']) AS clock
  FROM typed
)
SELECT * EXCLUDE (clock),
  coalesce(temperature BETWEEN -80 AND 80 AND humidity BETWEEN 0 AND 100
           AND wind_speed BETWEEN 0 AND 50, false) AS valid,
  coalesce(abs(latitude) <= 90 AND abs(longitude) <= 180, false) AS on_globe,
  (1 + wind_speed) / 0.3002::DOUBLE
    * sqrt(greatest(0, 1 - 2 * (100 - humidity) / nullif((100 - humidity) + temperature, 0))) AS unclamped,
  CASE WHEN humidity IS NULL OR wind_speed IS NULL THEN NULL
       WHEN humidity >= 100 OR isnan(humidity) THEN 0
       WHEN temperature IS NULL OR (100 - humidity) + temperature = 0 THEN NULL
       WHEN isnan(unclamped) OR unclamped <= 0 THEN 0
       ELSE least(100, unclamped) END AS ffwi,
  coalesce(round(TRY_CAST(latitude::VARCHAR AS DECIMAL(38, 20)), 1)::VARCHAR, replace(latitude::VARCHAR, 'nan', 'NaN'))
    || '_' ||
  coalesce(round(TRY_CAST(longitude::VARCHAR AS DECIMAL(38, 20)), 1)::VARCHAR, replace(longitude::VARCHAR, 'nan', 'NaN'))
    AS region,
  TRY_CAST(clock.wall AS TIMESTAMP)
    + to_microseconds(rpad(coalesce(clock.fraction, ''), 6, '0')::BIGINT)
    - to_minutes(coalesce(TRY_CAST(clock.sign || clock.hours AS BIGINT) * 60
                          + TRY_CAST(clock.sign || clock.minutes AS BIGINT), 0)) AS event_time,
  event_time::DATE AS event_date,
  year(event_time)::INT AS year,
  month(event_time)::INT AS month,
  day(event_time)::INT AS day
FROM clocks
