-- Each day of the periods in which the network was at work.
WITH traffic AS (
  SELECT event_date, count(DISTINCT (latitude, longitude, hour(event_time))) AS hours
  FROM $history WHERE region IS NOT NULL AND event_time IS NOT NULL GROUP BY ALL
), working AS (
  FROM traffic QUALIFY 4 * hours >= max(hours) OVER (
    ORDER BY event_date RANGE BETWEEN INTERVAL 7 DAY PRECEDING AND INTERVAL 7 DAY FOLLOWING)
), marked AS (
  SELECT *, coalesce(event_date - lag(event_date) OVER (ORDER BY event_date) > 30, true) AS starts FROM working
), runs AS (
  SELECT min(event_date) AS first_day, max(event_date) AS last_day, sum(hours) AS total
  FROM (SELECT *, sum(starts::INT) OVER (ORDER BY event_date) AS run FROM marked) GROUP BY run
)
SELECT first_day + unnest(range(last_day - first_day + 1))::INT AS event_date
FROM runs WHERE 4 * total >= (SELECT max(total) FROM runs)
