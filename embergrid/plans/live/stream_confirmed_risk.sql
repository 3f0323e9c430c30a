WITH highs AS (FROM $stream WHERE valid AND timely AND region IS NOT NULL AND ffwi >= 50)
SELECT sequence_no, region, event_time, ffwi,
  EXISTS (FROM highs o
          WHERE o.region = h.region AND (o.latitude <> h.latitude OR o.longitude <> h.longitude)
            AND abs(epoch_us(o.event_time) - epoch_us(h.event_time)) <= 3600000000) AS confirmed
FROM highs h
