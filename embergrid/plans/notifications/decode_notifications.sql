-- Escapes that spell no UTF-8 character are replaced one by one.
WITH items AS (
  SELECT DISTINCT notification_id, (generate_subscripts(records, 1) - 1)::INT AS pos, unnest(records) AS item
  FROM file_notifications
), decoded AS (
  SELECT notification_id, pos, item.s3.bucket.name AS bucket,
    array_to_string(list_transform(
      regexp_extract_all(item.s3.object.key,
        '(?is)%[CD][0-9A-F]%[89AB][0-9A-F]|%E[0-9A-F](?:%[89AB][0-9A-F]){1,2}'
        || '|%F[0-4](?:%[89AB][0-9A-F]){1,3}|%[0-9A-F]{2}|%|[^%]+'),
      lambda piece: CASE WHEN piece LIKE '\%__%' ESCAPE '\'
                         THEN coalesce(try(url_decode(piece)), chr(65533)) ELSE piece END), '') AS object_key
  FROM items
), dated AS (
  SELECT *, regexp_extract(object_key, 'year=(\d{4})/month=(\d\d?)/day=(\d\d?)', ['y', 'm', 'd']) AS found
  FROM decoded
)
SELECT * EXCLUDE (found), nullif(found.y, '') AS year, nullif(found.m, '') AS month,
  nullif(found.d, '') AS day, CASE WHEN year IS NULL THEN 400 ELSE 200 END AS status
FROM dated
