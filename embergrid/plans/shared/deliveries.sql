-- Each delivered record, with its payload if it decodes.
SELECT invocation_id, invoked_at, pos, item.recordId, item.data, try(from_base64(item.data)) AS bytes,
  try(decode(bytes)) AS payload
FROM (SELECT *, unnest(records) AS item, generate_subscripts(records, 1) - 1 AS pos FROM delivery_batches)
