-- Each distinct log line, with its payload if it is usable.
SELECT *, CASE WHEN json_valid(line_text) THEN line_text END AS envelope,
  CASE WHEN json_type(envelope, 'Data') = 'VARCHAR' THEN envelope ->> 'Data' END AS payload,
  envelope ->> 'PartitionKey' AS partition_key
FROM (SELECT DISTINCT * FROM agent_log_lines)
