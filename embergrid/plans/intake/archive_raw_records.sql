SELECT sequence_no, arrival_time, partition_key, payload, year, month, day FROM $stream
