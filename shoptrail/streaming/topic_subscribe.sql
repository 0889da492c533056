-- Every topic record once, as text with its arrival time.
SELECT topic_partition, record_offset, line AS value, arrival_ts FROM topic_records
