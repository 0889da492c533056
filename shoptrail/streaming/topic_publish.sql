-- The records the topic receives: no key, the line's UTF-8 bytes.
SELECT NULL::BLOB AS key, encode(line) AS value FROM behavior_lines
