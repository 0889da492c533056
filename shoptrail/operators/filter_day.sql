-- Landed events under day folder 2017-11-28.
SELECT * FROM landed_events WHERE dt = '2017-11-28'
