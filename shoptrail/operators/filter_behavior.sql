-- Landed events whose behaviour is exactly 'pv'.
SELECT * FROM landed_events WHERE behavior = 'pv'
