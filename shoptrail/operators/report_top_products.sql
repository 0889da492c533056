-- The ten most viewed products of 2017-11-28, best first.
SELECT product_id, count(*)::BIGINT AS pv
FROM landed_events
WHERE dt = '2017-11-28' AND product_id IS NOT NULL AND behavior = 'pv'
GROUP BY product_id ORDER BY pv DESC, product_id ASC LIMIT 10
