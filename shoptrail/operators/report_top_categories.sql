-- The ten most viewed categories of 2017-11-28, best first.
SELECT category_id, count(*)::BIGINT AS pv
FROM landed_events
WHERE dt = '2017-11-28' AND category_id IS NOT NULL AND behavior = 'pv'
GROUP BY category_id ORDER BY pv DESC, category_id ASC LIMIT 10
