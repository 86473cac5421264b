FROM order_lines
UNION ALL
SELECT * EXCLUDE (message_id, sent_at) FROM (SELECT DISTINCT * FROM line_feed)
