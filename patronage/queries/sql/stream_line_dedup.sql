SELECT DISTINCT *, (sent_at::DATE - order_date)::INTEGER AS days_late FROM line_feed
