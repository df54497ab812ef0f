select * exclude (payment_type, total_revenue_usd) from payment_mart
