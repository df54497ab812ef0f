select date_trunc('month', pickup_datetime)::date as pickup_month, count(*) as trip_count,
    sum(total_amount_usd)::decimal(18, 2) as total_revenue_usd
from fact
group by all
