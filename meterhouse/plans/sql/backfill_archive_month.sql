select isoyear(pickup_datetime) as iso_year, week(pickup_datetime) as iso_week, count(*) as trip_count,
    sum(total_amount_usd)::decimal(18, 2) as total_revenue_usd,
    sum(cbd_congestion_fee_usd)::decimal(18, 2) as total_cbd_fee_usd
from trusted
where scope in ('regular', 'archive')
group by all
