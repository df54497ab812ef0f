select payment_type_label, count(*) as trip_count, 100 * count(*) / (select count(*) from fact) as trip_share_pct,
    sum(total_amount_usd)::decimal(18, 2) as total_revenue_usd,
    row_number() over (order by count(*) desc, payment_type_label) as sort_position
from fact
group by payment_type_label
