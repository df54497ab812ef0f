select grouping(pickup_date) = 0 as by_date, grouping(pickup_borough) = 0 as by_borough,
    grouping(payment_type) = 0 as by_payment, pickup_date, pickup_borough, payment_type,
    count(*) as trip_count, sum(total_amount_usd)::decimal(18, 2) as total_revenue_usd
from (select *, pickup_datetime::date as pickup_date from fact)
group by cube (pickup_date, pickup_borough, payment_type)
having count(*) > 0
