with days as (
    select day::date as date_day, count(pickup_datetime) as trip_count,
        coalesce(sum(total_amount_usd), 0)::decimal(18, 2) as total_revenue_usd
    from range(date '2026-01-01', date '2026-04-01', interval 1 day) calendar (day)
    left join fact on pickup_datetime::date = day::date
    group by all
)
select *,
    (select avg(trip_count) from days where date_day between today.date_day - 6 and today.date_day having count(*) = 7)
        as trips_7_day_mean,
    trip_count - (select trip_count from days where date_day = today.date_day - 7) as trips_week_change,
    (
        select sum(total_revenue_usd) from days
        where date_day between date_trunc('month', today.date_day) and today.date_day
    )::decimal(18, 2) as month_to_date_revenue_usd
from days today
