select day::date as date_day, year(day) as year, month(day) as month, dayofmonth(day) as day_of_month,
    dayofweek(day) as day_of_week_num, dayname(day) as day_of_week_name, week(day) as iso_week,
    isodow(day) > 5 as is_weekend, count(pickup_datetime) as trip_count,
    24 - count(distinct hour(pickup_datetime)) as empty_hours
from range(date '2026-01-01', date '2026-04-01', interval 1 day) calendar (day)
left join fact on pickup_datetime::date = day::date
group by day
