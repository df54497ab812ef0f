with levels as (
    select instant, sum(sum(change)) over (order by instant)::bigint as under_way
    from (
        select pickup_datetime, 1 from rides
        union all select dropoff_datetime, -1 from rides
        union all select *, 0 from range(timestamp '2026-01-01', timestamp '2026-04-01', interval 1 day)
    ) events (instant, change)
    group by instant
),
peaks as (
    select instant::date as date_day, max(under_way) as peak_trips,
        first(instant order by under_way desc, instant) as peak_at
    from levels
    group by all
)
select *, (select count(*) from rides where pickup_datetime < date_day and dropoff_datetime > date_day) as carried_over
from peaks
where peak_trips > 0
