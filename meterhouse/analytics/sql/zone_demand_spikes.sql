with hours as (
    select zones.pickup_location_id, hour_start, count(pickup_datetime) as trip_count
    from (select distinct pickup_location_id from rides where pickup_location_id is not null) zones
    cross join range(timestamp '2026-01-01', timestamp '2026-04-01', interval 1 hour) calendar (hour_start)
    left join rides
        on rides.pickup_location_id = zones.pickup_location_id and date_trunc('hour', pickup_datetime) = hour_start
    group by all
),
compared as (
    select *, sum(trip_count) over slot - trip_count as others, count(*) over slot - 1 as weeks
    from hours
    window slot as (partition by pickup_location_id, dayofweek(hour_start), hour(hour_start))
)
select pickup_location_id, hour_start, trip_count, others / weeks as baseline,
    (trip_count - baseline) / sqrt(baseline + 1) as score,
    if((trip_count * weeks - others) ** 2 >= 16 * weeks * (others + weeks), 'alert', 'watch') as severity
from compared
where (trip_count * weeks - others) ** 2 >= 4 * weeks * (others + weeks)
