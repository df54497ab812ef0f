with busy as (
    select distinct vendor_id, date_trunc('hour', pickup_datetime) as hour_start
    from renamed
    where origin != 'archive' and vendor_id is not null and pickup_datetime >= '2026-01-01'
        and pickup_datetime < dropoff_datetime and dropoff_datetime < '2026-04-01'
),
silent as (
    select vendor_id, unnest(range(timestamp '2026-01-01', timestamp '2026-04-01', interval 1 hour)) as hour_start
    from (select distinct vendor_id from busy)
    except
    select * from busy
),
stretches as (
    select *, hour_start - to_hours(row_number() over (partition by vendor_id order by hour_start)) as stretch
    from silent
)
select vendor_id, min(hour_start) as silent_from, max(hour_start) + interval 1 hour as silent_until,
    count(*) as silent_hours
from stretches
group by vendor_id, stretch
having silent_hours >= 3
