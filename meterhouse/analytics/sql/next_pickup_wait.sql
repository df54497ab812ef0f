with complete as (
    select * from rides where columns(*) is not null
),
waits as (
    select ended.dropoff_location_id as location_id, hour(ended.dropoff_datetime) as hour_of_day,
        date_diff('microsecond', ended.dropoff_datetime, started.pickup_datetime) / 1000000 as seconds
    from complete ended
    asof left join complete started
        on started.vendor_id = ended.vendor_id and started.pickup_location_id = ended.dropoff_location_id
        and started.pickup_datetime > ended.dropoff_datetime
)
select location_id, hour_of_day, count(*) as dropoff_count, count(*) filter (seconds <= 3600) as matched_count,
    avg(seconds) filter (seconds <= 3600) as mean_wait_seconds,
    max(seconds) filter (seconds <= 3600) as max_wait_seconds
from waits
group by all
