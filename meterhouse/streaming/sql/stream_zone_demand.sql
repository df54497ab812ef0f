select pickup_location_id, window_start, window_start + interval 1 hour as window_end,
    count(*) as record_count, count(*) filter (store_and_fwd_flag = 'Y') as held_count
from (
    select *, time_bucket(interval 15 minutes, pickup_datetime) - to_minutes(unnest([0, 15, 30, 45])) as window_start
    from timed
    where pickup_location_id is not null
)
group by all
