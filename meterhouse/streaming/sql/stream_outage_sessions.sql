with marked as (
    select vendor_id, pickup_location_id, pickup_datetime,
        pickup_datetime > lag(pickup_datetime) over in_order + interval 30 minutes as follows_pause
    from timed
    where store_and_fwd_flag = 'Y' and vendor_id is not null and pickup_location_id is not null
    window in_order as (partition by vendor_id, pickup_location_id order by pickup_datetime)
),
numbered as (
    select *, count(*) filter (follows_pause) over in_order as pauses
    from marked
    window in_order as (partition by vendor_id, pickup_location_id order by pickup_datetime)
)
select vendor_id, pickup_location_id, min(pickup_datetime) as first_pickup, max(pickup_datetime) as last_pickup,
    count(*) as record_count
from numbered
group by vendor_id, pickup_location_id, pauses
