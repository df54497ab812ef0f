with routes as (
    select pickup_location_id, dropoff_location_id, pickup_zone_name, dropoff_zone_name, count(*) as trip_count,
        sum(total_amount_usd)::decimal(18, 2) as total_revenue_usd
    from fact
    where pickup_location_id is not null and dropoff_location_id is not null
    group by all
)
select there.*, coalesce(back.trip_count, 0) as return_trip_count,
    there.trip_count / sum(there.trip_count) over (partition by there.pickup_location_id) as origin_share,
    row_number() over (partition by there.pickup_location_id order by there.trip_count desc, there.dropoff_location_id)
        as destination_rank
from routes there
left join routes back
    on back.pickup_location_id = there.dropoff_location_id and back.dropoff_location_id = there.pickup_location_id
