select pickup_location_id, dropoff_location_id, hour(pickup_datetime) as hour_of_day, count(*) as approx_count,
    sum(count(*)) over ()::bigint as total_records
from timed
where pickup_location_id is not null and dropoff_location_id is not null
group by pickup_location_id, dropoff_location_id, hour_of_day
qualify 2000 * approx_count >= total_records
