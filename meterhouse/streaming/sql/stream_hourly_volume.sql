select date_trunc('hour', pickup_datetime) as hour_start, borough as pickup_borough, count(*) as trip_count,
    sum(date_diff('minute', pickup_datetime, dropoff_datetime))::bigint as total_minutes
from rides
left join taxi_zones on locationid = pickup_location_id
group by all
