select location_id, hour_start, count(*) filter (departs) as departures, count(*) filter (not departs) as arrivals,
    arrivals - departures as net_flow,
    sum(net_flow) over (partition by location_id, hour_start::date order by hour_start)::bigint as running_net_flow
from (
    select unnest([pickup_location_id, dropoff_location_id]) as location_id,
        date_trunc('hour', unnest([pickup_datetime, dropoff_datetime])) as hour_start, unnest([true, false]) as departs
    from rides
    where pickup_location_id is not null and dropoff_location_id is not null
)
group by location_id, hour_start
