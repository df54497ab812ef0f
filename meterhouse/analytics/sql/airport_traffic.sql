select airport_location_id, airport_name, direction, hour(passed_at) as hour_of_day, count(*) as trip_count,
    sum(total_amount_usd)::decimal(18, 2) as total_revenue_usd,
    sum(airport_fee_usd)::decimal(18, 2) as total_airport_fee_usd
from (
    select 'from' as direction, pickup_location_id as airport_location_id, pickup_zone_name as airport_name,
        pickup_datetime as passed_at, *
    from fact
    where pickup_service_zone = 'Airports'
    union all
    select 'to', dropoff_location_id, dropoff_zone_name, dropoff_datetime, *
    from fact
    where dropoff_service_zone = 'Airports'
)
group by all
