with centred as (
    select *, round(fare_amount_usd * 100) as cents, median(cents) over route as middle
    from plausible
    where pickup_location_id is not null and dropoff_location_id is not null
    window route as (partition by pickup_location_id, dropoff_location_id)
),
spread as (
    select *, count(*) over route as route_records, median(abs(cents - middle)) over route as deviation
    from centred
    window route as (partition by pickup_location_id, dropoff_location_id)
)
select vendor_id, pickup_datetime, dropoff_datetime, pickup_location_id, dropoff_location_id,
    (cents / 100)::decimal(10, 2) as fare_amount_usd, route_records, middle / 100 as route_median_usd,
    deviation / 100 as route_deviation_usd
from spread
where route_records >= 10 and abs(cents - middle) > 6 * deviation and abs(cents - middle) > 500
