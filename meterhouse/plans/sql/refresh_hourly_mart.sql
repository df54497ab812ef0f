select *, pickup_date in (select pickup_datetime::date from cleansed where origin = 'late') as was_refreshed
from (
    select pickup_datetime::date as pickup_date, hour(pickup_datetime) as pickup_hour, count(*) as trip_count,
        sum(fare_amount_usd)::decimal(18, 2) as total_fare_usd,
        sum(total_amount_usd)::decimal(18, 2) as total_revenue_usd,
        (round(sum(trip_distance_miles * 100) / count(*)) / 100)::decimal(10, 2) as avg_trip_distance_miles,
        (round(sum(date_diff('minute', pickup_datetime, dropoff_datetime) * 100) / count(*)) / 100)::decimal(10, 2)
            as avg_trip_duration_minutes
    from trusted
    where scope = 'landed'
    group by all
)
