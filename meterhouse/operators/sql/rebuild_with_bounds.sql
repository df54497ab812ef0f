with settings (setting_name, distances, fares, passengers) as (
    values ('default', [0, 100], [0, 1000], [0, 8]),
        ('tight', [0.1, 50], [3, 250], [1, 6]),
        ('wide', [0, 500], [-10, 5000], [0, 9])
),
kept as (
    select setting_name, total_amount_usd,
        trip_distance_miles between distances[1] and distances[2] and fare_amount_usd between fares[1] and fares[2]
            and coalesce(passenger_count between passengers[1] and passengers[2], true) as is_clean
    from cleansed, settings
    where origin = 'regular'
    qualify row_number() over (
        partition by setting_name, vendor_id, pickup_datetime, dropoff_datetime, pickup_location_id, dropoff_location_id
        order by source_filename desc, is_clean desc, total_amount_usd desc nulls last
    ) = 1
)
select setting_name, count(*) filter (is_clean) as trip_count, count(*) filter (not is_clean) as suspect_count,
    (sum(total_amount_usd) filter (is_clean))::decimal(18, 2) as total_revenue_usd
from settings
left join kept using (setting_name)
group by all
