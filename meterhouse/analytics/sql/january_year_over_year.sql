with january as (
    select distinct origin, vendor_id, pickup_datetime, dropoff_datetime, pickup_location_id, dropoff_location_id,
        date_diff('minute', pickup_datetime, dropoff_datetime) as minutes
    from renamed
    where pickup_datetime < dropoff_datetime and pickup_location_id is not null
        and origin || strftime(pickup_datetime, ' %Y-%m') in ('regular 2026-01', 'archive 2025-01')
)
select pickup_location_id, zone_name as pickup_zone_name,
    count(*) filter (origin = 'archive') as prior_trips, count(*) filter (origin = 'regular') as current_trips,
    100 * (current_trips - prior_trips) / nullif(prior_trips, 0) as growth_pct,
    avg(minutes) filter (origin = 'archive') as prior_mean_minutes,
    avg(minutes) filter (origin = 'regular') as current_mean_minutes
from january
left join taxi_zones on locationid = pickup_location_id
group by pickup_location_id, zone_name
