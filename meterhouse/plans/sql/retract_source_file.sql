select pickup_datetime::date as pickup_date, count(*) filter (was_there) as trips_before,
    count(*) filter (is_there) as trips_after, count(*) filter (not is_there) as removed_trips,
    count(*) filter (not was_there) as restored_trips,
    coalesce(sum(old_total), 0)::decimal(18, 2) as revenue_before_usd,
    coalesce(sum(new_total), 0)::decimal(18, 2) as revenue_after_usd
from (
    select vendor_id, pickup_datetime, dropoff_datetime, pickup_location_id, dropoff_location_id,
        bool_or(scope = 'landed') as was_there, max(total_amount_usd) filter (scope = 'landed') as old_total,
        bool_or(scope = 'retracted') as is_there, max(total_amount_usd) filter (scope = 'retracted') as new_total
    from trusted
    where scope in ('landed', 'retracted')
    group by all
)
group by all
