with records as (
    select pickup_datetime::date as date_day, total_amount_usd, is_accepted,
        not is_suspect_row and row_number() over (
            partition by vendor_id, pickup_datetime, dropoff_datetime, pickup_location_id, dropoff_location_id
            order by source_filename desc, is_suspect_row, total_amount_usd desc nulls last
        ) = 1 as is_trip
    from judged
    where origin != 'archive' and pickup_datetime >= '2026-01-01' and pickup_datetime < dropoff_datetime
        and dropoff_datetime < '2026-05-01' and trip_distance_miles >= 0 and fare_amount_usd >= -10
)
select date_day, count(*) filter (not is_accepted) as readmitted_records,
    count(*) filter (is_trip and is_accepted) as trips_before, count(*) filter (is_trip) as trips_after,
    coalesce(sum(total_amount_usd) filter (is_trip and is_accepted), 0)::decimal(18, 2) as revenue_before_usd,
    coalesce(sum(total_amount_usd) filter (is_trip), 0)::decimal(18, 2) as revenue_after_usd
from (select range::date as date_day from range(date '2026-01-01', date '2026-05-01', interval 1 day))
left join records using (date_day)
group by all
