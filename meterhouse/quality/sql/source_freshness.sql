select vendor_id, count(*) as row_count, count(*) filter (dropoff_datetime > '2026-06-01') as future_rows,
    max(dropoff_datetime) filter (dropoff_datetime <= '2026-06-01') as latest_dropoff,
    date '2026-06-01' - latest_dropoff::date as age_days, coalesce(age_days > 60, true) as is_stale
from renamed
where origin != 'archive'
group by vendor_id
