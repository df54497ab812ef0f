select *, row_number() over by_file as version_no,
    (total_amount_usd - lag(total_amount_usd) over by_file)::decimal(18, 2) as total_change_usd,
    lead(source_filename) over by_file as replaced_by
from (
    select vendor_id, pickup_datetime, dropoff_datetime, pickup_location_id, dropoff_location_id, source_filename,
        count(*) as record_count, max(total_amount_usd) as total_amount_usd
    from staged
    where origin != 'archive' and columns('^vendor_id$|_datetime$|_location_id$') is not null
    group by all
)
window by_file as (
    partition by vendor_id, pickup_datetime, dropoff_datetime, pickup_location_id, dropoff_location_id
    order by source_filename
)
