with days as (
    select vendor_id, pickup_datetime::date as pickup_date, count(*) as record_count,
        count(*) - count(distinct (pickup_datetime, dropoff_datetime, pickup_location_id, dropoff_location_id))
            as surplus_records
    from cleansed
    where origin != 'archive'
    group by all
)
select *, surplus_records / record_count as surplus_share,
    sum(surplus_records) over vendor / sum(record_count) over vendor as usual_share,
    surplus_records >= 5 and surplus_share > 2 * usual_share as is_spike
from days
window vendor as (partition by vendor_id)
