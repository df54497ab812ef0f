select *, least(charge_count, reversal_count) as matched_count,
    (amount_usd * (charge_count - reversal_count))::decimal(18, 2) as net_amount_usd
from (
    select vendor_id, pickup_datetime, dropoff_datetime, pickup_location_id, dropoff_location_id,
        abs(total_amount_usd) as amount_usd, count(*) filter (total_amount_usd > 0) as charge_count,
        count(*) filter (total_amount_usd < 0) as reversal_count
    from staged
    where origin = 'regular'
    group by all
)
where reversal_count > 0
