with breaches as (
    select vendor_id, total_amount_usd, [
        reason for reason in [
            if(trip_distance_miles > 100, 'trip_distance_miles_too_high', null),
            if(fare_amount_usd < 0, 'fare_amount_usd_too_low', null),
            if(fare_amount_usd > 1000, 'fare_amount_usd_too_high', null),
            if(passenger_count < 0, 'passenger_count_too_low', null),
            if(passenger_count > 8, 'passenger_count_too_high', null)
        ] if reason is not null
    ] as reasons
    from deduped
)
select vendor_id, reason, count(*) as trip_count, count(*) filter (len(reasons) = 1) as sole_reason_trips,
    coalesce(sum(total_amount_usd), 0)::decimal(18, 2) as withheld_revenue_usd
from (select *, unnest(reasons) as reason from breaches)
group by all
