with trips as (
    select *, pickup_location_id not in (select locationid from taxi_zones) as is_unknown_zone,
        payment_type not in (select payment_type_code from payment_types) as is_unknown_payment
    from trusted
    where scope = 'landed'
),
counted as (
    select
        (
            select count(*) from (
                select 1 from cleansed
                where origin != 'archive'
                group by vendor_id, pickup_datetime, dropoff_datetime, pickup_location_id, dropoff_location_id
                having count(*) > 1
            )
        ) as key_collisions,
        count(*) filter (total_amount_usd < 0 and payment_type not in (3, 4, 6)) as negative_revenue,
        (100 * count(*) filter (payment_type = 1 and tip_amount_usd = 0)
            > 15 * count(*) filter (payment_type = 1))::bigint as zero_tip_rate,
        count(*) - count(distinct (
            vendor_id, pickup_datetime, dropoff_datetime, pickup_location_id, dropoff_location_id
        )) as trip_key_unique,
        count(*) filter (pickup_datetime >= dropoff_datetime) as pickup_before_dropoff,
        count(pickup_location_id) filter (is_unknown_zone) as fact_zone_known,
        count(distinct pickup_location_id) filter (is_unknown_zone) as mart_zone_known,
        count(distinct payment_type) filter (is_unknown_payment) as mart_payment_known,
        least(count(*) - count(pickup_location_id), 1) as mart_zone_not_null,
        least(count(*) - count(payment_type), 1) as mart_payment_not_null
    from trips
)
select name as check_name, value as violations,
    case
        when value = 0 then 'pass'
        when name in ('key_collisions', 'negative_revenue', 'zero_tip_rate') then 'warn'
        else 'error'
    end as status
from (unpivot counted on columns(*))
