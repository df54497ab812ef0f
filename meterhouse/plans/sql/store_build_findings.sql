with trips as (
    select * from trusted where scope = 'landed'
),
raw_tests as (
    select *, unnest([
        ('not_null', 'vendorid', vendor_id is null),
        ('not_null', 'tpep_pickup_datetime', pickup_datetime is null),
        ('not_null', 'tpep_dropoff_datetime', dropoff_datetime is null),
        ('not_null', 'pulocationid', pickup_location_id is null),
        ('not_null', 'dolocationid', dropoff_location_id is null),
        ('accepted_values', 'vendorid', vendor_id not in (1, 2, 6, 7)),
        ('accepted_values', 'ratecodeid', rate_code_id not in (1, 2, 3, 4, 5, 6, 99)),
        ('accepted_values', 'payment_type', payment_type not between 0 and 6),
        ('accepted_values', 'store_and_fwd_flag', store_and_fwd_flag not in ('Y', 'N')),
        ('in_range', 'tpep_pickup_datetime', pickup_datetime not between '2026-01-01' and '2026-04-01'),
        ('in_range', 'tpep_dropoff_datetime', dropoff_datetime not between '2026-01-01' and '2026-04-01')
    ]) as test
    from renamed
    where origin != 'archive'
),
offenders as (
    select test[1] as check_name, test[2] as column_name, * exclude (test) from raw_tests where test[3]
    union all by name
    select 'key_collisions' as check_name, * from cleansed
    where origin != 'archive'
    qualify count(*) over (
        partition by vendor_id, pickup_datetime, dropoff_datetime, pickup_location_id, dropoff_location_id
    ) > 1
    union all by name
    select 'negative_revenue' as check_name, * from trips where total_amount_usd < 0 and payment_type not in (3, 4, 6)
    union all by name
    select 'fact_zone_known' as check_name, * from trips
    where pickup_location_id is not null and pickup_location_id not in (select locationid from taxi_zones)
)
select check_name, column_name,
    if(check_name in ('in_range', 'key_collisions', 'negative_revenue'), 'warn', 'error') as severity,
    concat_ws('_', coalesce(epoch_us(pickup_datetime)::text, 'null'),
        coalesce((epoch_us(dropoff_datetime) - coalesce(epoch_us(pickup_datetime), 0))::text, 'null'),
        coalesce(pickup_location_id::text, 'null'), coalesce(dropoff_location_id::text, 'null'),
        coalesce(vendor_id::text, 'null')
    ) as trip_surrogate_id,
    vendor_id, pickup_datetime, dropoff_datetime, pickup_location_id, dropoff_location_id,
    count(*) as record_count, max(source_filename) as source_filename
from offenders
group by all
