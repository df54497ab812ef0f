with trips as (
    select if(scope = 'regular', 'regular_files', 'late_files') as loaded, *
    from trusted
    where scope in ('regular', 'landed')
),
memberships as (
    select loaded, 'trips_by_time' as mart_name, date_trunc('hour', pickup_datetime)::text as label, total_amount_usd
    from trips
    union all
    select loaded, 'revenue_by_pickup_zone', pickup_location_id::text, total_amount_usd from trips
    union all
    select loaded, 'payment_type_behavior', payment_type::text, total_amount_usd from trips
    union all
    select loaded, 'tip_rate_by_time', strftime(pickup_datetime, '%w %H'), null from trips
    where coalesce(payment_type, 0) not between 2 and 6
),
sizes as (
    select loaded, mart_name, count(distinct coalesce(label, 'null')) as row_count, count(*) as trip_count,
        sum(total_amount_usd)::decimal(18, 2) as total_revenue_usd
    from memberships
    group by all
)
select loaded, mart_name, coalesce(row_count, 0) as row_count, coalesce(trip_count, 0) as trip_count, total_revenue_usd
from (
    select loaded,
        unnest(['trips_by_time', 'revenue_by_pickup_zone', 'payment_type_behavior', 'tip_rate_by_time']) as mart_name
    from (values ('regular_files'), ('late_files')) states (loaded)
)
left join sizes using (loaded, mart_name)
