with first_loads as (
    select filename as source_filename, min(list_position(['regular', 'late', 'archive'], origin)) as load_run
    from raw_records
    group by all
),
in_force as (
    select cleansed.*,
        unnest(range(load_run, if(source_filename = 'landing/trips_2026-04-21_resend.parquet', 4, 5))) as run_no
    from cleansed
    join first_loads using (source_filename)
    where origin = ['regular', 'late', 'archive'][load_run]
),
trips as (
    select *,
        round(tip_amount_usd::double / if(fare_amount_usd > 0, fare_amount_usd::double, null) * 100 * 100) as tip_rate
    from in_force
    qualify not is_suspect_row and row_number() over (
        partition by run_no, vendor_id, pickup_datetime, dropoff_datetime, pickup_location_id, dropoff_location_id
        order by source_filename desc, is_suspect_row, total_amount_usd desc nulls last, passenger_count,
            trip_distance_miles, rate_code_id, store_and_fwd_flag, payment_type, fare_amount_usd, extra_usd,
            mta_tax_usd, tip_amount_usd
    ) = 1
),
memberships (run_no, relation_name, row_label, total, fare, tip_rate) as (
    select run_no, 'trip_fact', pickup_datetime::date::text, total_amount_usd, null, null from trips
    union all
    select run_no, 'trips_by_time', strftime(pickup_datetime, '%Y-%m-%d %H'), total_amount_usd, null, null from trips
    union all
    select run_no, 'revenue_by_pickup_zone', pickup_location_id::text, total_amount_usd, fare_amount_usd, null
    from trips
    union all
    select run_no, 'payment_type_behavior', payment_type::text, total_amount_usd, fare_amount_usd, tip_rate from trips
    union all
    select run_no, 'tip_rate_by_time', strftime(pickup_datetime, '%w %H'), null, fare_amount_usd, tip_rate from trips
    where coalesce(payment_type, 0) not between 2 and 6
)
select run_no, relation_name, row_label, count(*) as trip_count, sum(total)::decimal(18, 2) as total_revenue_usd,
    (round(sum(fare * 100) / count(fare)) / 100)::decimal(10, 2) as avg_fare_usd,
    (round(sum(tip_rate) / count(tip_rate)) / 100)::decimal(10, 2) as avg_tip_pct
from memberships
group by all
