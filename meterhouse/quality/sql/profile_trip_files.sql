with records as (
    select * from trip_records
    union all by name select * from late_trip_records
    union all by name select * from archive_trip_records
),
measures as (
    select filename, column_name, (round(nullif(sent, 'nan'::double) * 100) / 100)::decimal(18, 2) as measure
    from records
    unpivot include nulls (sent for column_name in (
        passenger_count, trip_distance, fare_amount, extra, mta_tax, tip_amount, tolls_amount,
        improvement_surcharge, total_amount, congestion_surcharge, airport_fee, cbd_congestion_fee
    ))
)
select filename as source_filename, column_name, count(*) as row_count, count(*) - count(measure) as null_count,
    count(*) filter (measure = 0) as zero_count, count(*) filter (measure < 0) as negative_count,
    count(distinct measure) as distinct_count, min(measure) as min_value, max(measure) as max_value,
    sum(measure)::decimal(18, 2) as sum_value
from measures
group by all
