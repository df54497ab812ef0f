-- Relations shared by the DuckDB statements that the tests compare the queries with.
-- `origin` tells the regular, late and archive tables apart. `scope` is the input of a deduplication: one of those
-- tables, the regular and late ones together ('landed'), or these without the faulty resend ('retracted').
with raw_records as (
    select 'regular' as origin, * from trip_records
    union all by name
    select 'late' as origin, * from late_trip_records
    union all by name
    select 'archive' as origin, * replace (
        if(isnan(passenger_count), null, round_even(passenger_count, 0))::bigint as passenger_count,
        if(isnan(ratecodeid), null, round_even(ratecodeid, 0))::bigint as ratecodeid
    )
    from archive_trip_records
),

landed_raw as (
    select * from raw_records where origin != 'archive'
),

renamed as (
    select origin, vendorid as vendor_id, tpep_pickup_datetime as pickup_datetime,
        tpep_dropoff_datetime as dropoff_datetime, passenger_count, trip_distance as trip_distance_miles,
        ratecodeid as rate_code_id, store_and_fwd_flag, pulocationid as pickup_location_id,
        dolocationid as dropoff_location_id, payment_type, fare_amount as fare_amount_usd, extra as extra_usd,
        mta_tax as mta_tax_usd, tip_amount as tip_amount_usd, tolls_amount as tolls_amount_usd,
        improvement_surcharge as improvement_surcharge_usd, total_amount as total_amount_usd,
        congestion_surcharge as congestion_surcharge_usd, airport_fee as airport_fee_usd,
        cbd_congestion_fee as cbd_congestion_fee_usd, filename as source_filename
    from raw_records
),

staged as (
    select columns(lambda name: not regexp_matches(name, '_(usd|miles)$')),
        if(isnan(columns('_(usd|miles)$')), null, round(columns('_(usd|miles)$') * 100) / 100)::decimal(10, 2)
    from renamed
),

judged as (
    select *,
        coalesce(pickup_datetime >= '2026-01-01' and pickup_datetime < dropoff_datetime
            and dropoff_datetime < '2026-04-01' and trip_distance_miles >= 0 and fare_amount_usd >= -10,
            false) as is_accepted,
        trip_distance_miles > 100 or fare_amount_usd not between 0 and 1000
            or coalesce(passenger_count, 0) not between 0 and 8 as is_suspect_row
    from staged
),

cleansed as (
    select * exclude (is_accepted)
    from judged
    where if(origin = 'archive',
        pickup_datetime >= '2025-01-01' and pickup_datetime < dropoff_datetime and dropoff_datetime < '2025-02-01'
            and trip_distance_miles >= 0 and fare_amount_usd >= -10,
        is_accepted)
),

winners as (
    select * exclude (origin)
    from (
        select origin as scope, * from cleansed
        union all
        select 'landed', * from cleansed where origin != 'archive'
        union all
        select 'retracted', * from cleansed
        where origin != 'archive' and source_filename != 'landing/trips_2026-04-21_resend.parquet'
    )
    qualify row_number() over (
        partition by scope, vendor_id, pickup_datetime, dropoff_datetime, pickup_location_id, dropoff_location_id
        order by source_filename desc, is_suspect_row, total_amount_usd desc nulls last, passenger_count,
            trip_distance_miles, rate_code_id, store_and_fwd_flag, payment_type, fare_amount_usd, extra_usd,
            mta_tax_usd, tip_amount_usd, tolls_amount_usd, improvement_surcharge_usd, congestion_surcharge_usd,
            airport_fee_usd, cbd_congestion_fee_usd
    ) = 1
),

trusted as (
    select * exclude (is_suspect_row) from winners where not is_suspect_row
),

deduped as (
    select
        concat_ws('_', epoch_us(pickup_datetime), epoch_us(dropoff_datetime) - epoch_us(pickup_datetime),
            coalesce(pickup_location_id::text, 'null'), coalesce(dropoff_location_id::text, 'null'),
            coalesce(vendor_id::text, 'null')
        ) as trip_surrogate_id,
        * exclude (scope)
    from winners
    where scope = 'regular'
),

enriched as (
    select deduped.*, rate_code_label, payment_type_label,
        origin.borough as pickup_borough, origin.zone_name as pickup_zone_name,
        origin.service_zone as pickup_service_zone,
        target.borough as dropoff_borough, target.zone_name as dropoff_zone_name,
        target.service_zone as dropoff_service_zone,
        date_diff('minute', pickup_datetime, dropoff_datetime) as trip_duration_minutes,
        round(trip_distance_miles::double / (nullif(trip_duration_minutes, 0) / 60) * 100) / 100 as average_speed_mph,
        round(tip_amount_usd::double / if(fare_amount_usd > 0, fare_amount_usd::double, null) * 100 * 100) / 100
            as tip_pct_of_fare,
        coalesce('Airports' in (origin.service_zone, target.service_zone), false) as is_airport_trip,
        coalesce(payment_type between 2 and 6, false) as is_cash_tip_unobservable
    from deduped
    left join rate_codes using (rate_code_id)
    left join payment_types on payment_type_code = payment_type
    left join taxi_zones origin on origin.locationid = pickup_location_id
    left join taxi_zones target on target.locationid = dropoff_location_id
),

fact as (
    select * exclude (source_filename, is_suspect_row) from enriched where not is_suspect_row
),

-- A mean is taken in whole hundredths, whose quotient is exact where it is a half.
hourly_mart as (
    select pickup_datetime::date as pickup_date, hour(pickup_datetime) as pickup_hour,
        week(pickup_datetime) as iso_week, dayname(pickup_datetime) as day_of_week,
        isodow(pickup_datetime) > 5 as is_weekend, count(*) as trip_count,
        sum(fare_amount_usd)::decimal(18, 2) as total_fare_usd,
        sum(total_amount_usd)::decimal(18, 2) as total_revenue_usd,
        (round(sum(trip_distance_miles * 100) / count(*)) / 100)::decimal(10, 2) as avg_trip_distance_miles,
        (round(sum(trip_duration_minutes * 100) / count(*)) / 100)::decimal(10, 2) as avg_trip_duration_minutes
    from fact
    group by all
),

zone_mart as (
    select pickup_location_id, pickup_borough, pickup_zone_name, pickup_service_zone, count(*) as trip_count,
        sum(total_amount_usd)::decimal(18, 2) as total_revenue_usd,
        sum(fare_amount_usd)::decimal(18, 2) as total_fare_usd,
        (round(sum(fare_amount_usd * 100) / count(*)) / 100)::decimal(10, 2) as avg_fare_usd,
        sum(tip_amount_usd)::decimal(18, 2) as total_tips_usd,
        (round(sum(total_amount_usd * 100) / count(total_amount_usd)) / 100)::decimal(10, 2) as avg_total_amount_usd
    from fact
    group by all
),

payment_mart as (
    select payment_type, payment_type_label, count(*) as trip_count,
        sum(total_amount_usd)::decimal(18, 2) as total_revenue_usd,
        (round(sum(fare_amount_usd * 100) / count(*)) / 100)::decimal(10, 2) as avg_fare_usd,
        (round(sum(tip_amount_usd * 100) / count(tip_amount_usd)) / 100)::decimal(10, 2) as avg_tip_usd,
        (round(sum(round(tip_pct_of_fare * 100)) / count(tip_pct_of_fare)) / 100)::decimal(10, 2) as avg_tip_pct,
        (round(sum(trip_distance_miles * 100) / count(*)) / 100)::decimal(10, 2) as avg_trip_distance_miles,
        (round(sum(trip_duration_minutes * 100) / count(*)) / 100)::decimal(10, 2) as avg_trip_duration_minutes,
        count(*) filter (is_airport_trip) as airport_trip_count
    from fact
    group by all
),

tip_mart as (
    select dayname(pickup_datetime) as day_of_week, dayofweek(pickup_datetime) as day_of_week_num,
        hour(pickup_datetime) as hour_of_day, count(*) as trip_count,
        (round(sum(round(tip_pct_of_fare * 100)) / count(tip_pct_of_fare)) / 100)::decimal(10, 2) as avg_tip_pct,
        (round(sum(tip_amount_usd * 100) / count(tip_amount_usd)) / 100)::decimal(10, 2) as avg_tip_usd,
        (round(sum(fare_amount_usd * 100) / count(*)) / 100)::decimal(10, 2) as avg_fare_usd,
        count(*) filter (payment_type = 1) as cc_trip_count,
        (round(sum(round(tip_pct_of_fare * 100)) filter (payment_type = 1)
            / count(tip_pct_of_fare) filter (payment_type = 1)) / 100)::decimal(10, 2) as cc_avg_tip_pct
    from fact
    where not is_cash_tip_unobservable
    group by all
),

timed as (
    select * exclude (origin)
    from renamed
    where origin = 'regular' and pickup_datetime >= '2026-01-01' and pickup_datetime < dropoff_datetime
        and dropoff_datetime < '2026-04-01'
),

rides as (
    select distinct vendor_id, pickup_datetime, dropoff_datetime, pickup_location_id, dropoff_location_id from timed
),

plausible as (
    select *, date_diff('microsecond', pickup_datetime, dropoff_datetime) / 1000000 as seconds
    from timed
    where trip_distance_miles > 0 and trip_distance_miles <= 100 and fare_amount_usd > 0 and fare_amount_usd <= 1000
),

zone_line_fields as (
    select line_no, '("(?:[^"]|"")*"|[^",]*)' as field,
        regexp_full_match(line_text, concat_ws(',', field, field, field, field)) as is_well_formed,
        [
            nullif(replace(regexp_replace(text, '^"|"$', '', 'g'), '""', '"'), '')
            for text in regexp_extract_all(line_text || ',', field || ',', 1)
        ] as texts,
        if(is_well_formed and regexp_full_match(texts[1], '[0-9]{1,18}'), texts, null) as fields
    from zone_csv_lines
    where line_no > (select min(line_no) from zone_csv_lines) and line_text != ''
),

parsed_zone_lines as (
    select line_no, fields[1]::bigint as location_id, fields[2] as borough, fields[3] as zone_name,
        fields[4] as service_zone,
        case
            when not is_well_formed then 'malformed'
            when fields is null then 'bad_id'
            when line_no < max(line_no) over (partition by fields[1]::bigint) then 'superseded'
            else 'ok'
        end as status
    from zone_line_fields
)

