select unnest(['snapshot', 'warehouse']) as read_from, *
from (
    select 'trips_by_time', row_number() over (order by pickup_date, pickup_hour),
        printf('%s %02d', pickup_date::text, pickup_hour), trip_count
    from hourly_mart
    union all
    select 'revenue_by_pickup_zone', row_number() over (order by total_revenue_usd desc nulls last, pickup_location_id),
        pickup_location_id::text, trip_count
    from zone_mart
    union all
    select 'payment_type_behavior', row_number() over (order by trip_count desc, payment_type),
        payment_type::text, trip_count
    from payment_mart
    union all
    select 'tip_rate_by_time', row_number() over (order by day_of_week_num, hour_of_day),
        printf('%d %02d', day_of_week_num, hour_of_day), trip_count
    from tip_mart
) listings (mart_name, row_position, row_label, trip_count)
