select mart_name, row_count, coalesce(trips, 0)::bigint as trip_count
from (
    select 'trips_by_time', count(*), sum(trip_count) from hourly_mart
    union all select 'revenue_by_pickup_zone', count(*), sum(trip_count) from zone_mart
    union all select 'payment_type_behavior', count(*), sum(trip_count) from payment_mart
    union all select 'tip_rate_by_time', count(*), sum(trip_count) from tip_mart
) sizes (mart_name, row_count, trips)
