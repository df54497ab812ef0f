select coalesce(sum(trip_count), 0)::bigint as total_trips,
    coalesce(sum(total_revenue_usd), 0)::decimal(18, 2) as total_revenue_usd,
    sum(avg_trip_distance_miles * trip_count) / sum(trip_count) as avg_trip_distance_miles,
    sum(avg_trip_duration_minutes * trip_count) / sum(trip_count) as avg_trip_duration_minutes
from hourly_mart
