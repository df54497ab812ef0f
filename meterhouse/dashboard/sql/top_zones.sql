select pickup_location_id, pickup_borough, pickup_zone_name, trip_count, total_revenue_usd, avg_fare_usd
from zone_mart
order by total_revenue_usd desc nulls last, pickup_location_id
limit 15
