select borough_filter, sort_metric,
    row_number() over (
        partition by borough_filter, sort_metric
        order by case sort_metric when 'revenue' then total_revenue_usd when 'trips' then trip_count
            else avg_fare_usd end desc nulls last, pickup_location_id
    ) as zone_rank,
    pickup_location_id, pickup_borough, pickup_zone_name, trip_count, total_revenue_usd, avg_fare_usd
from (
    select null as borough_filter, * from zone_mart
    union all
    select pickup_borough, * from zone_mart where pickup_borough is not null
), (values ('revenue'), ('trips'), ('avg_fare')) metrics (sort_metric)
qualify zone_rank <= 15
