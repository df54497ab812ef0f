select borough as pickup_borough, isodow(pickup_datetime) > 5 as is_weekend, hour(pickup_datetime) as hour_of_day,
    count(*) as record_count, quantile_cont(mph, 0.1) as p10_mph, quantile_cont(mph, 0.5) as median_mph,
    quantile_cont(mph, 0.9) as p90_mph, sum(trip_distance_miles) / sum(seconds / 3600) as overall_mph
from (select *, trip_distance_miles / (seconds / 3600) as mph from plausible where seconds >= 60)
left join taxi_zones on locationid = pickup_location_id
group by all
