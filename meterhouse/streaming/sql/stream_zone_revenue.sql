select pickup_location_id, zone_name as pickup_zone_name, count(*) as trip_count,
    coalesce(sum(total_amount_usd), 0)::decimal(18, 2) as total_revenue_usd
from trusted
left join taxi_zones on locationid = pickup_location_id
where scope = 'landed'
group by all
