with incoming as (
    select location_id, [borough, zone_name, service_zone] as labels from parsed_zone_lines where status = 'ok'
),
merged as (
    select * from incoming
    union all
    select locationid, [borough, zone_name, service_zone]
    from taxi_zones
    where locationid not in (select location_id from incoming)
)
select vendor_id, pickup_datetime, dropoff_datetime, pickup_location_id, dropoff_location_id,
    origin.labels[1] as pickup_borough, origin.labels[2] as pickup_zone_name, origin.labels[3] as pickup_service_zone,
    target.labels[1] as dropoff_borough, target.labels[2] as dropoff_zone_name,
    target.labels[3] as dropoff_service_zone,
    coalesce('Airports' in (origin.labels[3], target.labels[3]), false) as is_airport_trip,
    [origin.labels[1], origin.labels[2], origin.labels[3], target.labels[1], target.labels[2], target.labels[3]]
        is distinct from [
            fact.pickup_borough, fact.pickup_zone_name, fact.pickup_service_zone,
            fact.dropoff_borough, fact.dropoff_zone_name, fact.dropoff_service_zone
        ] as was_relabelled
from fact
left join merged origin on origin.location_id = pickup_location_id
left join merged target on target.location_id = dropoff_location_id
