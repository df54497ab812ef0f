with incoming as (
    select * from parsed_zone_lines where status = 'ok'
),
merged as (
    select location_id, incoming.borough, incoming.zone_name, incoming.service_zone,
        case
            when locationid is null then 'inserted'
            when [incoming.borough, incoming.zone_name, incoming.service_zone]
                is distinct from [old.borough, old.zone_name, old.service_zone] then 'updated'
            else 'unchanged'
        end as change_type
    from incoming
    left join taxi_zones old on locationid = location_id
    union all
    select locationid, borough, zone_name, service_zone, 'absent'
    from taxi_zones
    where locationid not in (select location_id from incoming)
)
select *,
    (
        select count(*) from trip_records
        where location_id in (pulocationid, dolocationid) and change_type in ('inserted', 'updated')
    ) as affected_records
from merged
