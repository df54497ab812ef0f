with recursive keys as (
    select vendor_id, pickup_datetime, dropoff_datetime, pickup_location_id, dropoff_location_id,
        count(*) as records, max(source_filename) as filename,
        row_number() over (
            order by pickup_datetime, dropoff_datetime, vendor_id, pickup_location_id, dropoff_location_id
        ) as id
    from renamed
    where origin != 'archive' and columns('^vendor_id$|_datetime$|_location_id$') is not null
    group by vendor_id, pickup_datetime, dropoff_datetime, pickup_location_id, dropoff_location_id
),
links as (
    select a.id, b.id as other
    from keys a
    join keys b using (vendor_id, pickup_location_id, dropoff_location_id)
    where abs(date_diff('microsecond', a.pickup_datetime, b.pickup_datetime)) <= 1000000
        and abs(date_diff('microsecond', a.dropoff_datetime, b.dropoff_datetime)) <= 1000000
),
reached (id, other) as (
    select id, other from links
    union
    select reached.id, links.other from reached join links on links.id = reached.other
),
totals as (
    select earliest as id, sum(records)::bigint as record_count, count(*) as key_count, max(filename) as latest_filename
    from keys
    join (select id, min(other) as earliest from reached group by id) using (id)
    group by earliest
)
select * exclude (id, records, filename) from keys join totals using (id)
