select vendor_id, pickup_datetime, dropoff_datetime, pickup_location_id, dropoff_location_id,
    count(*) as row_count, count(distinct source_filename) as file_count
from cleansed
where origin = 'regular'
group by all
having row_count > 1
