select column_name, vendor_id, pickup_datetime, dropoff_datetime, pickup_location_id, dropoff_location_id,
    source_filename
from renamed, lateral (
    values ('tpep_pickup_datetime', pickup_datetime), ('tpep_dropoff_datetime', dropoff_datetime)
) times (column_name, moment)
where origin = 'regular' and moment not between '2026-01-01' and '2026-04-01'
