select vendor_id, pickup_datetime, dropoff_datetime, pickup_location_id, dropoff_location_id, source_filename,
    if(pickup_datetime = dropoff_datetime, 'equal', 'reversed') as fault
from renamed
where origin != 'archive' and dropoff_datetime <= pickup_datetime
