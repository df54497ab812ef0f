select column_name, vendor_id, pickup_datetime, dropoff_datetime, pickup_location_id, dropoff_location_id,
    source_filename
from renamed, lateral (
    values ('vendorid', vendor_id is null),
        ('tpep_pickup_datetime', pickup_datetime is null), ('tpep_dropoff_datetime', dropoff_datetime is null),
        ('pulocationid', pickup_location_id is null), ('dolocationid', dropoff_location_id is null)
) required (column_name, is_missing)
where origin != 'archive' and is_missing
