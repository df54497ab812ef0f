with parents (parent, id) as (
    select 'zone', locationid from taxi_zones
    union all select 'payment', payment_type_code from payment_types
    union all select 'rate', rate_code_id from rate_codes
)
select column_name, missing_key,
    vendor_id, pickup_datetime, dropoff_datetime, pickup_location_id, dropoff_location_id, source_filename
from renamed, lateral (
    values ('pulocationid', pickup_location_id, 'zone'), ('dolocationid', dropoff_location_id, 'zone'),
        ('payment_type', payment_type, 'payment'), ('ratecodeid', rate_code_id, 'rate')
) children (column_name, missing_key, wanted)
where origin != 'archive' and missing_key is not null
    and not exists (select 1 from parents where parent = wanted and id = missing_key)
