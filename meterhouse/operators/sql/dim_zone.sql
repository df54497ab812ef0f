select md5(locationid::text) as zone_key, locationid as location_id, borough, zone_name, service_zone
from taxi_zones
