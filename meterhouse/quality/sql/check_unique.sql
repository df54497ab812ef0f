select table_name, key_value, count(*) as row_count
from (
    select 'taxi_zones', locationid from taxi_zones
    union all select 'payment_types', payment_type_code from payment_types
    union all select 'rate_codes', rate_code_id from rate_codes
    union all
    select 'zone_csv_lines', try_cast(trim(split_part(line_text, ',', 1), '"') as bigint)
    from zone_csv_lines
    where regexp_matches(line_text, '^([0-9]{1,18}|"[0-9]{1,18}"),')
) lookup_keys (table_name, key_value)
group by all
having count(key_value) > 1
