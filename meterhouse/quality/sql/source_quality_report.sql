with counted (table_name, column_name, check_name, violations) as (
    select 'trips', name, 'not_null', value
    from (unpivot (
        select count(*) - count(columns('^(vendorid|tpep_.*|..locationid)$')) from landed_raw
    ) on columns(*))
    union all
    select 'trips', name, 'in_range', value
    from (unpivot (
        select count(case when columns('^tpep_.*') not between '2026-01-01' and '2026-04-01' then 1 end) from landed_raw
    ) on columns(*))
    union all
    select 'trips', name, 'accepted_values', value
    from (unpivot (
        select count(distinct vendorid) filter (vendorid not in (1, 2, 6, 7)) as vendorid,
            count(distinct ratecodeid) filter (ratecodeid not in (1, 2, 3, 4, 5, 6, 99)) as ratecodeid,
            count(distinct payment_type) filter (payment_type not between 0 and 6) as payment_type,
            count(distinct store_and_fwd_flag) filter (store_and_fwd_flag not in ('Y', 'N')) as store_and_fwd_flag
        from landed_raw
    ) on columns(*))
    union all
    select 'taxi_zones', name, 'not_null', value
    from (unpivot (select count(*) - count(columns(['locationid', 'borough'])) from taxi_zones) on columns(*))
    union all
    select 'payment_types', name, 'not_null', value
    from (unpivot (select count(*) - count(columns(*)) from payment_types) on columns(*))
    union all
    select 'rate_codes', name, 'not_null', value
    from (unpivot (select count(*) - count(columns(*)) from rate_codes) on columns(*))
    union all
    select 'taxi_zones', 'locationid', 'unique', count(id)
    from (select locationid as id from taxi_zones group by id having count(*) > 1)
    union all
    select 'payment_types', 'payment_type_code', 'unique', count(id)
    from (select payment_type_code as id from payment_types group by id having count(*) > 1)
    union all
    select 'rate_codes', 'rate_code_id', 'unique', count(id)
    from (select rate_code_id as id from rate_codes group by id having count(*) > 1)
)
select *, case when violations = 0 then 'pass' when check_name = 'in_range' then 'warn' else 'error' end as status
from counted
