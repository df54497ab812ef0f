with binned as (
    select origin, filename, column_name,
        if(isnan(sent) or sent is null, 21,
            greatest(0, least(20, floor(sent / if(column_name = 'fare_amount', 5, 1))))) as bin
    from raw_records
    unpivot include nulls (sent for column_name in (fare_amount, trip_distance, tip_amount))
),
files as (
    select filename, column_name, each_bin, count(*) as row_count,
        (count(*) filter (bin = each_bin) + 1) / (count(*) + 22) as p
    from binned, range(22) bins (each_bin)
    where origin != 'archive'
    group by all
),
archive as (
    select column_name, each_bin, (count(*) filter (bin = each_bin) + 1) / (count(*) + 22) as q
    from binned, range(22) bins (each_bin)
    where origin = 'archive'
    group by all
)
select filename as source_filename, column_name, row_count,
    sum((p - coalesce(q, 1 / 22)) * ln(p / coalesce(q, 1 / 22))) as drift_score
from files
left join archive using (column_name, each_bin)
group by all
