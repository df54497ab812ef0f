select source_filename, if(origin = 'regular', 1, 2)::bigint as load_run, count(*) as raw_rows,
    count(*) filter (is_accepted) as cleansed_rows, count(*) filter (is_accepted and is_suspect_row) as suspect_rows
from judged
where origin = 'regular' or (origin = 'late' and source_filename not in (select filename from trip_records))
group by all
