select pickup_borough, row_number() over (order by pickup_borough) as sort_position
from (select distinct pickup_borough from fact where pickup_borough is not null)
