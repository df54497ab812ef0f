select * exclude (origin) from cleansed where origin = 'regular'
