select * exclude (origin) from staged where origin = 'regular'
