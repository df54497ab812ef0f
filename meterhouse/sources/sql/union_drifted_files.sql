select * exclude (origin) from staged
