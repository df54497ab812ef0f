select * exclude (scope) from trusted where scope = 'landed'
