select * from parsed_zone_lines
