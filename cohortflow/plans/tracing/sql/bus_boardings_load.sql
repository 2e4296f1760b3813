SELECT * EXCLUDE (line_number) FROM bus_lines
