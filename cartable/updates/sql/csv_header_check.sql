SELECT file_name,
       len(header)::INTEGER AS field_count,
       len([times FOR times IN found IF times = 0])::INTEGER AS missing_count,
       len([times FOR times IN found IF times > 1])::INTEGER AS repeated_count,
       (len(header) - list_sum(found))::INTEGER AS extra_count,
       accepted,
       body_lines
FROM {file_headers}
