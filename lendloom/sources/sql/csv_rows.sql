-- uses: csv_bound_cells
SELECT source, file_name, line_no,
    map_from_entries(list((column_name, text))) AS texts,
    map_from_entries(list((column_name, whole))) AS wholes,
    map_from_entries(list((column_name, number))) AS numbers
FROM csv_bound_cells
GROUP BY ALL
