SELECT source_name, dt, arrival_no, missing AS missing_columns, 'missing_required_field' AS reason
FROM deliveries WHERE missing <> ''
