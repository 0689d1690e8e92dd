SELECT doc ->> 'receipt' AS receipt, try_cast(doc ->> 'shown' AS BOOLEAN) AS shown, dt AS _ingest_date,
       file_name AS _source_file, source_name || '-' || dt AS _run_id
FROM json_lines
WHERE source_name = 'push_notification_receipts' AND receipt IS NOT NULL
  AND json_type(doc, 'receipt') NOT IN ('OBJECT', 'ARRAY')
  AND coalesce(json_type(doc, 'shown'), 'NULL') IN ('BOOLEAN', 'NULL')
QUALIFY row_number() OVER (PARTITION BY receipt ORDER BY dt DESC, file_name DESC, line_no DESC) = 1
