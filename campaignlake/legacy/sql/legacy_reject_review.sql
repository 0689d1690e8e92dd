SELECT row_id, lead_id, stage_code, code AS standard_code,
       if(lead_id IS NULL, 'null_lead_id', 'unknown_stage') AS reason
FROM legacy LEFT JOIN stages USING (code)
WHERE lead_id IS NULL OR stage IS NULL
