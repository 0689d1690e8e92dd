WITH addresses AS (
    SELECT *, translate(trim(contact_email, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
           AS address,
           string_split(address, '@') AS parts
    FROM legacy
), newest AS (
    SELECT * FROM addresses WHERE len(parts) = 2 AND parts[1] <> '' AND parts[2] <> ''
    QUALIFY row_number() OVER (PARTITION BY lead_id ORDER BY last_updated_dt DESC NULLS LAST, row_id DESC) = 1
)
SELECT lead_id, left(address, 1) || '***@' || parts[2] AS masked_email, parts[2] AS email_domain,
       sha256('demo-salt:' || address) AS email_key
FROM (SELECT DISTINCT lead_id FROM legacy WHERE lead_id IS NOT NULL) LEFT JOIN newest USING (lead_id)
