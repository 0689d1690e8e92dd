SELECT row_id, lead_id, stage_code, stage_change_ts, deal_value_usd, cdc_flag, last_updated_dt,
       max(last_updated_dt) OVER () AS next_mark
FROM legacy WHERE last_updated_dt >= TIMESTAMP '2025-03-24 00:00:00'
