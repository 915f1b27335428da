-- The ten counters of one run.
WITH delivered AS (SELECT * FROM ingested_rows WHERE load_date = DATE '2025-03-31'),
crm AS (SELECT * FROM checked_rows WHERE origin = 'current')
SELECT 'ga4' AS namespace, 'records_processed' AS name, count(*) AS value
FROM delivered WHERE source_system = 'ga4'
UNION ALL SELECT 'adobe', 'records_processed', count(*) FROM delivered WHERE source_system = 'adobe'
UNION ALL SELECT 'crm', 'records_processed', count(*) FROM crm WHERE fault IS NULL
UNION ALL SELECT 'crm', 'records_discarded', count(*) FROM crm WHERE fault IS NOT NULL
UNION ALL SELECT 'join', 'crm_matched', count(*) FROM leads
          WHERE user_id IN (SELECT analytics_user_id FROM delivered)
UNION ALL SELECT 'join', 'crm_no_match', count(*) FROM leads
          WHERE user_id NOT IN (SELECT analytics_user_id FROM delivered)
UNION ALL SELECT 'classify', 'converted', count(*) FROM leads WHERE class = 'CONVERTED'
UNION ALL SELECT 'classify', 'qualified', count(*) FROM leads WHERE class = 'QUALIFIED'
UNION ALL SELECT 'classify', 'nurturing', count(*) FROM leads WHERE class = 'NURTURING'
UNION ALL SELECT 'classify', 'cold', count(*) FROM leads WHERE class = 'COLD'
